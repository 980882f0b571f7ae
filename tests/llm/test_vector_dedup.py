import numpy as np
import pytest

from txnflow.llm import vector_dedup
from txnflow.llm.vector_dedup import near_vectors


def expected(rows, cosine=0.95):
    """Counts and components by brute force over all pairs."""
    def unit(v):
        if v is None or any(c is None or not np.isfinite(c) for c in v) or not any(v):
            return None
        v = np.array(v, float) / max(map(abs, v))
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v, _ in rows]
    n = len(rows)
    links = [[j for j in range(n) if i != j and units[i] is not None and units[j] is not None
              and len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine] for i in range(n)]
    root = list(range(n))
    key = lambda i: (rows[i][0] is None, rows[i][0] or 0)
    for _ in range(n):
        before = list(root)
        root = [min([root[i], *(root[j] for j in links[i])], key=key) for i in range(n)]
        if root == before:
            break
    return sorted(((rows[i][0], len(links[i]), rows[root[i]][0]) for i in range(n)), key=str)


@pytest.mark.parametrize("size", [6000, 60])
def test_links_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(vector_dedup, "SLICE", size)
    monkeypatch.setattr(vector_dedup, "TILE", 25)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 40))
    near = base[rng.integers(0, 60, 200)] + rng.normal(size=(200, 40)) * rng.uniform(0, 0.35, (200, 1))
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), *(base[:3] * 1e-200).tolist(), *(base[:2] * 1e200).tolist()]
    vectors += [None, [], [0.0] * 40, [None, 1.0], [float("nan")] * 40, [float("inf")] * 40, [1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 0.0]]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)] + [(None, base[7].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row_id int")
    got = near_vectors(table).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_vectors(spark.createDataFrame([], schema)).count() == 0
    assert near_vectors(spark.createDataFrame([(1, None)], schema)).first()[:] == (1, 0, 1, True)
    twice = near_vectors(spark.createDataFrame([(1, [1.0, -0.0]), (1, [1.0, 0.0])], schema)).collect()
    assert sorted(r[:] for r in twice) == [(1, 1, 1, False), (1, 1, 1, True)]
