from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnflow.llm import sharding
from txnflow.llm.sharding import hypergeometric, sharded
from txnflow.llm.staging import numbered


@pytest.mark.parametrize("rows,parts,block", [(1000, 13, 100_000), (5, 3, 100_000), (997, 1, 7), (0, 1, 9)])
def test_exact_sizes_and_gapless_slots(spark, monkeypatch, rows, parts, block):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block)
    docs = spark.range(0, rows, 1, parts).withColumn("id", F.col("id") % 700)  # some ids repeat
    staged = numbered(docs, "test", id=docs["id"])
    got = sharded(staged, 24).collect()
    assert sorted(r.id for r in got) == sorted(r.id for r in docs.collect())
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values(), default=0) - min((sizes[j] for j in range(24)), default=0) <= 1
    for j in range(24):
        assert sorted(r.slot for r in got if r.shard == j) == list(range(sizes[j]))
    assert sorted(map(tuple, sharded(staged, 24).collect())) == sorted(map(tuple, got))


def test_draws_follow_the_hypergeometric_distribution(spark):
    from math import comb

    n, total, marked, drawn = 20_000, 30, 12, 9
    draw = hypergeometric(F.lit(total), F.lit(marked), F.lit(drawn), F.col("id"))
    got = Counter(r[0] for r in spark.range(n).select(draw).collect())
    for k in range(10):
        p = comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn)
        assert abs(got[k] / n - p) < 4 * (p * (1 - p) / n) ** 0.5 + 1e-4, k
    edges = spark.range(1).select(*[hypergeometric(F.lit(t), F.lit(m), F.lit(d), F.lit(1)) for t, m, d in
                                    [(0, 0, 0), (9, 9, 4), (9, 0, 4), (9, 4, 9), (10, 6, 7)]]).first()
    assert edges[:4] == (0, 4, 0, 4) and 3 <= edges[4] <= 6


def test_places_do_not_depend_on_order(spark):
    docs = spark.range(0, 24_000, 1, 6)
    got = sharded(numbered(docs, "test", id=docs["id"]), 4)
    # Rows of each input partition spread over shards as in a full shuffle: 1,000 each, give or take.
    spread = got.groupBy(F.floor(F.col("id") / 4000), "shard").count().collect()
    assert len(spread) == 24 and all(850 < r["count"] < 1150 for r in spread)
    assert len({r["count"] for r in spread}) > 3
    assert abs(got.stat.corr("id", "slot")) < 0.05


def test_other_columns_are_kept(spark):
    names = ["part", "block", "start", "within", "rows", "row", "sent", "place", "ends"]
    docs = spark.range(0, 200, 1, 5)
    given = numbered(docs, "test", id=docs["id"], shard=F.lit(-1), **{n: docs["id"] + i for i, n in enumerate(names)})
    got = sharded(given, 4)
    assert got.columns == ["row_id", "id", *names, "shard", "slot"]
    assert all(r[n] == r.id + i for r in got.collect() for i, n in enumerate(names))
    assert {r.shard for r in got.collect()} == {0, 1, 2, 3}


def test_matrix_is_drawn_in_many_tasks(spark):
    counts = spark.range(64).select(F.col("id").alias("part"), F.lit(1000).cast("long").alias("rows"))
    matrix = sharding.communication_matrix(counts, 24)
    assert matrix.select(F.input_file_name()).distinct().count() > 1
    sent = {r.part: r.sent for r in matrix.collect()}
    assert sorted(sent) == list(range(64)) and all(sum(s) == 1000 for s in sent.values())
    assert {sum(column) for column in zip(*sent.values())} == {2666, 2667}
