import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from txnflow.llm import exact_dedup as dedup
from txnflow.llm.exact_dedup import drop_copies, duplicate_groups

SCHEMA = "doc_id long, text string, row_id string, digest int"

# Made-up texts; the columns row_id and digest share names with helper columns on purpose.
ROWS = [
    (5, "a  b", "x", 1), (3, "a\tb", "y", None), (9, "a b ", "z", 1), (3, "a b", "w", 2), (None, "a b", None, 3),
    (4, None, "n", 1), (2, "", "e", 1), (7, " ", "s", 1), (8, "\n\t", "s", 1), (None, "only here", None, None),
    (11, "a b", "nbsp", 0), (12, "long " * 30_000, "l", 0), (13, "long  " * 30_000, "l", 0),
] + [(100 + i, "hot", "h", i) for i in range(300)]


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub("[ \t-\r]+", " ", r[1] or "")].append(r[0])
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("parts", [1, 40])
def test_groups_match_brute_force(spark, parts, monkeypatch):
    monkeypatch.setattr(dedup, "FAN_IN", 3)
    got = duplicate_groups(spark.createDataFrame(ROWS, SCHEMA).repartition(parts)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(ROWS)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_partitions_change_between_jobs(spark, monkeypatch):
    """Stored files are cut anew when executors join a running job."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def more_partitions(session):
        session.conf.set("spark.sql.files.maxPartitionBytes", "200")
        return 8

    monkeypatch.setattr(dedup, "shuffle_partitions", more_partitions)
    monkeypatch.setattr(dedup, "FAN_IN", 3)
    try:
        got = duplicate_groups(spark.createDataFrame(ROWS, SCHEMA).repartition(2)).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(ROWS)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_merge_keeps_order_and_first_ids():
    rng = np.random.default_rng(2)
    runs = []
    for k in range(5):
        run = np.zeros(400, dedup.ENTRY)
        # Few values, so that leading digest bits agree where the other bits do not.
        run["d0"], run["d3"], run["id"], run["no_id"], run["copies"] = rng.integers(0, [[300], [2], [50], [2], [9]], (5, 400))
        run["row_id"] = np.arange(400) * 5 + k
        runs.append(dedup.merge(run))
    got = dedup.merge(np.concatenate(runs))
    best = {}
    for e in np.concatenate(runs).tolist():
        text, rank, copies = e[:5], e[5:8], e[8]
        old = best.get(text, (rank, 0))
        best[text] = (min(old[0], rank), old[1] + copies)
    assert [(e[:5], (e[5:8], e[8])) for e in got.tolist()] == sorted(best.items())


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = drop_copies(docs)
    assert got.columns == docs.columns
    rows = {tuple(r) for r in got.collect()}
    assert rows <= set(ROWS) and len(rows) == 8
    assert drop_copies(docs.limit(0)).count() == duplicate_groups(docs.limit(0)).count() == 0
