"""Reports over the raw topic against the brute-force model."""

import math
from collections import defaultdict

import pytest

from tests import model
from tests.helpers import as_rows, assert_keyed
from txnflow.plans import topic


@pytest.fixture(scope="module")
def topic_model(data_dir):
    return model.Topic(data_dir)


def _commits(data_dir):
    best = {}
    for r in model.read(data_dir, "group_offsets"):
        k = (r["group_id"], r["topic"], r["partition"])
        cand = (r["committed_at"], r["committed_offset"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: v[1] for k, v in best.items()}


def test_read_from_committed_and_lag(spark, data_dir, topic_model):
    commits = _commits(data_dir)
    for group in ("ingest-ledger", "agg-windows", "replay-raw"):
        exp = [(m["partition"], m["offset"], m["key"], m["value"], m["msg_ts"]) for m in topic_model.messages
               if (group, m["topic"], m["partition"]) in commits and m["offset"] >= commits[(group, m["topic"], m["partition"])]]
        got = as_rows(topic.read_topic_from_committed(spark, data_dir, group), ["partition", "offset", "key", "value", "msg_ts"])
        assert_keyed(got, exp, 2, group)
    parts = defaultdict(list)
    for m in topic_model.messages:
        parts[(m["topic"], m["partition"])].append(m["offset"])
    groups = {g for g, _, _ in commits}
    exp = []
    for g in groups:
        for (t, p), offs in parts.items():
            c = commits.get((g, t, p))
            lag = len(offs) if c is None else sum(1 for o in offs if o >= c)
            exp.append((g, p, c, max(offs) + 1, lag))
    assert_keyed(as_rows(topic.consumer_lag_by_partition(spark, data_dir)), exp, 2, "lag")


def test_gaps_and_throughput(spark, data_dir, topic_model):
    parts = defaultdict(set)
    for m in topic_model.messages:
        parts[m["partition"]].add(m["offset"])
    exp = []
    for p, offs in parts.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                exp.append((p, a + 1, b - 1, b - a - 1))
    assert_keyed(as_rows(topic.offset_gap_report(spark, data_dir)), exp, 2, "gaps")
    # Small blocks make most gaps cross a block border.
    assert_keyed(as_rows(topic.offset_gap_report(spark, data_dir, block=7)), exp, 2, "gaps, small blocks")

    per = defaultdict(lambda: [0, 0, 0])
    for m in topic_model.messages:
        h = model.window_start(m["msg_ts"], 3600)
        acc = per[(m["partition"], h)]
        acc[0] += 1
        acc[1] += m["value"] is None
        acc[2] += 0 if m["value"] is None else len(m["value"].encode("utf-8"))
    assert_keyed(as_rows(topic.topic_throughput_by_hour(spark, data_dir)), [k + tuple(v) for k, v in per.items()], 2, "hourly")


@pytest.mark.parametrize("block", [1 << 20, 5])
def test_out_of_order(spark, data_dir, topic_model, block):
    per = defaultdict(list)
    for m in topic_model.kept:
        per[m["partition"]].append(m)
    exp = []
    for p, ms in per.items():
        ms.sort(key=lambda m: m["offset"])
        top, n_ooo, lag = None, 0, None
        for m in ms:
            if top is not None and m["event_time"] < top:
                n_ooo += 1
                d = (model.micros(top) - model.micros(m["event_time"])) / 1e6
                lag = d if lag is None else max(lag, d)
            top = m["event_time"] if top is None else max(top, m["event_time"])
        exp.append((p, len(ms), n_ooo, lag))
    assert_keyed(as_rows(topic.out_of_order_rows_by_partition(spark, data_dir, block)), exp, 1, "ooo")


def test_arrival_delay(spark, data_dir, topic_model):
    per = defaultdict(list)
    for m in topic_model.kept:
        per[m["partition"]].append((model.micros(m["msg_ts"]) - model.micros(m["event_time"])) / 1e6)
    got = {r[0]: r[1:] for r in as_rows(topic.arrival_delay_percentiles(spark, data_dir))}
    assert set(got) == set(per)
    for p, ds in per.items():
        ds.sort()
        n = len(ds)
        assert got[p][0] == n and model.close(got[p][4], ds[-1])
        for q, v in zip((0.5, 0.9, 0.99), got[p][1:4]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ds) if model.close(x, v)]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
