"""Audit reports and customer retention against the brute-force model."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import model
from tests.helpers import as_rows, assert_keyed
from txnflow.plans import audits


@pytest.fixture(scope="module")
def topic_model(data_dir):
    return model.Topic(data_dir)


def ingest_reason(m):
    if m["malformed"]:
        return "malformed"
    f = m["fields"]
    if f["transactionId"] is None:
        return "null_id"
    if any(f[c] is not None and model.cents(f[c]) is None for c in ("productPrice", "totalAmount")):
        return "overflow"
    return None


def by_id(topic_model):
    groups = defaultdict(list)
    for m in topic_model.arrival(topic_model.formed):
        if m["fields"]["transactionId"] is not None:
            groups[m["fields"]["transactionId"]].append(m)
    return groups


def test_ingest_quarantine(spark, data_dir, topic_model):
    expected = [(m["partition"], m["offset"], m["key"], m["value"], ingest_reason(m)) for m in topic_model.messages]
    expected = [r for r in expected if r[4]]
    assert_keyed(as_rows(audits.ingest_quarantine(spark, data_dir)), expected, 2)


def test_index_document_versions(spark, data_dir, topic_model):
    held = {r["doc_id"] for r in model.read(data_dir, "index_docs")}
    expected = {}
    for i, msgs in by_id(topic_model).items():
        replacing = [(m["partition"], m["offset"]) for m in msgs][0 if i in held else 1:]
        expected[i] = (i in held, len(replacing), replacing)
    rows = audits.index_document_versions(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {r[0]: (r[1], r[2], [tuple(x) for x in r[3]]) for r in rows} == expected


def test_window_sink_conflicts(spark, data_dir):
    columns = ["event_hour", "productCategory", "num_orders", "total_amount"]
    copies = Counter(tuple(model.norm(r[c]) for c in columns) for r in model.read(data_dir, "window_sink_rows"))
    versions = Counter(k[:2] for k in copies)
    expected = [(*k, n) for k, n in copies.items() if versions[k[:2]] > 1]
    assert expected
    assert_keyed(as_rows(audits.window_sink_conflicts(spark, data_dir)), expected, 4)


def test_transaction_versions(spark, data_dir, topic_model):
    expected = []
    for i, msgs in by_id(topic_model).items():
        starts = [m for n, m in enumerate(msgs) if n == 0 or m["fields"] != msgs[n - 1]["fields"]]
        ends = [m["msg_ts"] for m in starts[1:]] + [None]
        for n, (m, end) in enumerate(zip(starts, ends), 1):
            expected.append((i, n, *[m["fields"][f] for f in model.FIELDS[1:]], m["msg_ts"], end))
    assert_keyed(as_rows(audits.transaction_versions(spark, data_dir)), expected, 2)


def test_customer_retention_by_week(spark, data_dir, topic_model):
    buys = [(m["fields"]["customerId"], m["event_time"]) for m in topic_model.kept]
    buys += [(r["customer_id"], r["transaction_date"]) for r in model.read(data_dir, "txn_history")]
    weeks = defaultdict(set)
    for customer, time in buys:
        if customer is not None and time is not None:
            weeks[customer].add(time.date() - dt.timedelta(days=time.weekday()))
    size = Counter(min(w) for w in weeks.values())
    active = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    expected = [(*k, n, size[k[0]]) for k, n in active.items()]
    assert_keyed(as_rows(audits.customer_retention_by_week(spark, data_dir)), expected, 2)
