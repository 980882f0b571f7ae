"""Store merges, backfills and reconciliation against the brute-force model."""

import datetime as dt
from collections import defaultdict

import pytest

from tests import model
from tests.helpers import as_rows, assert_bag, assert_keyed
from txnflow.plans import stores

LEDGER = ["transactionId", "productId", "productName", "productCategory", "productPrice", "productQuantity",
          "productBrand", "currency", "customerId", "transactionDatetime", "paymentMethod", "totalAmount"]
SNAKE = ["transaction_id", "product_id", "product_name", "product_category", "product_price", "product_quantity",
         "product_brand", "currency", "customer_id", "transaction_date", "payment_method", "total_amount"]


@pytest.fixture(scope="module")
def topic_model(data_dir):
    return model.Topic(data_dir)


def _ledger_row(f):
    p, t = model.cents(f["productPrice"]), model.cents(f["totalAmount"])
    if (f["productPrice"] is not None and p is None) or (f["totalAmount"] is not None and t is None):
        return None
    row = [f[c] if c in f else None for c in LEDGER]
    row[4], row[11] = p, t
    row[9] = model.parse_time(f["transactionDate"])
    return tuple(row)


def expected_ledger(data_dir, topic_model):
    ledger = {r["transactionId"]: tuple(r[c] for c in LEDGER) for r in model.read(data_dir, "ledger_rows")}
    for m in topic_model.arrival(topic_model.formed):
        tid = m["fields"]["transactionId"]
        if tid is None or tid in ledger:
            continue
        row = _ledger_row(m["fields"])
        if row is not None:
            ledger[tid] = row
    return ledger


def expected_index(data_dir, topic_model):
    docs = {}
    for r in model.read(data_dir, "index_docs"):
        f, bad = model.decode(r["doc"])
        docs[r["doc_id"]] = tuple((f or {}).get(c) for c in model.FIELDS)
    for m in topic_model.arrival(topic_model.formed):
        tid = m["fields"]["transactionId"]
        if tid is not None:
            docs[tid] = tuple(m["fields"][c] for c in model.FIELDS)
    return docs


def test_merge_ledger_and_index(spark, data_dir, topic_model):
    ledger = expected_ledger(data_dir, topic_model)
    assert_keyed(as_rows(stores.merge_ledger(spark, data_dir)), list(ledger.values()), 1, "ledger")
    docs = expected_index(data_dir, topic_model)
    assert_keyed(as_rows(stores.upsert_index_documents(spark, data_dir)),
                 [(k, *v) for k, v in docs.items()], 1, "index")

    exp = []
    for tid in set(ledger) | set(docs):
        a, b = ledger.get(tid), docs.get(tid)
        if a is None or b is None:
            exp.append((tid, a is not None, b is not None, []))
            continue
        f = dict(zip(model.FIELDS, b))
        other = [f["transactionId"], f["productId"], f["productName"], f["productCategory"], model.cents(f["productPrice"]),
                 f["productQuantity"], f["productBrand"], f["currency"], f["customerId"],
                 model.parse_time(f["transactionDate"]), f["paymentMethod"], model.cents(f["totalAmount"])]
        diff = [c for c, x, y in zip(LEDGER, a, other) if model.norm_eq(x, y) is False]
        if diff:
            exp.append((tid, True, True, diff))
    assert_keyed(as_rows(stores.ledger_index_divergence(spark, data_dir)), exp, 1, "divergence")

    per = defaultdict(list)
    for r in ledger.values():
        if r[9] is not None:
            per[(r[9].date(), r[7])].append(r[11])
    exp = [(k[0], k[1], len(v), sum((x for x in v if x is not None), start=0) if any(x is not None for x in v) else None)
           for k, v in per.items()]
    assert_keyed(as_rows(stores.ledger_daily_revenue_by_currency(spark, data_dir)), exp, 2, "daily currency")


def test_window_sinks(spark, data_dir, topic_model):
    rows, m_all = model.watermark(topic_model)
    horizon = m_all - dt.timedelta(seconds=15)
    finished = [m for m, _, late in rows if not late
                and model.window_start(m["event_time"]) + dt.timedelta(minutes=5) <= horizon]
    for name, key, table, job in [
        ("cat", lambda m: (m["fields"]["productCategory"],), "window_sink_rows", stores.merge_category_window_sink),
        ("total", lambda m: (), "window_total_rows", stores.merge_total_window_sink),
    ]:
        target = [tuple(r.values()) for r in model.read(data_dir, table)]
        have = {tuple(model.norm(x) for x in r[:-2]) for r in target}
        new = []
        for k, (n, s) in model.totals(finished, key).items():
            if tuple(model.norm(x) for x in k) not in have:
                new.append((*k, n, None if s is None else model.cents(s)))
        assert_bag(as_rows(job(spark, data_dir)), target + new, name)


def test_replay_and_backfill(spark, data_dir, topic_model):
    hist = model.read(data_dir, "txn_history")
    accepted = []
    for m in topic_model.messages:
        if m["malformed"]:
            continue
        keys = model.keys_of(m["value"])
        if keys is None or any(f not in keys for f in model.FIELDS):
            continue
        f = dict(m["fields"])
        f["transactionDate"] = model.parse_time(f["transactionDate"])
        accepted.append(tuple(f[c] for c in model.FIELDS))
    assert_bag(as_rows(stores.insert_replay_rows(spark, data_dir)),
               [tuple(r[c] for c in SNAKE) for r in hist] + accepted, "replay")

    ledger = {r["transactionId"]: tuple(r[c] for c in LEDGER) for r in model.read(data_dir, "ledger_rows")}
    per = defaultdict(set)
    for r in hist:
        if r["transaction_id"] is not None and r["transaction_id"] not in ledger:
            per[r["transaction_id"]].add(tuple(r[c] for c in SNAKE))
    out = dict(ledger)
    for tid, rows in per.items():
        if len(rows) != 1:
            continue
        r = list(next(iter(rows)))
        p, t = model.cents(r[4]), model.cents(r[11])
        if (r[4] is not None and p is None) or (r[11] is not None and t is None):
            continue
        r[4], r[11] = p, t
        out[tid] = tuple(r)
    assert_keyed(as_rows(stores.backfill_ledger_from_history(spark, data_dir)), list(out.values()), 1, "backfill")

    msgs = defaultdict(list)
    for m in topic_model.formed:
        if m["fields"]["transactionId"] is not None:
            f = dict(m["fields"])
            f["transactionDate"] = model.parse_time(f["transactionDate"])
            msgs[f["transactionId"]].append(tuple(f[c] for c in model.FIELDS))
    hrows = defaultdict(list)
    for r in hist:
        if r["transaction_id"] is not None:
            hrows[r["transaction_id"]].append(tuple(r[c] for c in SNAKE))
    exp = []
    for tid in set(msgs) & set(hrows):
        versions = {tuple(model.norm(x) for x in v) for v in msgs[tid] + hrows[tid]}
        exp.append((tid, len(hrows[tid]), len(msgs[tid]), len(versions) == 1))
    assert_keyed(as_rows(stores.history_topic_overlap(spark, data_dir)), exp, 1, "overlap")


def test_append_backfill_to_category_sink(spark, data_dir):
    from txnflow.plans import sales

    rows = {tuple(r.items()) for r in model.read(data_dir, "txn_history")}
    rows = [dict(r) for r in rows if dict(r)["transaction_date"] is not None]
    kept = [{"event_time": r["transaction_date"],
             "fields": {"productCategory": r["product_category"], "transactionId": r["transaction_id"],
                        "totalAmount": r["total_amount"]}} for r in rows]
    target = [tuple(r.values()) for r in model.read(data_dir, "window_sink_rows")]
    have = {tuple(model.norm(x) for x in r[:2]) for r in target}
    new = [(*k, n, None if s is None else model.cents(s))
           for k, (n, s) in model.totals(kept, lambda m: (m["fields"]["productCategory"],)).items()
           if tuple(model.norm(x) for x in k) not in have]
    assert_bag(as_rows(sales.append_backfill_to_category_sink(spark, data_dir)), target + new, "append backfill")


def test_backfill_left_out(spark, data_dir):
    ledger = {r["transactionId"] for r in model.read(data_dir, "ledger_rows")}
    per = defaultdict(set)
    for r in model.read(data_dir, "txn_history"):
        if r["transaction_id"] is not None and r["transaction_id"] not in ledger:
            per[r["transaction_id"]].add(tuple(r[c] for c in SNAKE))
    exp = []
    for tid, rows in per.items():
        if len(rows) > 1:
            exp.append((tid, "conflict"))
        else:
            r = next(iter(rows))
            if (r[4] is not None and model.cents(r[4]) is None) or (r[11] is not None and model.cents(r[11]) is None):
                exp.append((tid, "overflow"))
    assert_keyed(as_rows(stores.backfill_left_out(spark, data_dir)), exp, 1, "left out")
