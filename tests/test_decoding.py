"""Decoding and validation jobs against the brute-force model."""

import json
from decimal import Decimal

import pytest

from tests import model
from tests.helpers import as_rows, assert_bag, assert_keyed
from txnflow.plans import decoding, topic


@pytest.fixture(scope="module")
def topic_model(data_dir):
    return model.Topic(data_dir)


def test_read_and_dedupe(spark, data_dir, topic_model):
    got = as_rows(topic.dedupe_topic_export(spark, data_dir),
                  ["topic", "partition", "offset", "key", "value", "msg_ts"])
    exp = [(m["topic"], m["partition"], m["offset"], m["key"], m["value"], m["msg_ts"]) for m in topic_model.messages]
    assert_keyed(got, exp, 3, "dedupe")
    got = as_rows(topic.read_topic_earliest(spark, data_dir), ["partition", "offset", "key", "value", "msg_ts"])
    assert_keyed(got, [r[1:] for r in exp], 2, "earliest")


def test_decode_transactions(spark, data_dir, topic_model):
    got = as_rows(decoding.decode_transactions(spark, data_dir))
    exp = []
    for m in topic_model.messages:
        f = m["fields"] or {}
        exp.append((m["partition"], m["offset"], *[f.get(x) for x in model.FIELDS], m["malformed"]))
    assert_keyed(got, exp, 2, "decode")


def _reason(m):
    if m["value"] is None:
        return "null_value"
    keys = model.keys_of(m["value"])
    if keys is None:
        return "not_object"
    if any(f not in keys for f in model.FIELDS):
        return "missing_key"
    if m["malformed"]:
        return "wrong_type"
    return None


def test_strict_decode_and_quarantine(spark, data_dir, topic_model):
    reasons = {(m["partition"], m["offset"]): _reason(m) for m in topic_model.messages}
    got = as_rows(decoding.decode_transactions_strict(spark, data_dir))
    exp = [(m["partition"], m["offset"], *[m["fields"][x] for x in model.FIELDS])
           for m in topic_model.messages if reasons[(m["partition"], m["offset"])] is None]
    assert_keyed(got, exp, 2, "strict")
    got = as_rows(decoding.quarantine_rejected_messages(spark, data_dir))
    exp = [(m["partition"], m["offset"], m["key"], m["value"], reasons[(m["partition"], m["offset"])])
           for m in topic_model.messages if reasons[(m["partition"], m["offset"])] is not None]
    assert_keyed(got, exp, 2, "quarantine")
    counts = {}
    for r in exp:
        counts[r[4]] = counts.get(r[4], 0) + 1
    got = as_rows(decoding.reject_reason_counts(spark, data_dir))
    assert_keyed(got, list(counts.items()), 1, "reasons")


def test_parse_transaction_time(spark, data_dir, topic_model):
    got = as_rows(decoding.parse_transaction_time(spark, data_dir))
    exp = [(m["partition"], m["offset"], m["fields"]["transactionDate"], model.parse_time(m["fields"]["transactionDate"]))
           for m in topic_model.formed if m["fields"]["transactionDate"] is not None]
    assert_keyed(got, exp, 2, "parse")


def test_format_and_encode_ledger(spark, data_dir):
    ledger = model.read(data_dir, "ledger_rows")
    got = as_rows(decoding.format_transaction_time(spark, data_dir))
    exp = [(r["transactionId"], model.fmt_time(r["transactionDatetime"])) for r in ledger]
    assert_keyed(got, exp, 1, "format")
    for tid, text in got:
        if text is not None:
            assert model.fmt_time(model.parse_time(text)) == text
    got = {r[0]: json.loads(r[1], parse_float=Decimal) for r in as_rows(decoding.encode_ledger_json(spark, data_dir))}
    assert len(got) == len(ledger)
    for r in ledger:
        j = got[r["transactionId"]]
        assert list(j) == list(r)
        for c, v in r.items():
            if c == "transactionDatetime":
                assert j[c] == model.fmt_time(v)
            elif isinstance(v, Decimal):
                assert Decimal(str(j[c])) == v
            else:
                assert j[c] == v, (c, j[c], v)


def test_money_and_audits(spark, data_dir, topic_model):
    got = as_rows(decoding.round_money_to_cents(spark, data_dir))
    exp = []
    for m in topic_model.formed:
        f = m["fields"]
        p, t = model.cents(f["productPrice"]), model.cents(f["totalAmount"])
        over = (f["productPrice"] is not None and p is None) or (f["totalAmount"] is not None and t is None)
        exp.append((m["partition"], m["offset"], p, t, over))
    assert_keyed(got, exp, 2, "cents")

    got = as_rows(decoding.audit_line_totals(spark, data_dir))
    exp = []
    for m in topic_model.formed:
        f = m["fields"]
        p, q, t = f["productPrice"], f["productQuantity"], f["totalAmount"]
        if None in (p, q, t):
            continue
        e = p * q
        if abs(t - e) > 0.005:
            exp.append((m["partition"], m["offset"], f["transactionId"], p, q, t, e, t - e))
    assert_keyed(got, exp, 2, "audit")

    got = as_rows(decoding.key_mismatch_report(spark, data_dir))
    exp = []
    for m in topic_model.formed:
        tid = m["fields"]["transactionId"]
        kind = "null_key" if m["key"] is None else "null_id" if tid is None else "different" if m["key"] != tid else None
        if kind:
            exp.append((m["partition"], m["offset"], m["key"], tid, kind))
    assert_keyed(got, exp, 2, "keys")


def test_domain_rules(spark, data_dir, topic_model):
    got = as_rows(decoding.domain_rule_violations(spark, data_dir))
    exp = []
    for m in topic_model.formed:
        f = m["fields"]
        p, q, t = f["productPrice"], f["productQuantity"], f["totalAmount"]
        rules = []
        if q is not None and not 1 <= q <= 10:
            rules.append("quantity")
        if p is not None:
            text = repr(p)
            decimals = len(text.split(".")[1]) if "." in text and "e" not in text else (0 if "e" not in text else 99)
            if not 10 <= p <= 1000 or decimals > 2:
                rules.append("price")
        if None not in (p, q, t) and abs(t - p * q) > 0.005:
            rules.append("total")
        if f["currency"] is not None and f["currency"] not in ("USD", "GBP"):
            rules.append("currency")
        if f["paymentMethod"] is not None and f["paymentMethod"] not in ("credit_card", "debit_card", "online_transfer"):
            rules.append("payment")
        if f["transactionDate"] is not None and model.parse_time(f["transactionDate"]) is None:
            rules.append("time")
        exp += [(m["partition"], m["offset"], r, f["transactionId"]) for r in rules]
    assert_keyed(got, exp, 3, "rules")


def test_spelling_duplicates_corrections(spark, data_dir, topic_model):
    counts = {}
    for m in topic_model.formed:
        c = m["fields"]["productCategory"]
        if c is not None:
            counts[c] = counts.get(c, 0) + 1
    forms = {}
    for c in counts:
        forms.setdefault(c.strip().lower(), set()).add(c)
    exp = [(c, c.strip().lower(), n) for c, n in counts.items() if len(forms[c.strip().lower()]) >= 2]
    assert_keyed(as_rows(decoding.category_spelling_variants(spark, data_dir)), exp, 1, "spelling")

    by_id = {}
    for m in topic_model.formed:
        if m["fields"]["transactionId"] is not None:
            by_id.setdefault(m["fields"]["transactionId"], []).append(m)
    exp = []
    for tid, ms in by_id.items():
        if len(ms) >= 2:
            versions = {tuple(m["fields"][f] for f in model.FIELDS) for m in ms}
            exp.append((tid, len(ms), len(versions), min(m["msg_ts"] for m in ms), max(m["msg_ts"] for m in ms)))
    assert_keyed(as_rows(decoding.duplicate_messages_report(spark, data_dir)), exp, 1, "duplicates")

    exp = []
    for tid, ms in by_id.items():
        if len(ms) < 2:
            continue
        ms = topic_model.arrival(ms)
        a, b = ms[0], ms[-1]
        changed = [f for f in model.FIELDS if a["fields"][f] != b["fields"][f]]
        if changed:
            exp.append((tid, a["partition"], a["offset"], b["partition"], b["offset"], changed))
    got = as_rows(decoding.corrected_transactions(spark, data_dir))
    assert_keyed(got, exp, 1, "corrections")


def _canon(d):
    return json.dumps(d, sort_keys=True)


def test_forward_and_publish(spark, data_dir, topic_model):
    got = [json.loads(v) for k, v in as_rows(decoding.forward_ledger_rows_to_topic(spark, data_dir)) if k is None]
    exp = []
    for m in topic_model.formed:
        f = m["fields"]
        if f["transactionId"] is None:
            continue
        row = {c: f[c] for c in model.FIELDS if c != "transactionDate"}
        row["transactionDatetime"] = model.fmt_time(model.parse_time(f["transactionDate"]))
        exp.append(row)
    assert sorted(map(_canon, got)) == sorted(map(_canon, exp))

    hist = model.read(data_dir, "txn_history")
    got = as_rows(decoding.publish_history_keyed(spark, data_dir))
    assert len(got) == len(hist)
    exp = []
    for r in hist:
        vals = list(r.values())
        vals[9] = model.fmt_time(vals[9])
        exp.append((r["transaction_id"], json.dumps(dict(zip(model.FIELDS, vals)), sort_keys=True)))
    got = [(k, json.dumps(json.loads(v), sort_keys=True)) for k, v in got]
    assert_bag(got, exp, "publish")
    for k, v in got:
        fields, bad = model.decode(v)
        assert not bad


def test_only_one_json_object_is_well_formed(spark):
    from txnflow.operators.decode import decode_messages, strict_decode
    from txnflow.schema import FIELDS, INT_FIELDS, STRING_FIELDS, TOPIC_MESSAGE

    one = json.dumps({f: "x" if f in STRING_FIELDS else 1 if f in INT_FIELDS else 1.5 for f in FIELDS})
    # Deliberately broken values, made up for the test.
    bad = [one + one, f"{one},{one}", one + " junk}", f"{one}],[{one}", f"{one},0],[{one}", f"{one}}},{{{one}", f"[{one}]", f"{one},", f"{one}]", ""]
    rows = [("k", v, "t", 0, i, None) for i, v in enumerate([one, f" \n{one}\t ", *bad])]
    raw = spark.createDataFrame(rows, TOPIC_MESSAGE)
    assert {r.offset for r in decode_messages(raw).where("not malformed").collect()} == {0, 1}
    reasons = {r.offset: r.reason for r in strict_decode(raw).collect()}
    assert reasons == {i: None if i < 2 else "not_object" for i in range(len(rows))}
