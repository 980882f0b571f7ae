"""Jobs that write what they return, against the brute-force model and their own reruns."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import model
from tests.helpers import as_rows, assert_keyed
from tests.test_audits import by_id, ingest_reason
from txnflow.operators.decode import kept_messages
from txnflow.operators.repair import repaired_fields
from txnflow.operators.windows import arrival_bounds, finished_window_totals, with_watermark_flags
from txnflow.plans import delivery
from txnflow.sinks.batch_table import BatchTable
from txnflow.sinks.index import RefusedDocumentError, post_bulk
from txnflow.sinks.stores import ORDER_BY_WINDOW, PUBLISHED
from txnflow.sources.offset_stream import read_offset_stream, run_to_end
from txnflow.sources.topic import latest_commits


@pytest.fixture(scope="module")
def topic_model(data_dir):
    return model.Topic(data_dir)


def test_window_tables_count_a_shared_transaction_once(spark, data_dir, topic_model, tmp_path):
    in_topic = {m["fields"]["transactionId"] for m in topic_model.kept} - {None}
    history = {tuple(r.items()) for r in model.read(data_dir, "txn_history")}
    sales = [(m["event_time"], m["fields"]) for m in topic_model.kept]
    for r in map(dict, history):
        if r["transaction_date"] is not None and r["transaction_id"] not in in_topic:
            sales.append((r["transaction_date"], {"transactionId": r["transaction_id"],
                                                  "productCategory": r["product_category"],
                                                  "totalAmount": r["total_amount"]}))
    groups, windows = defaultdict(list), defaultdict(list)
    for time, fields in sales:
        groups[model.window_start(time), fields["productCategory"]].append(fields)
        windows[model.window_start(time),].append(fields)

    def expected(grouped):
        return [(*k, sum(f["transactionId"] is not None for f in fs), model.sum_cents([f["totalAmount"] for f in fs]))
                for k, fs in grouped.items()]

    for _ in range(2):
        rows = delivery.rebuild_window_sinks(spark, data_dir, str(tmp_path))
        assert_keyed(as_rows(rows), expected(groups), 2)
        by_window = BatchTable(f"{tmp_path}/order_by_window", ORDER_BY_WINDOW).read(spark)
        assert_keyed(as_rows(by_window), expected(windows), 1)


def test_delivers_only_created_and_changed_documents(spark, data_dir, topic_model, tmp_path):
    held = {r["doc_id"]: model.decode(r["doc"])[0] for r in model.read(data_dir, "index_docs")}
    expected = {}
    for i, msgs in by_id(topic_model).items():
        if i not in held or held[i] != msgs[-1]["fields"]:
            expected[i] = ("replace" if i in held else "create", msgs[-1]["fields"])
    rows = delivery.deliver_index_documents(spark, data_dir, work=str(tmp_path)).collect()
    assert len(rows) == len(expected)
    assert {r["doc_id"]: (r["action"], json.loads(r["doc"])) for r in rows} == expected
    assert delivery.deliver_index_documents(spark, data_dir, work=str(tmp_path)).count() == 0


def test_refused_document_fails_the_delivery(spark, tmp_path):
    docs = spark.range(7).selectExpr("string(id) doc_id", *[f"cast(null as string) {f}" for f in model.FIELDS])
    folder = str(tmp_path)

    def take(url, payload):
        lines = payload.splitlines()
        for action, doc in zip(lines[::2], lines[1::2]):
            with open(f"{folder}/{json.loads(action)['index']['_id']}", "w") as f:
                f.write(doc)
        return {"errors": False}

    def refuse(url, payload):
        return {"errors": True, "items": [{"index": {"_id": "0", "error": {"type": "made up for the test"}}}]}

    post_bulk(docs, "http://index", batch=2, send=take)
    assert sorted(p.name for p in tmp_path.iterdir()) == list("0123456")
    with pytest.raises(Exception, match=RefusedDocumentError.__name__):
        post_bulk(docs, "http://index", send=refuse)


# Broken messages made up for the test.
GOOD = {f: "x" for f in model.FIELDS} | {"productPrice": 12.5, "productQuantity": 2, "totalAmount": 25.0}
REPAIRS = [
    (json.dumps([GOOD]), GOOD),
    (json.dumps([GOOD, GOOD]), None),
    (json.dumps([[GOOD]]), None),
    (json.dumps([GOOD]) + "]", None),
    (json.dumps(GOOD) + json.dumps(GOOD), None),
    (json.dumps(GOOD | {"productPrice": " 12.5\n", "productQuantity": "2.0"}), GOOD),
    (json.dumps(GOOD | {"productPrice": "12,5"}), None),
    (json.dumps(GOOD | {"productPrice": "012.5"}), None),
    (json.dumps(GOOD | {"productPrice": True}), None),
    (json.dumps(GOOD | {"productQuantity": 2.5}), None),
    (json.dumps(GOOD | {"productQuantity": 3e9}), None),
    (json.dumps(GOOD | {"productBrand": 7}), None),
    (json.dumps(GOOD | {"productBrand": None}), GOOD | {"productBrand": None}),
    (json.dumps(GOOD | {"transactionId": None}), None),
    (json.dumps({k.upper(): v for k, v in GOOD.items()}), GOOD),
    (json.dumps({k: v for k, v in GOOD.items() if k != "currency"}), None),
    (json.dumps({k: v for k, v in GOOD.items() if k != "currency"} | {"Currency": "a", "CURRENCY": "b"}), None),
    (json.dumps(GOOD | {"Currency": "a"}), GOOD),
    ("[]", None), ("[null]", None), ("", None), (None, None), ("{", None),
]


def test_repairs_only_what_is_complete(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(REPAIRS)], "i int, value string")
    got = {r["i"]: r["r"] for r in df.select("i", repaired_fields(df["value"]).alias("r")).collect()}
    for i, (value, expected) in enumerate(REPAIRS):
        assert (got[i].asDict() if got[i] else None) == expected, value


def test_repaired_messages_are_published_once(spark, data_dir, tmp_path):
    rows = as_rows(delivery.repair_rejected_messages(spark, data_dir, "repaired", str(tmp_path)))
    assert rows
    for partition, offset, key, value in rows:
        fields, malformed = model.decode(value)
        assert not malformed and model.keys_of(value) == set(model.FIELDS) and fields["transactionId"] == key
    for run in (0, 1):
        delivery.repair_rejected_messages(spark, data_dir, "repaired", str(tmp_path), run)
        published = as_rows(BatchTable(f"{tmp_path}/repaired", PUBLISHED).read(spark),
                            ["_partition", "_offset", "key", "value"])
        assert sorted(published) == sorted(rows)


@pytest.mark.parametrize("start", ["committed", "earliest", "latest"])
def test_group_ingest_goes_on_where_it_stopped(spark, data_dir, topic_model, tmp_path, start):
    commits = {}
    for r in model.read(data_dir, "group_offsets"):
        if r["group_id"] == "ingest-ledger":
            k, v = (r["topic"], r["partition"]), (r["committed_at"], r["committed_offset"])
            commits[k] = max(commits.get(k, v), v)
    offsets = defaultdict(list)
    for m in topic_model.messages:
        offsets[m["topic"], m["partition"]].append(m["offset"])
    starts = {}
    for k, o in offsets.items():
        committed = commits[k][1] if k in commits else max(o) + 1
        starts[k] = {"committed": committed, "earliest": min(o), "latest": max(o) + 1}[start]
    read = [m for m in topic_model.messages if m["offset"] >= starts[m["topic"], m["partition"]]]
    seen = {r["transactionId"] for r in model.read(data_dir, "ledger_rows")}
    inserted = Counter()
    for m in topic_model.arrival(read):
        if ingest_reason(m) is None and m["fields"]["transactionId"] not in seen:
            seen.add(m["fields"]["transactionId"])
            inserted[m["partition"]] += 1
    messages = Counter(m["partition"] for m in read)
    rejected = Counter(m["partition"] for m in read if ingest_reason(m))
    expected = [(k[1], s, max(s, max(offsets[k]) + 1), messages[k[1]], rejected[k[1]], inserted[k[1]])
                for k, s in starts.items()]
    first = delivery.run_ingest_for_group(spark, data_dir, start=start, work=str(tmp_path))
    assert_keyed(as_rows(first), expected, 1)
    again = delivery.run_ingest_for_group(spark, data_dir, start=start, work=str(tmp_path))
    assert_keyed(as_rows(again), [(r[0], r[2], r[2], 0, 0, 0) for r in expected], 1)


@pytest.mark.parametrize("start", ["committed", "earliest", "latest"])
def test_group_aggregation_depends_on_what_it_reads(spark, data_dir, tmp_path, start):
    topic = spark.read.parquet(f"{data_dir}/txn_messages.parquet")
    commits = latest_commits(spark.read.parquet(f"{data_dir}/group_offsets.parquet"), "agg-windows")
    at = {"committed": F.coalesce("committed_offset", F.lit(2**62)), "earliest": F.lit(0), "latest": F.lit(2**62)}[start]
    unread = topic.join(commits, ["topic", "partition"], "left").filter(F.col("offset") >= at).select(topic.columns)
    flagged = with_watermark_flags(kept_messages(unread), arrival_bounds(unread, 4))
    expected = finished_window_totals(flagged, ["productCategory"])
    run = lambda: delivery.run_aggregation_for_group(spark, data_dir, start=start, work=str(tmp_path))
    got = run()
    assert_keyed(as_rows(got), as_rows(expected.select(*got.columns)), 2, start)
    assert run().count() == 0


def test_offset_stream_is_cut_by_messages(spark, data_dir, tmp_path):
    """Batches hold a bounded range of offsets and begin where the last run ended."""
    path = f"{data_dir}/txn_messages.parquet"
    rows = [(r["partition"], r["offset"]) for r in spark.read.parquet(path).select("partition", "offset").collect()]
    first, last = ({p: f(o for q, o in rows if q == p) for p, _ in rows} for f in (min, max))
    middle = {p: (first[p] + last[p]) // 2 for p in first}
    seen = []
    for end in (middle, {p: o + 1 for p, o in last.items()}, {p: o + 1 for p, o in last.items()}):
        stream = read_offset_stream(spark, path, first, end, batch_messages=4000, task_messages=700)
        run_to_end(stream.writeStream.foreachBatch(lambda b, i: seen.append(
            [(r["partition"], r["offset"]) for r in b.select("partition", "offset").collect()])).option(
            "checkpointLocation", f"{tmp_path}/checkpoint").trigger(processingTime="0 seconds").start())
    assert sorted(r for batch in seen for r in batch) == sorted(rows)
    assert len(seen) > 2 and all(len(set(batch)) <= 4000 for batch in seen)
    for before, after in zip(seen, seen[1:]):
        assert all(max((o for q, o in before if q == p), default=-1) < o for p, o in after)
