"""JDBC stores on an in-memory Derby database, the generator, and topic publishing."""

import datetime as dt
import tempfile
import uuid

from pyspark.sql import functions as F

from tests import model
from txnflow.operators.decode import decode_messages
from txnflow.operators.stores import first_per_id, ledger_candidates
from txnflow.plans.sales import window_totals
from txnflow.schema import FIELDS, LEDGER_COLUMNS
from txnflow.sinks.jdbc import (
    LEDGER_DDL,
    ORDER_BY_PRODUCT_DDL,
    TRANSACTIONS_DDL,
    JdbcTable,
    insert_missing_keys,
    insert_new_messages,
)
from txnflow.sinks.topic import publish
from txnflow.sources.generate import CATEGORIES, as_messages, generate_transactions
from txnflow.streaming.replay import snake_case_columns


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def _messages(spark, n=300, seed=5):
    # One partition, so the generated offsets run 0..n-1.
    t = generate_transactions(spark, n, seed=seed, partitions=1)
    m = as_messages(t).withColumn("topic", F.lit("sales_txn"))
    m = m.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    return m.withColumn("msg_ts", F.current_timestamp())


def test_generator_is_seeded_and_valid(spark):
    a = generate_transactions(spark, 500, seed=9, partitions=3).collect()
    b = generate_transactions(spark, 500, seed=9, partitions=7).collect()
    assert a == b
    assert len({r.transactionId for r in a}) == 500
    for r in a:
        assert r.productCategory in CATEGORIES and 1 <= r.productQuantity <= 10
        assert 10 <= r.productPrice <= 1000 and round(r.productPrice, 2) == r.productPrice
        assert model.parse_time(r.transactionDate) is not None
        assert r.totalAmount == r.productPrice * r.productQuantity
        assert r.transactionId[14] == "4"


def test_publish_and_decode_round_trip(spark):
    t = generate_transactions(spark, 200, seed=3)
    folder = tempfile.mkdtemp(prefix="topic-")
    publish(as_messages(t), topic_path=f"{folder}/out")
    back = spark.read.parquet(f"{folder}/out")
    m = back.withColumn("topic", F.lit("x")).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()).withColumn("msg_ts", F.current_timestamp())
    d = decode_messages(m).select(*FIELDS, "malformed")
    assert d.filter("malformed").count() == 0
    assert sorted(map(tuple, d.drop("malformed").collect())) == sorted(map(tuple, t.collect()))


def test_jdbc_ledger_insert_if_absent_is_replay_safe(spark):
    url = _derby()
    target = JdbcTable(url, "LEDGER", LEDGER_DDL)
    m = _messages(spark)
    rows = first_per_id(ledger_candidates(decode_messages(m).filter(~F.col("malformed"))), columns=LEDGER_COLUMNS)
    insert_missing_keys(spark, target, rows.limit(120), ["transactionId"], 0)
    insert_missing_keys(spark, target, rows, ["transactionId"], 1)
    insert_missing_keys(spark, target, rows, ["transactionId"], 1)  # a repeated batch
    stored = target.read(spark)
    assert stored.count() == rows.count() == 300
    got = sorted((r.transactionId, r.totalAmount) for r in stored.collect())
    exp = sorted((r.transactionId, r.totalAmount) for r in rows.collect())
    assert got == exp


def test_jdbc_ledger_can_fail_on_existing_id(spark):
    import pytest

    from txnflow.sinks.jdbc import JdbcLedgerStore

    target = JdbcTable(_derby(), "LEDGER", LEDGER_DDL)
    m = _messages(spark, 20)
    rows = first_per_id(ledger_candidates(decode_messages(m).filter(~F.col("malformed"))), columns=LEDGER_COLUMNS)
    JdbcLedgerStore(target).insert_if_absent(spark, rows, 0)
    JdbcLedgerStore(target).insert_if_absent(spark, rows, 1)
    assert target.read(spark).count() == 20
    with pytest.raises(Exception):
        JdbcLedgerStore(target, fail_on_existing=True).insert_if_absent(spark, rows, 2)
    assert target.read(spark).count() == 20


def test_jdbc_window_table_null_safe(spark):
    url = _derby()
    target = JdbcTable(url, "ORDER_BY_PRODUCT", ORDER_BY_PRODUCT_DDL)
    t0 = dt.datetime(2024, 1, 1)
    # Made-up window rows, one with a null category.
    rows = spark.createDataFrame(
        [(t0, "home", 2, 25.0), (t0, None, 1, 2.0), (t0, "beauty", 1, None)],
        "event_hour timestamp, productCategory string, num_orders long, total_amount double",
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    insert_missing_keys(spark, target, rows, ["event_hour", "productCategory"], 0)
    insert_missing_keys(spark, target, rows, ["event_hour", "productCategory"], 1)
    assert target.read(spark).count() == 3


def test_jdbc_replay_rows_once(spark):
    url = _derby()
    target = JdbcTable(url, "TRANSACTIONS", TRANSACTIONS_DDL)
    m = decode_messages(_messages(spark, 250)).filter(~F.col("malformed"))
    rows = m.select(*snake_case_columns(m), F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    insert_new_messages(spark, target, rows, 0)
    insert_new_messages(spark, target, rows, 0)
    assert target.read(spark).count() == 250


def test_window_totals_fold_copies(spark):
    m = _messages(spark, 100)
    doubled = m.unionByName(m)
    from txnflow.operators.decode import kept_messages

    a = window_totals(kept_messages(doubled, distinct=False), ["productCategory"], per_message=True)
    b = window_totals(kept_messages(m), ["productCategory"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_latest_start_skips_messages_before_first_start(spark):
    from txnflow.sources.topic import read_topic_stream, recorded_ends, start_from_latest

    folder = tempfile.mkdtemp(prefix="topic-")
    first = _messages(spark, 30)
    first.write.mode("append").parquet(f"{folder}/topic")
    ends = recorded_ends(spark, f"{folder}/topic", f"{folder}/ends")
    # Messages that arrive after the first start, at later offsets.
    later = _messages(spark, 10, seed=8).withColumn("offset", F.col("offset") + 1000)
    later.write.mode("append").parquet(f"{folder}/topic")
    ends_again = recorded_ends(spark, f"{folder}/topic", f"{folder}/ends")
    assert sorted(map(tuple, ends.collect())) == sorted(map(tuple, ends_again.collect()))
    stream = start_from_latest(read_topic_stream(spark, f"{folder}/topic"), ends)
    q = stream.writeStream.format("memory").queryName("latest_only").trigger(availableNow=True).option(
        "checkpointLocation", f"{folder}/cp").start()
    q.awaitTermination()
    got = spark.table("latest_only")
    assert got.count() == 10 and got.filter(F.col("offset") < 1000).count() == 0


def test_bulk_payload_pairs_action_and_document(spark):
    import json

    from txnflow.sinks.index import bulk_lines

    docs = generate_transactions(spark, 20, seed=4).withColumn("doc_id", F.col("transactionId"))
    lines = [r.line for r in bulk_lines(docs.coalesce(1)).collect()]
    assert len(lines) == 40
    for action, doc in zip(lines[::2], lines[1::2]):
        a, d = json.loads(action), json.loads(doc)
        assert a["index"]["_index"] == "transactions" and a["index"]["_id"] == d["transactionId"]
        assert list(d) == FIELDS


def test_kafka_start_from_committed_offsets(spark):
    import json

    from txnflow.sources.topic import committed_start, kafka_starting_offsets

    assert json.loads(kafka_starting_offsets("t", {1: 5, 0: 7})) == {"t": {"0": 7, "1": 5}}
    t0 = dt.datetime(2026, 11, 2)
    # Made-up commit log: partition 0 rewound to 3 later; partition 1 committed twice.
    commits = spark.createDataFrame(
        [("g", "t", 0, 9, t0), ("g", "t", 0, 3, t0 + dt.timedelta(minutes=1)), ("g", "t", 1, 4, t0),
         ("g", "t", 1, 6, t0), ("h", "t", 0, 100, t0)],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp",
    )
    assert json.loads(committed_start(commits, "g", "t")) == {"t": {"0": 3, "1": 6}}


def test_production_tables_keep_whole_text():
    from txnflow.sinks.jdbc import jdbc_ledger, jdbc_replay_rows, jdbc_window_stores

    url = "jdbc:postgresql://host/db"
    tables = [jdbc_ledger(url).target, jdbc_replay_rows(url).target, *(s.target for s in jdbc_window_stores(url))]
    for table in tables:
        assert "VARCHAR" not in table.ddl and "DOUBLE," not in table.ddl
    assert '"transactionId" TEXT NOT NULL PRIMARY KEY' in tables[0].ddl and '"total_amount" DOUBLE PRECISION' in tables[1].ddl
