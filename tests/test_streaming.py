"""Streaming jobs on small topics built here (made-up transactions), and on the test tables."""

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from txnflow.operators.decode import decode_messages
from txnflow.operators.stores import ends_per_id
from txnflow.schema import TOPIC_MESSAGE
from txnflow.sinks.console import format_row
from txnflow.sources.topic import distinct_message_stream, read_topic_stream
from txnflow.streaming.ingest import ingest_stores, start_ingest
from txnflow.streaming.replay import RejectedMessageError, replay_stores, start_replay

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def message(tid, category, amount, when, offset, partition=0, arrival=None, **extra):
    """A made-up transaction message in the producer's format."""
    body = {
        "transactionId": tid, "productId": "product1", "productName": "watch",
        "productCategory": category, "productPrice": amount, "productQuantity": 1,
        "productBrand": "sony", "currency": "USD", "customerId": "user1",
        "transactionDate": when.strftime("%Y-%m-%dT%H:%M:%S.%f"), "paymentMethod": "credit_card",
        "totalAmount": amount,
    }
    body.update(extra)
    return (tid, json.dumps(body), "sales_txn", partition, offset, arrival or when)


def write_files(spark, rows_per_file):
    """Write each list of rows as its own Parquet file, in order, into a fresh folder; files get
    increasing modification times so a file stream reads them in that order."""
    folder = tempfile.mkdtemp(prefix="topic-")
    seen = set()
    for i, rows in enumerate(rows_per_file):
        df = spark.createDataFrame(rows, TOPIC_MESSAGE)
        df.coalesce(1).write.mode("append").parquet(folder)
        stamp = 1_700_000_000 + i
        for name in os.listdir(folder):
            if name.endswith(".parquet") and name not in seen:
                seen.add(name)
                os.utime(os.path.join(folder, name), (stamp, stamp))
    return folder


def _stream(spark, folder, per_trigger=None):
    return distinct_message_stream(read_topic_stream(spark, folder, "*.parquet", per_trigger))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


# Arrival order of the watermark fixture: (id, time after T0, category, amount), one file each.
LATE_FIXTURE = [
    [("t1", dt.timedelta(0), "home", 10), ("t2", dt.timedelta(minutes=4, seconds=59, microseconds=999999), "home", 20),
     ("t3", dt.timedelta(minutes=5), "sports", 5)],
    [("t4", dt.timedelta(minutes=5, seconds=14), "sports", 7)],
    [("t5", dt.timedelta(minutes=1), "home", 1)],
    [("t6", dt.timedelta(minutes=5, seconds=15), "home", 2)],
    [("t7", dt.timedelta(minutes=2), "home", 100)],
    [("t8", dt.timedelta(minutes=3), "home", 1000)],
    [("t9", dt.timedelta(minutes=10, seconds=15), "beauty", 3)],
]


def _late_files(spark):
    files, offset = [], 0
    for i, batch in enumerate(LATE_FIXTURE):
        rows = []
        for tid, delta, cat, amount in batch:
            rows.append(message(tid, cat, float(amount), T0 + delta, offset, arrival=T0 + dt.timedelta(hours=1, seconds=offset)))
            offset += 1
        files.append(rows)
    return files


def _uneven_files(spark):
    """Made-up messages of three partitions over three hours, one file per partition."""
    rows = [[message(f"{p}-{i}", "ab"[i % 2], 1.0 + p, T0 + dt.timedelta(minutes=3 * i, seconds=(37 * i + 11 * p) % 400), i, p,
                     T0 + dt.timedelta(minutes=3 * i, seconds=p)) for i in range(60)] for p in range(3)]
    rows[1].append(("none", "broken", "sales_txn", 1, 60, T0 + dt.timedelta(hours=9)))
    return rows


@pytest.fixture
def summer_time(monkeypatch):
    """A Spark driver in a zone where one hour of the night to 3 November 2024 comes twice."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_ingest_first_in_ledger_last_in_index(spark):
    # Made-up messages for id "a": amount 1 at offset 0, amount null at offset 2.
    rows = [message("a", "home", 1.0, T0, 0), message("b", "home", 3.0, T0, 1),
            message("a", "home", None, T0, 2, arrival=T0 + dt.timedelta(seconds=5))]
    folder = write_files(spark, [rows[:2], rows[2:]])
    work = tempfile.mkdtemp(prefix="ingest-")
    job = ingest_stores(work, None, None)
    for _ in range(2):  # the second run finds nothing new
        _run(start_ingest(_stream(spark, folder, 1), job, f"{work}/checkpoint"))
    ledger = {r["transactionId"]: r for r in job.ledger.read(spark).collect()}
    index = {r["doc_id"]: r for r in job.index.read(spark).collect()}
    assert float(ledger["a"]["totalAmount"]) == 1.0 and len(ledger) == 2
    assert index["a"]["totalAmount"] is None and index["b"]["totalAmount"] == 3.0
    # Repeating a batch (as after a failure) changes nothing.
    batch = spark.createDataFrame(rows[2:], TOPIC_MESSAGE)
    job.process(batch, 1)
    assert sorted(map(tuple, job.ledger.read(spark).collect())) == sorted(map(tuple, ledger.values()))


def test_replay_stops_or_quarantines(spark):
    # Made-up messages: one good, one with a missing key, one broken.
    good = message("g1", "home", 2.0, T0, 0)
    missing = ("m1", json.dumps({"transactionId": "m1"}), "sales_txn", 0, 1, T0 + dt.timedelta(seconds=1))
    broken = ("b1", '{"transactionId": "b1", "prod', "sales_txn", 0, 2, T0 + dt.timedelta(seconds=2))
    folder = write_files(spark, [[good, missing, broken]])
    work = tempfile.mkdtemp(prefix="replay-")
    job = replay_stores(work, stop_on_reject=True, console=False)
    q = start_replay(_stream(spark, folder), job, f"{work}/checkpoint")
    with pytest.raises(Exception) as err:
        q.awaitTermination()
    assert "offset 1: missing_key" in str(err.value)

    work = tempfile.mkdtemp(prefix="replay-")
    job = replay_stores(work, stop_on_reject=False, console=True)
    _run(start_replay(_stream(spark, folder), job, f"{work}/checkpoint"))
    rows = job.store.read(spark).collect()
    assert [r["transaction_id"] for r in rows] == ["g1"]
    assert rows[0]["transaction_date"] == dt.datetime(2024, 1, 1)
    reasons = sorted((r["offset"], r["reason"]) for r in job.quarantine.read(spark).collect())
    assert reasons == [(1, "missing_key"), (2, "not_object")]
    job.process(spark.createDataFrame([good], TOPIC_MESSAGE), 0)  # a retried batch
    assert job.store.read(spark).count() == 1
    line = format_row(list(job.store.read(spark).drop("_partition", "_offset").collect()[0]))
    assert line.startswith("+I[g1, product1, watch, home, 2.0, 1, sony, USD, user1, 2024-01-01 00:00:00")


def test_forwarding_restart_publishes_nothing_twice(spark):
    from txnflow.streaming.forward import start_forwarding

    rows = [message(f"f{i}", "home", 1.0, T0 + dt.timedelta(seconds=i), i) for i in range(6)]
    folder = write_files(spark, [rows[:3], rows[3:]])
    work = tempfile.mkdtemp(prefix="fwd-")
    for _ in range(2):
        _run(start_forwarding(_stream(spark, folder, 1), f"{work}/cp", topic_path=f"{work}/sink"))
    assert spark.read.parquet(f"{work}/sink").count() == 6


def test_batch_strict_decode_can_stop_on_first_reject(spark):
    from txnflow.operators.decode import RejectedMessageError, require_accepted, strict_decode

    good = message("g", "home", 1.0, T0, 0)
    bad = ("x", "[]", "sales_txn", 0, 1, T0 + dt.timedelta(seconds=1))  # made-up broken message
    with pytest.raises(RejectedMessageError, match="offset 1: not_object"):
        require_accepted(strict_decode(spark.createDataFrame([good, bad], TOPIC_MESSAGE)))
    assert require_accepted(strict_decode(spark.createDataFrame([good], TOPIC_MESSAGE))).count() == 1


def test_late_first_arrivals_are_kept(spark):
    """Partitions read one after the other: no message is taken for a copy or dropped as old."""
    rows = [[message(f"{p}-{i}", "a", 1.0, T0 + dt.timedelta(minutes=30 * i), i, p) for i in range(12)] for p in range(3)]
    folder = write_files(spark, [*rows, rows[0]])
    seen = tempfile.mkdtemp(prefix="seen-")
    stream = distinct_message_stream(read_topic_stream(spark, folder, max_files_per_trigger=1))
    stream.writeStream.option("checkpointLocation", f"{seen}/checkpoint").trigger(availableNow=True).start(f"{seen}/out", "parquet").awaitTermination()
    assert spark.read.parquet(f"{seen}/out").count() == 36


def test_ends_are_the_first_fitting_and_the_last_message(spark):
    amounts = {"a": [1e12, 5.0, 6.0, 7.0], "b": [3.0], "c": [1e12, 2e12]}  # made up; 1e12 does not fit the ledger
    rows = [message(i, "shoes", x, T0 + dt.timedelta(seconds=k), k) for i, xs in amounts.items() for k, x in enumerate(xs)]
    decoded = decode_messages(spark.createDataFrame([(*r[:3], n, *r[4:]) for n, r in enumerate(rows)], TOPIC_MESSAGE))
    ends = ends_per_id(decoded.drop("malformed", "key", "topic"))
    assert sorted((r.transactionId, r.totalAmount) for r in ends.collect()) == [("a", 5.0), ("a", 7.0), ("b", 3.0), ("c", 2e12)]
