"""Jobs that write what they return: window tables, index documents, repaired messages, and the
ingest job run as a consumer group.

Each takes the folder of its stores as ``work``. A rerun with the same folder repeats nothing;
without one, a fresh folder under the session's checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.json_codec import encode_json
from txnflow.operators.decode import rejected
from txnflow.operators.repair import repaired_fields
from txnflow.operators.stores import first_per_id, ingest_reject_reason, last_per_id
from txnflow.operators.windows import window_totals
from txnflow.plans._inputs import decoded, formed, kept, messages, stored, strict, table
from txnflow.plans.sales import history_sales
from txnflow.plans.streams import topic_stream
from txnflow.schema import FIELDS, WINDOW_MONEY
from txnflow.session import work_dir
from txnflow.sinks.batch_table import BatchTable, path_exists
from txnflow.sinks.index import post_bulk, write_bulk
from txnflow.sinks.offsets import CommitLog
from txnflow.sinks.stores import ORDER_BY_PRODUCT, ORDER_BY_WINDOW, PUBLISHED, QUARANTINE, RowStore
from txnflow.sources.offset_stream import opens, read_offset_stream, run_to_end
from txnflow.sources.tables import table_path
from txnflow.sources.topic import latest_commits
from txnflow.streaming.aggregate import aggregation_stores, start_aggregation
from txnflow.streaming.ingest import ingest_stores, start_ingest

START = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("start_offset", T.LongType())]
)


def rebuild_window_sinks(
    spark: SparkSession, data_dir: str, work: str | None = None, seconds: int = 300
) -> DataFrame:
    """Both window tables anew from history and topic; a transaction in both counts as the topic's.

    Each table is replaced as one unit: readers see the old rows until the new ones are committed.
    """
    work = work or work_dir(spark, "window-tables")
    columns = ["event_time", "productCategory", "transactionId", "totalAmount"]
    topic = kept(spark, data_dir).select(*columns)
    ids = topic.select("transactionId").filter(F.col("transactionId").isNotNull())
    history = history_sales(spark, data_dir).join(ids, "transactionId", "left_anti")
    by_category = BatchTable(f"{work}/order_by_product", ORDER_BY_PRODUCT)
    by_category.write(
        window_totals(topic.unionByName(history), ["productCategory"], seconds, amount_as="decimal"), 0
    )
    rows = by_category.read(spark)
    by_window = rows.groupBy("event_hour").agg(
        F.sum("num_orders").alias("num_orders"), F.sum("total_amount").cast(WINDOW_MONEY).alias("total_amount")
    )
    BatchTable(f"{work}/order_by_window", ORDER_BY_WINDOW).write(by_window, 0)
    return rows


def deliver_index_documents(
    spark: SparkSession, data_dir: str, index: str = "transactions", url: str | None = None, work: str | None = None
) -> DataFrame:
    """Send the documents that the topic creates or changes to the search index at ``url``.

    Without a ``url`` the bulk payload is written as text files for any bulk client. Documents are
    written whole and by id. What was sent is remembered under ``work``, so a later run with the same
    folder sends only what has changed since.
    """
    work = work or work_dir(spark, "index-delivery")
    known = ingest_stores(work, None, table(spark, data_dir, "index_docs")).index
    arrival = ["msg_ts", "partition", "offset"]
    msgs = formed(spark, data_dir).filter(F.col("transactionId").isNotNull())
    latest = last_per_id(msgs.select(*FIELDS, *arrival), columns=[*FIELDS, *arrival])
    held = known.read(spark).select("doc_id", F.struct(*FIELDS).alias("_held"))
    both = latest.withColumn("doc_id", F.col("transactionId")).join(held, "doc_id", "left")
    changed = both.filter(~F.struct(*FIELDS).eqNullSafe(F.col("_held")))
    action = F.when(F.col("_held").isNull(), F.lit("create")).otherwise(F.lit("replace"))
    docs = stored(changed.select("doc_id", action.alias("action"), *FIELDS, *arrival), "index-documents")
    if url:
        post_bulk(docs, url, index)
    else:
        write_bulk(docs, work_dir(spark, "bulk"), index)
    known.upsert(spark, docs, known.table.last_batch(spark) + 1)
    return docs.select("doc_id", "action", encode_json([F.col(f) for f in FIELDS]).alias("doc"))


def repair_rejected_messages(
    spark: SparkSession, data_dir: str, topic: str = "sales_txn_repaired", work: str | None = None, run: int = 0
) -> DataFrame:
    """Publish rejected messages again whose content is complete but wrongly written.

    The topic is a table under ``work`` that remembers each message's origin: repeating a ``run``
    replaces what it published, and a later run adds only messages that no earlier one did. What
    cannot be repaired goes to the quarantine table beside it.
    """
    work = work or work_dir(spark, "repair")
    fields = repaired_fields(F.col("value"))
    tried = stored(
        rejected(strict(spark, data_dir)).select("partition", "offset", "key", "value", "reason", fields.alias("_r")),
        "repairs",
    )
    good = tried.filter(F.col("_r").isNotNull()).select(
        "partition", "offset", F.col("_r.transactionId").alias("key"),
        encode_json([F.col(f"_r.{f}") for f in FIELDS]).alias("value"),
    )
    published = RowStore(f"{work}/{topic}", PUBLISHED)
    published.insert_new(spark, good.withColumnsRenamed({"partition": "_partition", "offset": "_offset"}), run)
    BatchTable(f"{work}/quarantine", QUARANTINE).write(tried.filter(F.col("_r").isNull()), run)
    return good


def _first_start(msgs: DataFrame, offsets: DataFrame, group: str, start: str) -> DataFrame:
    """Where each partition starts when the group runs for the first time."""
    ends = msgs.groupBy("topic", "partition").agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))
    commits = latest_commits(offsets, group)
    position: dict[str, Column] = {
        "earliest": F.col("first"),
        "latest": F.col("end"),
        "committed": F.coalesce("committed_offset", "end"),
    }
    return ends.join(commits, ["topic", "partition"], "left").select(
        "topic", "partition", position[start].alias("start_offset")
    )


def group_stream(spark: SparkSession, data_dir: str, group: str, start: str, work: str) -> tuple[DataFrame, DataFrame]:
    """What a consumer group has not read yet, as a stream, and where each partition begins and ends
    (topic, partition, start_offset, end_offset).

    ``start`` (committed, earliest or latest) decides at the first run with a ``work`` folder and is kept
    there. A partition that appears later is read from its beginning.
    """
    msgs = messages(spark, data_dir)
    first_start = BatchTable(f"{work}/first_start", START)
    if not path_exists(spark, f"{work}/first_start/_commits"):
        first_start.write(_first_start(msgs, table(spark, data_dir, "group_offsets"), group, start), 0)
    partition = ["topic", "partition"]
    ranges = msgs.groupBy(*partition).agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end_offset"))
    ranges = stored(ranges.join(first_start.read(spark), partition, "left").select(
        *partition, F.coalesce("start_offset", "first").alias("start_offset"), "end_offset"), "ranges")
    path = table_path(data_dir, "txn_messages")
    if opens(path):
        places = ranges.collect()  # one row per partition
        return read_offset_stream(spark, path, {r["partition"]: r["start_offset"] for r in places},
                                  {r["partition"]: r["end_offset"] for r in places}), ranges
    # One row per topic partition, so the start positions are broadcast.
    starts = F.broadcast(ranges.drop("end_offset"))
    stream = topic_stream(spark, data_dir, drop_copies=False).join(starts, partition)
    return stream.filter(F.col("offset") >= F.col("start_offset")).drop("start_offset"), ranges


def run_aggregation_for_group(spark: SparkSession, data_dir: str, group: str = "agg-windows", start: str = "committed",
                              work: str | None = None, seconds: int = 300, delay_seconds: int = 15) -> DataFrame:
    """Run the window aggregation as a consumer group and return the windows that this run finished.

    ``start`` (committed, earliest or latest) holds for the first run with a ``work`` folder; later runs
    read what arrived since. Offsets are recorded after both window tables hold a batch. Lateness
    depends on the messages that the group reads, not on older ones.
    """
    work = work or work_dir(spark, "group-windows")
    stream, ranges = group_stream(spark, data_dir, group, start, work)
    job = aggregation_stores(work, seconds=seconds, delay_seconds=delay_seconds)
    job.commits = CommitLog(f"{work}/offsets", group)
    before = job.by_category.table.last_batch(spark)
    ends = {(r["topic"], r["partition"]): r["end_offset"] - 1 for r in ranges.filter("start_offset < end_offset").collect()}
    run_to_end(start_aggregation(stream, job, f"{work}/checkpoint", available_now=False, interval="0 seconds", ends=ends))
    rows = job.by_category.table.read(spark, with_batch=True).filter(F.col("batch_id") > before)
    return rows.drop("batch_id").withColumn("total_amount", F.col("total_amount").cast("double"))


def run_ingest_for_group(
    spark: SparkSession, data_dir: str, group: str = "ingest-ledger", start: str = "committed", work: str | None = None
) -> DataFrame:
    """Run the ingest job as a consumer group and report per partition what it read and stored.

    ``start`` (committed, earliest or latest) holds for the first run with a ``work`` folder;
    later runs go on from there. Offsets are recorded after both stores hold a batch, so a stopped
    run loses and repeats no id.
    """
    work = work or work_dir(spark, "group-ingest")
    stream, ranges = group_stream(spark, data_dir, group, start, work)
    job = ingest_stores(work, table(spark, data_dir, "ledger_rows"), table(spark, data_dir, "index_docs"))
    job.commits = CommitLog(f"{work}/offsets", group)
    partition = ["topic", "partition"]

    def positions() -> DataFrame:
        done = latest_commits(job.commits.read(spark), group)
        known = ranges.join(done, partition, "left")
        return known.select(*partition, F.coalesce("committed_offset", "start_offset").cast("long").alias("start_offset"))

    starts = stored(positions(), "starts")
    stored_before = stored(job.ledger.read(spark).select("transactionId"), "ledger-ids")
    run_to_end(start_ingest(stream, job, f"{work}/checkpoint", available_now=False, interval="0 seconds"))

    # One row per topic partition, so the start positions are broadcast.
    read = decoded(spark, data_dir).join(F.broadcast(starts), partition).filter(F.col("offset") >= F.col("start_offset"))
    counts = read.groupBy(*partition).agg(
        F.count("*").alias("messages"), F.count(ingest_reject_reason()).alias("rejected")
    )
    taken = read.filter(ingest_reject_reason().isNull())
    first = first_per_id(taken, columns=["transactionId", *partition]).join(stored_before, "transactionId", "left_anti")
    inserted = first.groupBy(*partition).agg(F.count("*").alias("inserted"))
    ends = positions().withColumnRenamed("start_offset", "committed_offset")
    report = starts.join(ends, partition).join(counts, partition, "left").join(inserted, partition, "left")
    return report.select("partition", "start_offset", "committed_offset", "messages", "rejected", "inserted").fillna(
        0, ["messages", "rejected", "inserted"]
    )
