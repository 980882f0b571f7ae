"""Jobs over the raw topic: reading positions, copies, offsets, lag and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.operators.decode import distinct_messages
from txnflow.operators.ordering import block_buckets, with_running_max
from txnflow.operators.windows import MICROS, window_start
from txnflow.plans._inputs import kept, messages, table
from txnflow.sources.topic import RAW_COLUMNS, read_from_committed


def read_topic_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message once, from the earliest offset, as raw text: nothing decoded or dropped."""
    return distinct_messages(messages(spark, data_dir)).select(*RAW_COLUMNS)


def dedupe_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset); producer retries at other offsets all stay."""
    return distinct_messages(messages(spark, data_dir)).select(
        "key", "value", "topic", "partition", "offset", "msg_ts"
    )


def read_topic_from_committed(
    spark: SparkSession, data_dir: str, group: str = "ingest-ledger"
) -> DataFrame:
    """Resume a consumer group: messages at or after its latest committed offset per partition."""
    return read_from_committed(
        messages(spark, data_dir), table(spark, data_dir, "group_offsets"), group
    )


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed offset, partition end and unread messages per consumer group and partition.

    Every group is paired with every partition. Each message is handled once, whatever the
    number of groups: it is placed between the sorted offsets that groups committed in its
    partition. Counts per interval, added up from the end, are what each commit leaves unread.
    """
    key = ["topic", "partition"]
    offsets = table(spark, data_dir, "group_offsets")
    commits = offsets.groupBy("group_id", *key).agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset")
    )
    cuts = commits.groupBy(*key).agg(F.collect_set("committed_offset").alias("cuts"))
    msgs = distinct_messages(messages(spark, data_dir).select(*key, "offset")).join(cuts, key, "left")
    below = F.array_max(F.filter("cuts", lambda c: c <= F.col("offset")))
    counts = msgs.groupBy(*key, below.alias("cut")).agg(
        F.count("*").alias("messages"), (F.max("offset") + 1).alias("end_offset")
    )
    parts = counts.groupBy(*key).agg(
        F.max("end_offset").alias("end_offset"),
        F.collect_list(F.struct("cut", "messages")).alias("intervals"),
    )
    pairs = offsets.select("group_id").distinct().crossJoin(parts).join(commits, ["group_id", *key], "left")
    unread = F.filter("intervals", lambda i: F.col("committed_offset").isNull() | (i["cut"] >= F.col("committed_offset")))
    lag = F.aggregate(unread, F.lit(0).cast("long"), lambda n, i: n + i["messages"])
    return pairs.select("group_id", "partition", "committed_offset", "end_offset", lag.alias("lag"))


def offset_gap_report(spark: SparkSession, data_dir: str, block: int = 1 << 20) -> DataFrame:
    """Runs of offsets missing between each partition's first and last message.

    The next present offset after each offset is found in two levels: inside blocks of
    ``block`` consecutive offsets (a window over at most ``block`` rows), and, for the last
    offset of a block, the first offset of the next non-empty block (a window over the small
    per-block table). A hot partition is therefore split across many tasks.
    """
    offs = (
        messages(spark, data_dir)
        .select("partition", "offset")
        .distinct()
        .withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    )
    inside = Window.partitionBy("partition", "_blk").orderBy("offset")
    offs = offs.withColumn("_next", F.lead("offset").over(inside))
    blocks = offs.groupBy("partition", "_blk").agg(F.min("offset").alias("_first"))
    blocks = blocks.withColumn(
        "_next_block_first", F.lead("_first").over(Window.partitionBy("partition").orderBy("_blk"))
    ).select("partition", "_blk", "_next_block_first")
    nxt = offs.join(blocks, ["partition", "_blk"]).withColumn(
        "next_offset", F.coalesce(F.col("_next"), F.col("_next_block_first"))
    )
    gaps = nxt.filter(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select(
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def topic_throughput_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, null values and value bytes (UTF-8) per partition and hour of broker time."""
    size = F.octet_length("value").alias("size")
    msgs = distinct_messages(messages(spark, data_dir).select("topic", "partition", "offset", "msg_ts", size))
    return msgs.groupBy("partition", window_start(F.col("msg_ts"), 3600).alias("hour")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("size").isNull()).alias("null_values"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("value_bytes"),
    )


def out_of_order_rows_by_partition(
    spark: SparkSession, data_dir: str, block: int = 1 << 20
) -> DataFrame:
    """Event-time disorder per partition in offset order.

    A message is out of order when its event time is below the largest event time of earlier
    kept messages of its partition; max_lag_seconds is the largest such shortfall.
    """
    k = kept(spark, data_dir).select("partition", "offset", "event_time")
    k = k.withColumn("_blk", block_buckets("offset", block))
    x = with_running_max(k, "event_time", order=["offset"], bucket_col="_blk", group=["partition"])
    lag_s = (F.unix_micros("max_before") - F.unix_micros("event_time")) / F.lit(float(MICROS))
    ooo = F.col("event_time") < F.col("max_before")
    return x.groupBy("partition").agg(
        F.count("*").alias("messages"),
        F.count_if(ooo).alias("out_of_order"),
        F.max(F.when(ooo, lag_s)).alias("max_lag_seconds"),
    )


def arrival_delay_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Broker delay (msg_ts - event time, seconds) per partition: exact count and maximum,
    approximate p50, p90 and p99 (rank error at most 1/accuracy of the count)."""
    k = kept(spark, data_dir)
    delay = (F.unix_micros("msg_ts") - F.unix_micros("event_time")) / F.lit(float(MICROS))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        k.groupBy("partition")
        .agg(F.count("*").alias("messages"), q.alias("_q"), F.max(delay).alias("max_delay"))
        .select(
            "partition",
            "messages",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
            "max_delay",
        )
    )
