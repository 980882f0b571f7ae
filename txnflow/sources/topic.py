"""The transaction topic as a source.

Offline, a topic is a Parquet export with the Kafka record columns (key, value, topic,
partition, offset, msg_ts). Live, it is Spark's Kafka source; ``kafka_stream`` maps the same
start positions onto its options. Both give DataFrames with the same columns, so every job
downstream is written once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.decode import distinct_messages
from txnflow.schema import MESSAGE_ID, TOPIC_MESSAGE
from txnflow.sources.tables import read_table

RAW_COLUMNS = ["key", "value", "partition", "offset", "msg_ts"]


def read_topic(spark: SparkSession, data_dir: str, name: str = "txn_messages") -> DataFrame:
    """The topic export as a bounded DataFrame, copies included."""
    return read_table(spark, data_dir, name)


def read_topic_earliest(spark: SparkSession, data_dir: str, name: str = "txn_messages") -> DataFrame:
    """Every message once, from the earliest offset, as raw key and value text."""
    return distinct_messages(read_topic(spark, data_dir, name)).select(*RAW_COLUMNS)


def read_topic_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic export, a folder or one file, as a stream: files are read in the order they arrive.

    Each file holds a slice of the topic; a job restarted from its checkpoint reads only files
    it has not seen. This stands in for the Kafka source where no broker is reachable.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_message_stream(stream: DataFrame) -> DataFrame:
    """Drop copies of a message (same topic, partition, offset) from a topic export stream.

    The ids of all messages read so far are kept as state, so a copy is dropped and a first
    arrival is kept however late either comes. An export ends, and so does its state. A live
    Kafka topic has no copies and needs no call.
    """
    return stream.dropDuplicates(MESSAGE_ID)


def start_from_latest(stream: DataFrame, ends: DataFrame) -> DataFrame:
    """Keep only messages at or after the partition ends recorded when the job first started.

    ``ends`` holds (topic, partition, end_offset), one row per topic partition, so it is
    broadcast into the stream-static join. Partitions that appear later start at offset 0.
    """
    joined = stream.join(F.broadcast(ends), ["topic", "partition"], "left")
    return joined.filter(
        F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset"))
    ).drop("end_offset")


def recorded_ends(spark: SparkSession, topic_folder: str, record_path: str) -> DataFrame:
    """Partition ends of the topic at first start, recorded once under ``record_path``.

    A restarted job reads the recorded ends, so "latest" keeps meaning "after the first start".
    """
    from txnflow.sinks.batch_table import path_exists

    if not path_exists(spark, record_path):
        current = spark.read.schema(TOPIC_MESSAGE).parquet(topic_folder)
        partition_ends(current).write.mode("errorifexists").parquet(record_path)
    return spark.read.parquet(record_path)


def kafka_starting_offsets(topic: str, offsets: dict) -> str:
    """{partition: next offset} -> the Kafka source's ``startingOffsets`` JSON."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def committed_start(commits: DataFrame, group: str, topic: str) -> str:
    """``startingOffsets`` JSON resuming ``group`` from its latest commits on ``topic``
    (one row per partition is brought to the Spark driver)."""
    rows = latest_commits(commits, group, topic).select("partition", "committed_offset").collect()
    return kafka_starting_offsets(topic, {r["partition"]: r["committed_offset"] for r in rows})


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str | dict = "latest",
    group_prefix: str | None = None,
    extra_options: dict | None = None,
) -> DataFrame:
    """Spark's Kafka source with the topic's record columns.

    ``starting_offsets`` is "earliest", "latest" or {partition: offset} (for example the
    result of ``committed_offsets``). Needs the spark-sql-kafka package on the cluster.
    """
    if isinstance(starting_offsets, dict):
        starting_offsets = kafka_starting_offsets(topic, starting_offsets)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("msg_ts"),
    )


def latest_commits(group_offsets: DataFrame, group: str, topic: str | None = None) -> DataFrame:
    """The commit that counts per partition for one consumer group: the latest by commit time,
    ties broken by the larger offset. A later commit to a lower offset (a rewind) counts."""
    g = group_offsets.filter(F.col("group_id") == F.lit(group))
    if topic is not None:
        g = g.filter(F.col("topic") == F.lit(topic))
    best = F.max_by(
        F.col("committed_offset"), F.struct(F.col("committed_at"), F.col("committed_offset"))
    )
    return g.groupBy("topic", "partition").agg(best.alias("committed_offset"))


def read_from_committed(messages: DataFrame, group_offsets: DataFrame, group: str) -> DataFrame:
    """Messages at or after the group's committed offset in each partition.

    A partition without a commit for the group starts at its end, so it gives nothing.
    Commits for other topics or for partitions the topic does not have are ignored. The commit
    table holds one row per partition and topic, so it is broadcast.
    """
    start = latest_commits(group_offsets, group)
    unread = messages.join(F.broadcast(start), ["topic", "partition"], "inner").filter(
        F.col("offset") >= F.col("committed_offset")
    )
    return distinct_messages(unread).select(*RAW_COLUMNS)


def partition_ends(messages: DataFrame) -> DataFrame:
    """End offset (largest offset + 1) and distinct message count per topic partition."""
    return distinct_messages(messages).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset")
    )


def last_offsets(messages: DataFrame) -> dict[tuple[str, int], int]:
    """The last offset of each (topic, partition), one row per partition on the Spark driver."""
    return {(r[0], r[1]): r[2] for r in messages.groupBy("topic", "partition").agg(F.max("offset")).collect()}


__all__ = [
    "RAW_COLUMNS",
    "last_offsets",
    "distinct_message_stream",
    "recorded_ends",
    "start_from_latest",
    "committed_start",
    "kafka_starting_offsets",
    "kafka_stream",
    "latest_commits",
    "partition_ends",
    "read_from_committed",
    "read_topic",
    "read_topic_earliest",
    "read_topic_stream",
]
