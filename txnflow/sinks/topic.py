"""Publishing messages to a topic: Kafka when a broker is configured, else a Parquet folder
with the record columns (key, value), which is how topic exports are exchanged offline."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, topic_path: str | None = None, kafka_servers: str | None = None,
            topic: str | None = None) -> None:
    """Bulk-publish (key, value) rows, in Kafka or as a Parquet export folder."""
    if kafka_servers:
        (
            messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
    else:
        messages.select("key", "value").write.mode("append").parquet(topic_path)


def start_publishing(messages: DataFrame, checkpoint: str, topic_path: str | None = None,
                     kafka_servers: str | None = None, topic: str | None = None, available_now: bool = True):
    """Stream (key, value) rows to a sink topic. The Kafka sink and the file sink both commit
    per batch against the checkpoint, so a restart publishes no batch twice (the file sink
    is exactly-once; Kafka delivery is at-least-once within a failed batch)."""
    writer = messages.select("key", "value").writeStream.option("checkpointLocation", checkpoint)
    if kafka_servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
    else:
        writer = writer.format("parquet").option("path", topic_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
