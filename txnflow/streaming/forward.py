"""Forwarding job: every accepted transaction from the topic to a sink topic, unkeyed, in the
ledger's layout (the parsed event time as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_codec import encode_json
from txnflow.functions.timefmt import format_event_time, parse_event_time
from txnflow.operators.decode import decode_rows
from txnflow.schema import LEDGER_COLUMNS
from txnflow.sinks.topic import start_publishing


def ledger_layout_stream(stream: DataFrame) -> DataFrame:
    """Topic stream -> (key null, value JSON) for well-formed messages with an id."""
    d = decode_rows(stream, [], with_keys=False).filter(
        ~F.col("malformed") & F.col("transactionId").isNotNull()
    )
    cols = [
        format_event_time(parse_event_time(F.col("transactionDate"))).alias(c)
        if c == "transactionDatetime"
        else F.col(c)
        for c in LEDGER_COLUMNS
    ]
    return d.select(F.lit(None).cast("string").alias("key"), encode_json(cols).alias("value"))


def start_forwarding(stream: DataFrame, checkpoint: str, topic_path: str | None = None,
                     kafka_servers: str | None = None, topic: str | None = None, available_now: bool = True):
    return start_publishing(ledger_layout_stream(stream), checkpoint, topic_path, kafka_servers, topic,
                            available_now)
