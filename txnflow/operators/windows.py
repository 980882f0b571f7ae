"""Event-time windows, the per-record watermark and window totals.

Windows are tumbling, aligned to the epoch in UTC, start inclusive and end exclusive. The
watermark follows the arrival order of the topic (broker time, then partition, then offset):
a message is late when its window ended at least ``delay`` before the largest event time seen
in earlier arrivals, and a window is finished once the largest event time of all messages is
``delay`` past its end. "Largest event time among earlier arrivals" is a running maximum over
one global order, computed in two levels by ``operators.ordering.with_running_max``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.money import to_cents
from txnflow.operators.ordering import key_range_bounds, with_key_range_bucket, with_running_max
from txnflow.schema import ARRIVAL_ORDER, WINDOW_MONEY

MICROS = 1_000_000


def window_start(ts: Column, seconds: int = 300) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS)))


def order_totals(amount_as: str = "double") -> list[Column]:
    """num_orders (non-null ids, repeats included) and total_amount (sum of cents)."""
    total = F.sum(to_cents(F.col("totalAmount")))
    total = total.cast("double") if amount_as == "double" else total.cast(WINDOW_MONEY)
    return [F.count("transactionId").alias("num_orders"), total.alias("total_amount")]


def _cast_total(total: Column, amount_as: str) -> Column:
    return total.cast("double") if amount_as == "double" else total.cast(WINDOW_MONEY)


def window_totals(
    df: DataFrame,
    keys: list[str],
    seconds: int = 300,
    time_col: str = "event_time",
    amount_as: str = "double",
    per_message: bool = False,
) -> DataFrame:
    """Orders and revenue per window (``event_hour`` = window start) and grouping keys.

    A null key is its own group. Partial aggregation runs before the shuffle, so a hot
    category or customer costs one row per task, not one row per message.

    ``per_message=True`` is for input that may still hold copies of a message (same topic,
    partition, offset): a first aggregation keyed by the message id folds the copies (they are
    equal, so ``max`` is the value) and the second gives the totals. Both aggregations keep
    fixed-width buffers, so they run as hash aggregations, and the only wide shuffle carries a
    few narrow columns per message instead of the raw JSON text.
    """
    hour = window_start(F.col(time_col), seconds).alias("event_hour")
    if not per_message:
        return df.groupBy(hour, *keys).agg(*order_totals(amount_as))
    per_msg = df.groupBy(hour, *keys, "topic", "partition", "offset").agg(
        F.max(F.col("transactionId").isNotNull().cast("int")).alias("_has_id"),
        F.max(to_cents(F.col("totalAmount"))).alias("_cents"),
    )
    return per_msg.groupBy("event_hour", *keys).agg(
        F.sum("_has_id").cast("long").alias("num_orders"),
        _cast_total(F.sum("_cents"), amount_as).alias("total_amount"),
    )


def arrival_bounds(messages: DataFrame, buckets: int) -> list[tuple]:
    """Balanced arrival-order ranges (msg_ts, partition, offset) from a sample of ``messages``."""
    return key_range_bounds(messages.select(*ARRIVAL_ORDER), ARRIVAL_ORDER, buckets)


def with_arrival_max(df: DataFrame, bounds: list[tuple], time_col: str = "event_time") -> DataFrame:
    """Add ``max_before`` (largest ``time_col`` among earlier arrivals; null for the first
    arrival) and ``max_all`` (largest of all rows). Arrival order is broker time, then
    partition, then offset; ``bounds`` cut it into ranges (see ``arrival_bounds``)."""
    b = with_key_range_bucket(df, ARRIVAL_ORDER, bounds, "_arrival_bucket")
    return with_running_max(b, time_col, ARRIVAL_ORDER, "_arrival_bucket").drop("_arrival_bucket")


def with_watermark_flags(
    kept: DataFrame,
    bounds: list[tuple],
    seconds: int = 300,
    delay_seconds: int = 15,
) -> DataFrame:
    """Per-record watermark over kept messages.

    Adds ``window_start``, ``watermark`` (max_before - delay, null for the first arrival),
    ``late`` (window end <= watermark) and ``finished`` (window end <= max_all - delay).
    """
    x = with_arrival_max(kept, bounds)
    start = window_start(F.col("event_time"), seconds)
    end_us = F.unix_micros(F.col("window_start")) + F.lit(seconds * MICROS)
    delay = F.lit(delay_seconds * MICROS)
    return (
        x.withColumn("window_start", start)
        .withColumn("watermark", F.timestamp_micros(F.unix_micros(F.col("max_before")) - delay))
        .withColumn("late", F.coalesce(end_us <= F.unix_micros(F.col("watermark")), F.lit(False)))
        .withColumn("finished", end_us <= F.unix_micros(F.col("max_all")) - delay)
    )


def finished_window_totals(
    flagged: DataFrame, keys: list[str], seconds: int = 300, amount_as: str = "double"
) -> DataFrame:
    """Totals of finished windows over messages that were not late: what an append-mode
    streaming aggregation emits once the whole topic has been read."""
    on_time = flagged.filter(~F.col("late") & F.col("finished"))
    return window_totals(on_time, keys, seconds, amount_as=amount_as)


def open_window_totals(flagged: DataFrame, keys: list[str], seconds: int = 300) -> DataFrame:
    """Totals of windows not yet finished at the end of the topic (not-late messages only)."""
    still_open = flagged.filter(~F.col("late") & ~F.col("finished"))
    return window_totals(still_open, keys, seconds)
