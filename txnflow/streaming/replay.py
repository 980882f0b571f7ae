"""Replay job: the whole topic from the earliest offset, strictly decoded, printed and inserted
into the snake-case transactions table."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.timefmt import parse_event_time
from txnflow.operators.decode import RejectedMessageError, accepted, rejected, require_accepted, strict_decode
from txnflow.schema import FIELDS, SNAKE_COLUMNS
from txnflow.sinks.batch_table import BatchTable
from txnflow.sinks.console import print_rows
from txnflow.sinks.offsets import CommitLog
from txnflow.sinks.stores import QUARANTINE, REPLAY, RowStore

__all__ = ["RejectedMessageError", "ReplayJob", "replay_stores", "snake_case_columns", "start_replay"]


def snake_case_columns(a: DataFrame):
    """Decoded fields -> snake-case replay columns (event time parsed)."""
    return [
        parse_event_time(F.col(f)).alias(s) if f == "transactionDate" else F.col(f).alias(s)
        for f, s in zip(FIELDS, SNAKE_COLUMNS)
    ]


@dataclass
class ReplayJob:
    """Per micro-batch: strict decode, stop or quarantine on rejects, print, insert with retries.

    ``store`` remembers each stored message by (partition, offset), so a retried write or a
    rerun over the same messages inserts nothing twice.
    """

    store: RowStore
    quarantine: BatchTable
    stop_on_reject: bool = True
    console: bool = True
    retries: int = 5
    retry_wait_seconds: float = 1.0
    commits: CommitLog | None = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times below; keep it so the source and any stateful step
        # before this sink run once per batch. An empty batch changes nothing.
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        s = strict_decode(batch).persist()
        try:
            bad = rejected(s)
            if self.stop_on_reject:
                require_accepted(s)
            else:
                self.quarantine.write(bad.select("partition", "offset", "key", "value", "reason"), batch_id)
            rows = accepted(s).select(
                *snake_case_columns(s),
                F.col("partition").alias("_partition"),
                F.col("offset").alias("_offset"),
            )
            if self.console:
                print_rows(rows.drop("_partition", "_offset"))
            self._insert(spark, rows, batch_id)
        finally:
            s.unpersist()
        if self.commits is not None:
            self.commits.record(batch, batch_id)

    def _insert(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        for attempt in range(self.retries + 1):
            try:
                self.store.insert_new(spark, rows, batch_id)
                return
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(self.retry_wait_seconds)


def replay_stores(work: str, base: DataFrame | None = None, stop_on_reject: bool = True,
                  console: bool = True) -> ReplayJob:
    if base is not None:
        base = base.select(*SNAKE_COLUMNS).withColumn("_partition", F.lit(None).cast("int")).withColumn(
            "_offset", F.lit(None).cast("long")
        )
    return ReplayJob(
        store=RowStore(f"{work}/transactions", REPLAY, base),
        quarantine=BatchTable(f"{work}/quarantine", QUARANTINE),
        stop_on_reject=stop_on_reject,
        console=console,
    )


def start_replay(stream: DataFrame, job: ReplayJob, checkpoint: str, available_now: bool = True,
                 interval: str = "1 second"):
    """Start the replay query: one micro-batch per second (the Kafka source's
    ``maxOffsetsPerTrigger`` bounds its size), or everything available and stop."""
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
