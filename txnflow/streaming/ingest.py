"""Ingest job: the topic into the ledger (first message per id) and the index (last per id)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.decode import decode_rows, distinct_messages
from txnflow.operators.stores import (
    decode_documents,
    ends_per_id,
    first_per_id,
    ingest_reject_reason,
    last_per_id,
    ledger_candidates,
)
from txnflow.schema import FIELDS, LEDGER_COLUMNS
from txnflow.sinks.batch_table import BatchTable
from txnflow.sinks.offsets import CommitLog
from txnflow.sinks.stores import QUARANTINE, IndexStore, LedgerStore


@dataclass
class IngestJob:
    """Writes each micro-batch to the ledger, the index and a quarantine table.

    Messages that are malformed, carry no transactionId or have an amount that does not fit the
    ledger's decimal(10,2) are quarantined with a reason; the overflowing ones still reach the
    index, which keeps amounts as sent.
    """

    ledger: LedgerStore
    index: IndexStore
    quarantine: BatchTable
    batches: list[int] = field(default_factory=list)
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
        # Copies of a message change neither store, so only set-aside messages are made distinct;
        # only these keep their raw text.
        decoded = decode_rows(batch, ["key", "msg_ts", "value"], with_keys=False)
        decoded = decoded.withColumn("reason", ingest_reject_reason())
        decoded = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        arrival = ["msg_ts", "partition", "offset"]
        with_id = decoded.filter(~F.col("malformed") & F.col("transactionId").isNotNull())
        ends = ends_per_id(with_id.select(*FIELDS, *arrival)).persist()
        try:
            first = first_per_id(ledger_candidates(ends), columns=LEDGER_COLUMNS)
            self.ledger.insert_if_absent(spark, first, batch_id)
            last = last_per_id(ends, columns=[*FIELDS, *arrival])
            self.index.upsert(spark, last.withColumn("doc_id", F.col("transactionId")), batch_id)
            self.quarantine.write(distinct_messages(decoded.filter(F.col("reason").isNotNull())), batch_id)
        finally:
            ends.unpersist()
            decoded.unpersist()
        if self.commits is not None:
            self.commits.record(batch, batch_id)
        self.batches.append(batch_id)


def ingest_stores(work: str, ledger_base: DataFrame | None, index_docs: DataFrame | None) -> IngestJob:
    """Stores of one ingest deployment under folder ``work``."""
    base_docs = None
    if index_docs is not None:
        base_docs = decode_documents(index_docs).withColumn("msg_ts", F.lit(None).cast("timestamp"))
        base_docs = base_docs.withColumn("partition", F.lit(None).cast("int")).withColumn(
            "offset", F.lit(None).cast("long")
        )
    return IngestJob(
        ledger=LedgerStore(f"{work}/ledger", ledger_base),
        index=IndexStore(f"{work}/index", base_docs),
        quarantine=BatchTable(f"{work}/quarantine", QUARANTINE),
    )


def start_ingest(
    stream: DataFrame, job: IngestJob, checkpoint: str, available_now: bool = True, interval: str | None = None
):
    """Start the ingest query; ``available_now`` reads what is there and stops."""
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "10 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, stream: DataFrame, job: IngestJob, checkpoint: str) -> None:
    """Run the ingest query over everything available, then return."""
    q = start_ingest(stream, job, checkpoint)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
