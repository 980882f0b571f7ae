"""The ledger, the search index, the window tables and the replay table as batch-keyed stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.operators.stores import arrival_key, new_keys
from txnflow.schema import FIELDS, LEDGER, SNAKE, TRANSACTION, WINDOW_MONEY
from txnflow.sinks.batch_table import BatchTable

ORDER_BY_PRODUCT = T.StructType(
    [
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("productCategory", T.StringType()),
        T.StructField("num_orders", T.LongType()),
        T.StructField("total_amount", WINDOW_MONEY),
    ]
)
ORDER_BY_WINDOW = T.StructType([f for f in ORDER_BY_PRODUCT.fields if f.name != "productCategory"])

# Messages that came after their window was written, per batch.
LATE = T.StructType([T.StructField("dropped_rows", T.LongType())])

INDEX_DOC = T.StructType(
    [T.StructField("doc_id", T.StringType()), *TRANSACTION.fields,
     T.StructField("msg_ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType())]
)

QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Messages published again, with the place of the message each one stands for.
PUBLISHED = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
     T.StructField("_partition", T.IntegerType()), T.StructField("_offset", T.LongType())]
)

REPLAY = T.StructType(
    [*SNAKE.fields, T.StructField("_partition", T.IntegerType()), T.StructField("_offset", T.LongType())]
)


class DuplicateKeyError(RuntimeError):
    """An incoming id is already stored and the ledger was asked to fail instead of skipping."""


class LedgerStore:
    """Ledger table: one row per transactionId, the first accepted message wins."""

    def __init__(self, path: str, base: DataFrame | None = None, fail_on_existing: bool = False):
        self.table = BatchTable(path, LEDGER, base)
        self.fail_on_existing = fail_on_existing

    def insert_if_absent(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        """Insert the ids not stored by earlier batches; rows must hold one row per id."""
        stored = self.table.read(spark, before=batch_id).select("transactionId")
        if self.fail_on_existing:
            clash = rows.join(stored, "transactionId", "left_semi").limit(1).count()
            if clash:
                raise DuplicateKeyError(f"batch {batch_id} holds ids the ledger already stores")
        self.table.write(rows.join(stored, "transactionId", "left_anti"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class IndexStore:
    """Search index: one document per id; the document of the latest arrival replaces older ones."""

    def __init__(self, path: str, base_docs: DataFrame | None = None):
        self.table = BatchTable(path, INDEX_DOC, base_docs)

    def upsert(self, spark: SparkSession, docs: DataFrame, batch_id: int) -> None:
        """Write a batch of documents (one per id, with their arrival keys)."""
        self.table.write(docs, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The document of each id's latest arrival; stored documents without an arrival (the
        index as it was before the job) lose to any message. Ordering by arrival rather than
        by batch makes a late copy of an older message harmless."""
        stored = self.table.read(spark, with_batch=True)
        version = F.struct(arrival_key(), F.col("batch_id"))
        latest = stored.groupBy("doc_id").agg(F.max_by(F.struct(*FIELDS), version).alias("_d"))
        return latest.select("doc_id", "_d.*")


class WindowStore:
    """order_by_product / order_by_window: append a window (and category) at most once."""

    def __init__(self, path: str, keys: list[str], base: DataFrame | None = None):
        schema = ORDER_BY_PRODUCT if "productCategory" in keys else ORDER_BY_WINDOW
        self.table = BatchTable(path, schema, base)
        self.keys = keys

    def append_absent(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        # Only stored rows of the same hours can clash, so only these are read.
        first, last = rows.agg(F.min(F.unix_micros("event_hour")), F.max(F.unix_micros("event_hour"))).first()
        stored = self.table.read(spark, before=batch_id)
        if first is not None:
            hours = [F.timestamp_micros(F.lit(us)) for us in (first, last)]
            stored = stored.filter(F.col("event_hour").isNull() | F.col("event_hour").between(*hours))
        self.table.write(new_keys(stored, rows, self.keys), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class RowStore:
    """Append-only rows remembered by message (partition, offset), so a retried batch or a rerun
    over the same messages stores nothing twice."""

    def __init__(self, path: str, schema: T.StructType, base: DataFrame | None = None):
        self.table = BatchTable(path, schema, base)

    def insert_new(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        stored = self.table.read(spark, before=batch_id).select("_partition", "_offset")
        self.table.write(rows.join(stored, ["_partition", "_offset"], "left_anti"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)
