"""A Parquet table written one micro-batch at a time, append-only.

Rows live under ``<path>/batch_id=<n>/attempt=<a>/``. Every write of a batch is a new attempt
and nothing is ever deleted; after the rows are written, an empty marker file named after the
batch id and attempt is created in ``<path>/_commits`` (one file-system call, no Spark job). Readers take, for each batch id, the latest committed
attempt only, so repeating a batch after a failure leaves the table as if it ran once, and an
attempt that died half-way is never read. Readers can also ask for the rows written before a
batch, which is what insert-if-absent and append-if-absent compare against.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
ATTEMPT = "attempt"
COMMITS = T.StructType([T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _mark_committed(spark: SparkSession, folder: str, batch_id: int, attempt: str) -> None:
    fs, p = _fs(spark, f"{folder}/{batch_id:020d}.{attempt}")
    fs.create(p, False).close()


def _committed(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Latest committed attempt per batch id, from the marker file names."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    latest: dict[int, str] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(".") or "." not in name:
            continue
        batch, attempt = name.split(".", 1)
        b = int(batch)
        if b not in latest or attempt > latest[b]:
            latest[b] = attempt
    return sorted(latest.items())


class BatchTable:
    """Parquet table with one partition per writing batch; ``base`` rows count as batch -1."""

    def __init__(self, path: str, schema: T.StructType, base: DataFrame | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.base = base

    def _commits(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(_committed(spark, f"{self.path}/_commits"), COMMITS)

    def _stored(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(
            [*self.schema.fields, T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        )
        if path_exists(spark, self.path):
            rows = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
            # One row per committed batch: small, bounded by the number of batches.
            rows = rows.join(F.broadcast(self._commits(spark)), [BATCH, ATTEMPT], "left_semi")
        else:
            rows = spark.createDataFrame([], full)
        df = rows.drop(ATTEMPT)
        if self.base is not None:
            base = self.base.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            df = base.withColumn(BATCH, F.lit(-1).cast("long")).unionByName(df)
        return df

    def read(self, spark: SparkSession, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """All rows, or those written by batches before ``before``."""
        df = self._stored(spark)
        if before is not None:
            df = df.filter(F.col(BATCH) < F.lit(before))
        return df if with_batch else df.drop(BATCH)

    def last_batch(self, spark: SparkSession) -> int:
        """The latest batch that was written, or -1."""
        return max((batch for batch, _ in _committed(spark, f"{self.path}/_commits")), default=-1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a new attempt of batch ``batch_id`` and commit it."""
        spark = df.sparkSession
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (
            out.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .withColumn(ATTEMPT, F.lit(attempt))
            .write.mode("append")
            .partitionBy(BATCH, ATTEMPT)
            .option("compression", "zstd")
            .parquet(self.path)
        )
        _mark_committed(spark, f"{self.path}/_commits", batch_id, attempt)
