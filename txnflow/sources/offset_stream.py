"""A topic export read as a stream by offset ranges, as Spark's Kafka source reads a live topic.

Each batch takes at most ``batch_messages`` offsets, in order, from where the partitions' last batch
ended; Spark keeps these positions in the query's checkpoint. A first start at given offsets reads no
older message: row groups that lie outside a range are skipped by their statistics.

Tasks read Parquet with pyarrow, so the export must be in a store that pyarrow opens: a mounted
folder, S3, Google Cloud Storage, or HDFS with its native client. ``topic.read_topic_stream`` reads an
export from any store that Spark opens, whole files at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from txnflow.schema import TOPIC_MESSAGE

NAME = "topic_offsets"
BATCH_MESSAGES = 5_000_000
TASK_MESSAGES = 250_000  # offsets that one task reads


@dataclass
class OffsetRange(InputPartition):
    partition: int
    start: int
    end: int


class OffsetSource(DataSource):
    """Options: path, starts and ends ({partition: offset} as JSON, ends exclusive), batchMessages, taskMessages."""

    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self) -> StructType:
        return TOPIC_MESSAGE

    def streamReader(self, schema: StructType) -> OffsetReader:
        return OffsetReader(dict(self.options))


class OffsetReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.starts, self.ends = json.loads(options["starts"]), json.loads(options["ends"])
        self.batch, self.task = int(options["batchmessages"]), int(options["taskmessages"])
        self.position: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return self.starts

    def latestOffset(self) -> dict:
        """The last position, moved on by one batch. Partitions that are further behind move more."""
        at = dict(self.starts) | (self.position or {})
        left = {p: end - at.get(p, 0) for p, end in self.ends.items() if end > at.get(p, 0)}
        share = min(1.0, self.batch / max(1, sum(left.values())))
        self.position = at | {p: at.get(p, 0) + max(1, int(n * share)) for p, n in left.items()}
        return self.position

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        self.position = self.position or end  # a restarted query first plans its last batch again
        return [OffsetRange(int(p), a, min(a + self.task, stop)) for p, stop in sorted(end.items())
                for a in range(start.get(p, self.starts.get(p, 0)), stop, self.task)]

    def commit(self, end: dict) -> None:
        self.position = self.position or end

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        import pyarrow.dataset as ds
        from pyarrow import fs

        where = (ds.field("partition") == partition.partition) & (ds.field("offset") >= partition.start) & (ds.field("offset") < partition.end)
        store, path = fs.FileSystem.from_uri(self.path) if "://" in self.path else (fs.LocalFileSystem(), self.path.removeprefix("file:"))
        messages = ds.dataset(path, format="parquet", filesystem=store)
        names = TOPIC_MESSAGE.fieldNames()
        yield from (b for b in messages.to_batches(columns=names, filter=where) if b.num_rows)


def read_offset_stream(spark: SparkSession, path: str, starts: dict[int, int], ends: dict[int, int],
                       batch_messages: int = BATCH_MESSAGES, task_messages: int = TASK_MESSAGES) -> DataFrame:
    """The export at ``path`` as a stream that reads each partition from its offset in ``starts`` up to the
    one in ``ends``, which is not read. ``starts`` holds for partitions that the checkpoint does not know."""
    spark.dataSource.register(OffsetSource)
    plain = lambda offsets: json.dumps({str(p): int(o) for p, o in offsets.items()})
    return (spark.readStream.format(NAME).option("path", path).option("starts", plain(starts)).option("ends", plain(ends))
            .option("batchMessages", batch_messages).option("taskMessages", task_messages).load())


def opens(path: str) -> bool:
    """Whether tasks can read ``path`` themselves."""
    return "://" not in path or path.split("://")[0] in ("file", "s3", "gs", "hdfs")


def run_to_end(query) -> None:
    """Let a query take everything that is there, batch by batch, and stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
