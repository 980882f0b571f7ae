"""Exact duplicates: sorted runs of text digests, merged in a tree.

Every input partition sorts the digests of its texts into runs, one per digest bucket. Rounds of
merges then bring ``FAN_IN`` runs of a bucket together until one is left. Each merge keeps the
smallest identifier per text and adds up the copies, so a text that makes up a third of the
corpus is one entry per run after the first step, and no task holds more than one bucket.

Two digests count as one text only if the text's length and a second, independent hash agree too.

Nulls count as empty texts. Null ids come after all others: such a row stays only if no copy has
an id. Of rows that share both text and smallest id, exactly one stays. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.staging import numbered, packed
from txnflow.session import shuffle_partitions
from txnflow.sources.tables import read_table

FAN_IN = 16
BUCKET_ROWS = 200_000  # entries that one merge holds at the end, about 16 MB
BUFFER_ROWS = 500_000  # entries that a partition sorts at a time

TEXT = ["d0", "d1", "d2", "d3", "witness"]
ENTRY = np.dtype([(k, "u8") for k in TEXT] + [("no_id", "u1"), ("id", "i8"), ("row_id", "i8"), ("copies", "i8")])
RUNS = "bucket int, run long, entries binary"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge(entries: np.ndarray) -> np.ndarray:
    """One entry per text: the smallest identifier and the sum of the copies.

    A stable sort by the leading digest bits finds the sorted runs that ``entries`` consists of and
    merges them. Only entries that agree in these bits are then put in order by the rest.
    """
    entries = entries[np.argsort(entries["d0"], kind="stable")]
    equal = np.flatnonzero(entries["d0"][1:] == entries["d0"][:-1])
    equal = np.union1d(equal, equal + 1)
    alike = entries[equal]
    entries[equal] = alike[np.lexsort([alike[k] for k in ("row_id", "id", "no_id", *reversed(TEXT))])]
    new = np.ones(len(entries), bool)
    new[1:] = np.any([entries[k][1:] != entries[k][:-1] for k in TEXT], axis=0)
    first = np.flatnonzero(new)
    kept = entries[first]
    kept["copies"] = np.add.reduceat(entries["copies"], first) if len(first) else 0
    return kept


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    out = np.empty(batch.num_rows, ENTRY)
    digests = np.frombuffer(b"".join(batch["digest"].to_pylist()), ">u8").reshape(-1, 4)
    for k in range(4):
        out[f"d{k}"] = digests[:, k]
    ids = batch["id"]
    out["witness"] = batch["witness"].to_numpy().view("u8")
    out["no_id"] = ids.is_null().to_numpy(zero_copy_only=False)
    out["id"] = ids.fill_null(0).to_numpy()
    out["row_id"] = batch["row_id"].to_numpy()
    out["copies"] = 1
    return out


def _runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of a partition, one per digest bucket and buffer."""

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        entries = merge(np.concatenate(held))
        # Buckets are ranges of the leading 32 digest bits, so a sorted buffer falls into slices.
        of = ((entries["d0"] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        found, start = np.unique(of, return_index=True)
        parts = np.split(entries, start[1:])
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array(found.astype("i4")),
            "run": pa.array([run] * len(found), pa.int64()),
            "entries": pa.array([p.tobytes() for p in parts], pa.binary()),
        })

    held, rows, run = [], 0, 0
    for batch in batches:
        if batch.num_rows:
            run = batch["run"][0].as_py()
            held.append(_entries(batch))
            rows += batch.num_rows
        if rows >= BUFFER_ROWS:
            yield flush(held)
            held, rows = [], 0
    if held:
        yield flush(held)


def _merge_runs(key: tuple, table: pa.Table) -> pa.Table:
    entries = merge(np.concatenate([np.frombuffer(x, ENTRY) for x in table["entries"].to_pylist()]))
    return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "run": pa.array([key[1].as_py()], pa.int64()),
                     "entries": pa.array([entries.tobytes()], pa.binary())})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that occur more than once; the others need no lookup."""
    for batch in batches:
        for blob in batch["entries"].to_pylist():
            e = np.frombuffer(blob, ENTRY)
            e = e[e["copies"] > 1]
            digests = np.stack([e[f"d{k}"] for k in range(4)], axis=1).astype(">u8").tobytes()
            yield pa.RecordBatch.from_pydict({
                "digest": pa.array([digests[i: i + 32] for i in range(0, len(digests), 32)], pa.binary()),
                "witness": pa.array(e["witness"].view("i8")),
                "keep_id": pa.array(e["id"], mask=e["no_id"] == 1),
                "keep_row": pa.array(e["row_id"]),
                "copies": pa.array(e["copies"]),
            })


def repeated_texts(rows: DataFrame) -> DataFrame:
    """Texts of ``rows`` (row_id, id, digest, witness) that occur more than once: digest,
    witness, keep_id and keep_row (the row that stays) and copies."""
    # Runs are numbered by the partition that numbered their rows, which is stored. Partitions of the
    # stored files can change between two jobs.
    rows = rows.withColumn("run", F.shiftright("row_id", 33))
    total, last = rows.agg(F.count("*"), F.max("run")).first()
    buckets = max(shuffle_partitions(rows.sparkSession), -(-total // BUCKET_ROWS))
    runs = rows.mapInArrow(partial(_runs, buckets=buckets), RUNS)
    left = (last or 0) + 1
    while True:
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
        runs = runs.groupBy("bucket", "run").applyInArrow(_merge_runs, RUNS)
        left = -(-left // FAN_IN)
        if left == 1:
            break
    return runs.mapInArrow(_unpack, "digest binary, witness long, keep_id long, keep_row long, copies long")


def _text_keys(text: Column) -> dict[str, Column]:
    plain = normalised(text)
    return {"digest": F.unhex(F.sha2(plain, 256)), "witness": F.xxhash64(plain, F.octet_length(plain))}


def _with_groups(rows: DataFrame) -> DataFrame:
    """``rows`` with keep_id, copies and kept. The join's large side can be split by Spark where
    one text fills a partition, because the other side has one row per text."""
    found = repeated_texts(rows.select("row_id", "id", "digest", "witness"))
    alone = F.col("copies").isNull()
    return rows.join(found, ["digest", "witness"], "left").select(
        *rows.columns,
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        (alone | (F.col("keep_row") == F.col("row_id"))).alias("kept"),
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = numbered(docs, "digests", id=docs[id_col].cast("long"), **_text_keys(docs[text_col]))
    return _with_groups(rows).select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = numbered(docs, "documents", id=docs[id_col].cast("long"), **_text_keys(docs[text_col]), doc=packed(docs))
    return _with_groups(rows).where("kept").select("doc.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, up to white space, and which one stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
