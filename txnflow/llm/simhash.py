"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits, each set if it is set in over half the hashes of a text's shingles.
Texts are linked when their fingerprints differ in at most ``max_bits`` bits.

Equal fingerprints are one node. Others meet where they could be close: fingerprints are cut into
blocks of bits, and two that differ in few bits agree in some pair of blocks. Those that agree are
compared through a table of their distances to many reference fingerprints: by the triangle
inequality, a pair whose distances to any reference differ by more than ``max_bits`` is too far
apart. What survives is verified bit by bit. Of a group that meets, only a link to the group's
root is passed on for each member, never all pairs.

Null and empty texts, and texts of white space, have fingerprint zero and are linked like any
other. Null ids count after all others. Repeated rows are copies. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components, joined
from txnflow.llm.staging import numbered, packed, staged
from txnflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 24, dtype="u8")  # reference fingerprints
NEAR = 32  # neighbours in sorted order with which every fingerprint of a group is compared first
TILE = 1024  # fingerprints of a large group that are compared at a time

BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype("i8")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text; A-Z count as lower case, repeated shingles count each time."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    plain = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
    starts = np.append(0, ends[:-1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:] - 1
    hash_ = xxhash.xxh64_intdigest
    hashes = np.fromiter([hash_(plain[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)], "<u8", n)
    by_byte = np.bincount((hashes.view("u1").reshape(-1, 8) + np.arange(8) * 256).ravel(), minlength=2048)
    ones = by_byte.reshape(8, 256) @ BITS
    return int(np.packbits(2 * ones.ravel() > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], "u8")
        others = [c for c in batch.schema.names if c != "text"]
        yield batch.select(others).append_column("fingerprint", pa.array(found.view("i8")))


def _verified(prints: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (i, j) that differ in at most ``max_bits`` bits."""
    for distances in table:
        near = np.abs(distances[i] - distances[j]) <= max_bits
        i, j = i[near], j[near]
    near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
    return i[near], j[near]


def group_links(group: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Component label of each fingerprint, for links within groups. ``group`` is sorted.

    Every fingerprint is compared with its next neighbours. Where a group is larger than that,
    only pairs of different components are left to compare: all but the members of its largest
    component, each with the whole group.
    """
    table = np.stack([np.bitwise_count(prints ^ p) for p in PIVOTS]).astype("i1")
    labels = np.arange(len(prints))
    pairs = []
    for lag in range(1, NEAR + 1):
        i = np.flatnonzero(group[lag:] == group[:-lag])
        if not len(i):
            break
        pairs.append(_verified(prints, table, i, i + lag, max_bits))
    if pairs:
        labels = joined(labels, *(np.concatenate(x) for x in zip(*pairs, strict=True)))
    starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    for a, b in zip(starts, np.append(starts[1:], len(group)), strict=True):
        if b - a > NEAR + 1:
            found, sizes = np.unique(labels[a:b], return_counts=True)
            rest = a + np.flatnonzero(labels[a:b] != found[np.argmax(sizes)])
            for k in range(0, len(rest), TILE):
                mine = rest[k: k + TILE]
                for other in range(a, b, TILE * 16):
                    theirs = np.arange(other, min(b, other + TILE * 16))
                    near = np.abs(table[0][mine][:, None] - table[0][theirs]) <= max_bits
                    for distances in table[1:4]:
                        near &= np.abs(distances[mine][:, None] - distances[theirs]) <= max_bits
                    i, j = np.nonzero(near)
                    labels = joined(labels, *_verified(prints, table, mine[i], theirs[j], max_bits))
    return labels


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links to the root of each group's components. Rows arrive sorted by group."""

    def linked(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        labels = group_links(group, prints.view("u8"), max_bits)
        at = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_pydict({"a": pa.array(prints[at]), "b": pa.array(prints[labels[at]])})

    group, prints = np.zeros(0, "i8"), np.zeros(0, "i8")
    for batch in batches:
        group = np.concatenate([group, batch["group"].to_numpy()])
        prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
        if len(group) and group[0] != group[-1]:
            cut = np.searchsorted(group == group[-1], True)  # the last group may go on
            yield linked(group[:cut], prints[:cut])
            group, prints = group[cut:], prints[cut:]
    if len(group):
        yield linked(group, prints)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (fingerprint, distinct) within ``max_bits``."""
    blocks = max_bits + 2  # at least two blocks of a close pair are equal
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << (cuts[k + 1] - cuts[k])) - 1) << cuts[k] for k in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    groups = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])
    # Groups are told apart by a hash: should two fall together, only more pairs are verified.
    met = prints.select("fingerprint", F.explode(groups).alias("group"))
    met = met.repartition("group").sortWithinPartitions("group", "fingerprint")
    return met.mapInArrow(partial(_links, max_bits=max_bits), "a long, b long")


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """``rows`` (row_id, id, fingerprint, ...) with component_id and whether the row stays."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_id")).alias("first")
    prints = staged(rows.groupBy("fingerprint").agg(first), "fingerprints")
    roots = connected_components(near_fingerprints(prints.select("fingerprint"), max_bits))
    roots = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    least = roots.groupBy("root").agg(F.min("first").alias("least"))
    of_print = staged(roots.join(least, "root").select("fingerprint", "least"), "components")
    # A fingerprint with very many rows fills one partition of the large side, which Spark splits.
    return rows.join(of_print, "fingerprint").select(
        *rows.columns, F.col("least.id").alias("component_id"), (F.col("least.row_id") == F.col("row_id")).alias("kept"))


def _fingerprinted(docs: DataFrame, shingle_words: int) -> DataFrame:
    rows = docs.select(docs["doc_id"].cast("long").alias("id"), docs["text"].cast("string").alias("text"))
    rows = rows.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "id long, fingerprint long")
    return numbered(rows, "fingerprints", id=rows["id"], fingerprint=rows["fingerprint"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links lead to."""
    return _components(_fingerprinted(docs, shingle_words), max_bits).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of near duplicates."""
    whole = numbered(docs, "documents", id=docs["doc_id"].cast("long"), text=docs["text"].cast("string"), doc=packed(docs))
    rows = whole.select("row_id", "id", "text").mapInArrow(
        partial(_fingerprints, shingle_words=shingle_words), "row_id long, id long, fingerprint long")
    kept = _components(staged(rows, "fingerprints"), max_bits).where("kept").select("row_id")
    return whole.join(kept, "row_id", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are close."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
