"""Near-duplicate embeddings by cosine, compared exactly in tiles.

Vectors are turned so that their leading dimensions hold most of the variance. Tiles of vectors
are then multiplied a few dimensions at a time: what the remaining dimensions can still add is at
most the product of the two remaining lengths, so a pair is given up as soon as it cannot reach
the threshold. Pairs that are left are computed in full, in double precision, from the stored
components.

Vectors are dealt into slices, ordered by the leading dimension, and each pair of slices is one
task's work. Slices too far apart in that dimension are not paired. Copies of a vector are one
member of a slice. Each task passes on link counts and one link per vector, not the pairs.

Vectors that are null, zero or hold a null or non-finite component link with nothing. Vectors of
different lengths are never linked. Repeated ids are vectors of their own. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components, joined
from txnflow.llm.staging import numbered, staged
from txnflow.sources.tables import read_table

COSINE = 0.95
SLICE = 6_000  # vectors per slice, about: a task holds two slices
TILE = 1_000
STEP = 16  # dimensions that are added at a time
SLACK = 1e-9  # more than rounding can change a cosine
LINKS = "vector long, links long, root long"


def _matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as unit rows in double precision, padded with zeros, and their lengths."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)  # squares of extreme values stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True), lengths


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of dimensions."""
    total = np.zeros((0, 0))
    for batch in batches:
        if batch.num_rows:
            x, _ = _matrix(batch["embedding"])
            size = max(len(total), x.shape[1])
            total = np.pad(total, (0, size - len(total)))
            total[: x.shape[1], : x.shape[1]] += x.T @ x
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_pydict({"i": pa.array(i.ravel(), pa.int32()), "j": pa.array(j.ravel(), pa.int32()), "sum": pa.array(total.ravel())})


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes by falling variance. The driver gets one number per pair of dimensions."""
    sums = vectors.select("embedding").mapInArrow(_moments, "i int, j int, sum double").groupBy("i", "j").agg(F.sum("sum").alias("sum")).toPandas()
    size = int(sums["i"].max()) + 1 if len(sums) else 0
    product = np.zeros((size, size))
    product[sums["i"], sums["j"]] = sums["sum"]
    return np.linalg.eigh(product)[1][:, ::-1]


def _leading(batches: Iterator[pa.RecordBatch], axis: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, _ = _matrix(batch["embedding"])
        yield batch.append_column("lead", pa.array(x @ axis[: x.shape[1]]))


def close_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``x`` and ``y`` (unit vectors) that may reach ``cosine``."""
    x, y = x @ axes, y @ axes
    rest = [np.sqrt(np.cumsum(z[:, ::-1] ** 2, axis=1)[:, ::-1]) for z in (x, y)]
    so_far = x[:, :STEP] @ y[:, :STEP].T
    if x.shape[1] > STEP:
        bound = rest[0][:, STEP, None] * rest[1][:, STEP]
        bound += so_far
        i, j = np.nonzero(bound >= cosine - SLACK)
    else:
        i, j = np.nonzero(so_far >= cosine - SLACK)
    so_far = so_far[i, j]
    for d in range(STEP, x.shape[1], STEP):
        so_far += np.einsum("ij,ij->i", x[i, d: d + STEP], y[j, d: d + STEP])
        left = rest[0][i, d + STEP] * rest[1][j, d + STEP] if d + STEP < x.shape[1] else 0
        near = so_far + left >= cosine - SLACK
        i, j, so_far = i[near], j[near], so_far[near]
    return i, j


def _compare(table: pa.Table, axes: np.ndarray, cosine: float) -> pa.Table:
    """Links between two slices, or within one. Link counts take in copies of a vector."""
    table = table.sort_by([("slice", "ascending"), ("vector", "ascending")]).combine_chunks()
    of, ids, copies = (table[c].to_numpy() for c in ("slice", "vector", "copies"))
    x, lengths = _matrix(table["embedding"].chunk(0))
    axes = axes[: x.shape[1], :]
    split = int(np.searchsorted(of, of[-1]))  # where the second slice begins; 0 if there is one
    labels, links = np.arange(len(x)), np.zeros(len(x), "i8")
    for a in range(0, split or len(x), TILE):
        for b in range(split or a, len(x), TILE):
            i, j = close_pairs(x[a: min(a + TILE, split or len(x))], x[b: b + TILE], axes, cosine)
            i, j = i + a, j + b
            keep = (i < j) & (lengths[i] == lengths[j])
            i, j = i[keep], j[keep]
            keep = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            i, j = i[keep], j[keep]
            links += np.bincount(i, copies[j], len(x)).astype("i8") + np.bincount(j, copies[i], len(x)).astype("i8")
            labels = joined(labels, i, j)
    at = np.flatnonzero(links)
    return pa.table({"vector": pa.array(ids[at]), "links": pa.array(links[at]), "root": pa.array(ids[labels[at]])})


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vector, links, root) for distinct ``vectors`` (vector, embedding, copies) that have links.
    A vector has one row for each pair of slices in which it was linked."""
    axes = principal_axes(vectors)
    slices = -(-vectors.count() // SLICE)
    if not slices:
        return vectors.sparkSession.createDataFrame([], LINKS)
    led = vectors.mapInArrow(partial(_leading, axis=axes[:, 0]), "vector long, embedding array<double>, copies long, lead double")
    led = staged(led, "leading")
    cuts = led.approxQuantile("lead", [k / slices for k in range(1, slices)], 0.1 / slices) if slices > 1 else []
    of = F.size(F.filter(F.lit(np.array(cuts)) if cuts else F.array().cast("array<double>"), lambda c: c < F.col("lead")))
    led = led.withColumn("slice", of)
    ends = {r.slice: (r.low, r.high) for r in led.groupBy("slice").agg(F.min("lead").alias("low"), F.max("lead").alias("high")).collect()}
    # Unit vectors with this cosine are at most so far apart, in each dimension too.
    far = (2 - 2 * cosine) ** 0.5 + SLACK
    pairs = [(a, b) for a in ends for b in ends if a <= b and ends[b][0] - ends[a][1] <= far]
    meets = led.sparkSession.createDataFrame([(s, a, b) for a, b in pairs for s in {a, b}], "slice int, first int, second int")
    met = led.join(meets, "slice").select("first", "second", "slice", "vector", "embedding", "copies")
    return met.groupBy("first", "second").applyInArrow(lambda table: _compare(table, axes, cosine), LINKS)


def near_vectors(table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of ``table`` (vec_id, embedding): vec_id, n_links, component_id and kept."""
    vector = table["embedding"].cast("array<double>")
    usable = F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0), F.lit(False))
    # Adding zero turns -0.0 into 0.0, so that equal vectors are equal arrays.
    rows = numbered(table, "vectors", id=table["vec_id"].cast("long"), embedding=F.when(usable, F.transform(vector, lambda v: v + 0.0)))
    rows = rows.withColumn("key", F.sha2(F.array_join(F.col("embedding").cast("array<string>"), ","), 256))
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_id")
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.min(first).alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = staged(distinct.withColumn("vector", F.col("first.row_id")), "distinct")
    found = staged(linked_vectors(distinct.select("vector", "embedding", "copies"), cosine), "linked")
    roots = connected_components(found.select(F.col("vector").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    known = distinct.select("key", "vector", "first", "copies").join(links, "vector", "left").join(
        roots.withColumnRenamed("node", "vector"), "vector", "left").withColumn("root", F.coalesce("root", "vector"))
    least = known.groupBy("root").agg(F.min("first").alias("least"))
    known = staged(known.join(least, "root").select("key", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "components")
    return rows.join(known, "key", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.when(F.col("least").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        (F.col("least").isNull() | (F.col("least.row_id") == F.col("row_id"))).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
