"""Uniform shuffle into shards of exact size.

How many rows go from each input partition to each shard is drawn first, from the distribution
that a full random permutation would give (a matrix of hypergeometric counts). Rows then need
only be permuted within their partition, exchanged by these counts and permuted again within
their shard. Shard sizes differ by one row at most.

The matrix is drawn top-down: the shards' sizes are split between two halves of the partitions,
each half between its halves, and so on, one level at a time, with the halves of a level spread over
tasks. Second permutations run in blocks of a shard, so neither one partition nor one shard meets in a task.

Null texts are empty. Repeated rows and repeated ids are rows of their own. An empty table gives
an empty result. Other columns are kept, but ``shard`` and ``slot`` are replaced. The same rows in
the same files get the same places on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.staging import numbered, packed, staged
from txnflow.session import shuffle_partitions
from txnflow.sources.tables import read_table

SHARDS = 24
BLOCK_ROWS = 100_000  # rows of a shard that are permuted together, about


def _uniform(*keys: Column) -> Column:
    """A number in (0, 1) that depends on the keys alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / F.lit(float(2**52))


def hypergeometric(total: Column, marked: Column, drawn: Column, *seed: Column) -> Column:
    """How many of ``drawn`` rows are ``marked`` when drawn from ``total`` without replacement.

    Weights follow from the most likely count outward; each count replaces the current choice in
    proportion to its weight. Counts over 12 standard deviations away are left out: their
    probability is below what a double can add.
    """
    total, marked, drawn = (x.cast("double") for x in (total, marked, drawn))
    mode = F.floor((drawn + 1) * (marked + 1) / (total + 2)).cast("double")
    spread = F.sqrt(drawn * marked / total * (1 - marked / total) * (total - drawn) / F.greatest(total - 1, F.lit(1.0)))
    steps = F.sequence(F.lit(1), (F.ceil(spread * 12) + 30).cast("int"))

    def grown(weight: Column, k: Column) -> Column:  # of count k + 1, from that of k
        return weight * (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    def shrunk(weight: Column, k: Column) -> Column:  # of count k - 1, from that of k
        return F.when(k > 0, weight * k * (total - marked - drawn + k) / ((marked - k + 1) * (drawn - k + 1))).otherwise(0.0)

    def step(state: Column, d: Column) -> Column:
        up = F.greatest(F.lit(0.0), F.when(state["up"] > 0, grown(state["up"], mode + d - 1)).otherwise(0.0))
        down = F.greatest(F.lit(0.0), F.when(state["down"] > 0, shrunk(state["down"], mode - d + 1)).otherwise(0.0))
        both = up + down
        here = _uniform(*seed, d)
        choice = F.when(here * (state["sum"] + both) < both,
                        F.when(here * (state["sum"] + both) < up, mode + d).otherwise(mode - d)).otherwise(state["choice"])
        return F.struct(up.alias("up"), down.alias("down"), (state["sum"] + both).alias("sum"), choice.alias("choice"))

    start = F.struct(F.lit(1.0).alias("up"), F.lit(1.0).alias("down"), F.lit(1.0).alias("sum"), mode.alias("choice"))
    count = F.aggregate(steps, start, step, lambda state: state["choice"])
    return F.when((total <= 0) | (marked <= 0) | (drawn <= 0), 0.0).otherwise(count).cast("long")


def _split(room: Column, rows: Column, *seed: Column) -> Column:
    """Of each shard's ``room``, the part that ``rows`` rows of this half take up."""

    def step(state: Column, j: Column) -> Column:
        here = F.element_at(room, j)
        took = hypergeometric(state["total"], here, state["rows"], *seed, j)
        return F.struct(F.array_append(state["taken"], took).alias("taken"), (state["total"] - here).alias("total"),
                        (state["rows"] - took).alias("rows"))

    total = F.aggregate(room, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(F.array().cast("array<bigint>").alias("taken"), total.alias("total"), rows.cast("long").alias("rows"))
    return F.aggregate(F.sequence(F.lit(1), F.size(room)), start, step, lambda state: state["taken"])


def communication_matrix(counts: DataFrame, shards: int) -> DataFrame:
    """Per partition in ``counts`` (part, rows): ``sent``, the rows that go to each shard."""
    total, last = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.max("part"), F.lit(0))).first()
    room = [total // shards + (j < total % shards) for j in range(shards)]
    nodes = counts.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("part"), F.array(*[F.lit(x).cast("long") for x in room]).alias("sent"))
    depth, most = int(last).bit_length(), shuffle_partitions(counts.sparkSession)
    for level in reversed(range(depth)):
        left = counts.groupBy(F.shiftright("part", level).alias("half")).agg(F.sum("rows").alias("rows"))
        nodes = nodes.withColumn("half", F.col("part") * 2).join(left, "half", "left")
        nodes = nodes.repartition(min(2 ** (depth - 1 - level), most), "half")
        nodes = nodes.withColumn("taken", _split(F.col("sent"), F.coalesce("rows", F.lit(0)), F.lit(level), F.col("part")))
        rest = F.zip_with("sent", "taken", lambda a, b: a - b)
        nodes = nodes.select(F.inline(F.array(
            F.struct(F.col("half").alias("part"), F.col("taken").alias("sent")),
            F.struct((F.col("half") + 1).alias("part"), rest.alias("sent")))))
        nodes = staged(nodes.where(F.aggregate("sent", F.lit(0).cast("long"), lambda a, b: a + b) > 0), "matrix")
    return nodes


def sharded(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... without gaps) to staged ``rows`` with a row_id."""
    part = F.shiftright("row_id", 33)  # the partition in which the row was numbered
    rows = rows.select("row_id", packed(rows.drop("shard", "slot")).alias("row"), part.alias("part"))
    counts = staged(rows.groupBy("part").agg(F.count("*").alias("rows")), "partitions")
    matrix = communication_matrix(counts, shards)
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("row_id", F.lit("out")), "row_id"))
    ends = F.aggregate("sent", F.array(F.lit(0).cast("long")), lambda a, n: F.array_append(a, F.element_at(a, -1) + n))
    sent = rows.withColumn("place", place).join(matrix.select("part", ends.alias("ends")), "part")
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    order = F.xxhash64("row_id", F.lit("in"))
    blocks = 1 + total // shards // BLOCK_ROWS
    sent = staged(sent.select(
        "row_id", "row",
        (F.size(F.filter("ends", lambda end: end < F.col("place"))) - 1).alias("shard"),
        F.pmod(order, F.lit(blocks)).alias("block")), "exchanged")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    starts = sent.groupBy("shard", "block").agg(F.count("*").alias("rows")).select("shard", "block", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(order, "row_id"))
    return sent.withColumn("within", within).join(starts, ["shard", "block"]).select(
        "row.*", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document for training in random order."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(docs["text"], F.lit(""))
    rows = numbered(docs, "sizes", id=docs["doc_id"].cast("long"), size=(F.octet_length(text) + 8).cast("long"),
                    text_crc32=F.crc32(text))
    return sharded(rows).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
