"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target in words. Weights say how the budget is shared; no target may exceed
``max_copies`` times what its source holds, and the excess goes to the other sources by weight.

Within a source every document has an expected number of copies, in proportion to a preference and
at most ``max_copies``, so that the expected words meet the target. Unless told otherwise, longer
documents are preferred, by the logarithm of their words. The whole part of the expected copies is certain. One
more copy goes to the documents that rank first by random odds divided by inclusion odds, until
the source's words are used up, and a last document is picked to close the remaining gap. So
the taken words meet the target closely, though documents are random.

The decision is a cut in the ranking per source. Finding it takes sums per rank bin and the sort
of one bin per source, so a source with a third of all documents never meets in one task, and
applying it takes no shuffle of texts.

Null texts have no words and are never taken. A null source is a source like others, the last in
order. Repeated rows are documents of their own. The same rows give the same mix on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.staging import numbered, packed, staged
from txnflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code point order, repeating
BUDGET = 1.5  # words to take, as a share of all words
MAX_COPIES = 2
BIN_ROWS = 100_000  # documents that are sorted together, about
STEPS = 8  # preferences are rounded to this many steps between a number and its double
GAP_PICKS = 3  # documents per source that close the gap after the cut


def words(text: Column) -> Column:
    """Number of words between white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
            max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size), one row per source.

    A target is ``min(max_copies * size, level * weight)`` with one level for all. Sources that
    reach their limit come first when ordered by limit over weight, so the level follows from
    running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = F.col("source_size") * max_copies
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
        .withColumn("limit", limit.cast("double"))
        .withColumn("level", left / F.sum("weight").over(after))
        # The first source whose limit is above the level sets the level of all that follow.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
            (F.col("limit") / F.col("weight")).alias("order"), "level"))).over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "documents", "target")
    )


def _level(preference: Column) -> Column:
    """The preference, rounded so that a source holds few different ones."""
    return F.when(preference > 0, F.pow(F.lit(2.0), F.round(F.log2(preference) * STEPS) / STEPS)).otherwise(0.0)


def _rates(levels: DataFrame, max_copies: int) -> DataFrame:
    """Per source: expected copies for each unit of preference. ``levels`` holds source, level, size, target.

    Documents at ``max_copies`` come first when ordered by preference; the others share what is left of
    the target, so the rate follows from running sums over the levels.
    """
    order = Window.partitionBy("source").orderBy(F.col("level").desc())
    full = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * max_copies
    weight = F.sum(F.col("size") * F.col("level")).over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = levels.where("level > 0 and size > 0").withColumn("rate", (F.col("target") - full) / weight)
    # The first level whose documents stay within the limit sets the rate of all.
    fits = F.col("rate") * F.col("level") <= max_copies
    return rated.groupBy("source").agg(F.max_by("rate", F.when(fits, F.col("level"))).alias("rate"))


def _copies(rows: DataFrame, max_copies: int) -> DataFrame:
    """Certain copies of each document and its place in the ranking for one more."""
    # Without a rate, every document of the source is taken as often as allowed.
    expected = F.least(F.lit(float(max_copies)), F.coalesce(F.col("rate") * F.col("level"), F.lit(float(max_copies))))
    expected = F.when((F.col("size") > 0) & (F.col("level") > 0), expected).otherwise(0.0)
    # Expected copies a rounding error below a whole number are that number.
    whole = F.floor(expected + 1e-9)
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), expected - whole))
    random = (F.shiftrightunsigned(F.xxhash64("id", "size", F.lit("mix")), 12) + 0.5) / F.lit(float(2**52))
    odds = random / (1 - random) / (chance / (1 - chance))
    rank = odds / (1 + odds)
    return (
        rows.withColumn("whole", whole)
        .withColumn("open", (F.col("size") > 0) & (F.col("whole") < max_copies))
        .withColumn("rank", F.struct(rank.alias("value"), F.col("row_id")))
        .withColumn("bin", F.floor(rank * (1 + F.floor(F.col("documents") / BIN_ROWS))))
    )


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on source, where null equals null."""
    right = right.withColumnRenamed("source", "of_source")
    return left.join(right, left["source"].eqNullSafe(right["of_source"]), "left").drop("of_source")


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source: the last rank that gets one more copy, and the words then still missing."""
    open_size = F.when(F.col("open"), F.col("size")).otherwise(0)
    bins = ranked.groupBy("source", "bin").agg(
        F.max("target").alias("target"), F.sum(F.col("whole") * F.col("size")).alias("certain"), F.sum(open_size).alias("size"))
    of_source = Window.partitionBy("source")
    bins = (
        bins.withColumn("missing", F.col("target") - F.sum("certain").over(of_source))
        .withColumn("below", F.sum("size").over(of_source.orderBy("bin")) - F.col("size"))
        # The bin in which the words run out: the last one that begins before they do.
        .withColumn("cut_bin", F.max(F.when(F.col("below") <= F.greatest("missing", F.lit(0)), F.col("bin"))).over(of_source))
        .where(F.col("bin") == F.col("cut_bin"))
        .select("source", "cut_bin", (F.col("missing") - F.col("below")).alias("missing"))
    )
    in_cut = _same_source(ranked, staged(bins, "cut-bins")).where("open and bin = cut_bin")
    run = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    in_cut = in_cut.withColumn("taken", F.sum("size").over(run))
    fits = F.col("taken") <= F.col("missing")
    return in_cut.groupBy("source").agg(
        F.max("cut_bin").alias("cut_bin"), F.max(F.when(fits, F.col("rank"))).alias("cut"),
        (F.max("missing") - F.coalesce(F.max(F.when(fits, F.col("taken"))), F.lit(0))).alias("gap"),
        F.array().cast("array<bigint>").alias("picks"))


def _extra(ranked: DataFrame) -> Column:
    """Whether a document gets one more copy."""
    cut = (F.col("bin") < F.col("cut_bin")) | ((F.col("bin") == F.col("cut_bin")) & (F.col("rank") <= F.col("cut")))
    return F.coalesce(F.col("open") & (F.coalesce(cut, F.lit(False)) | F.array_contains("picks", F.col("row_id"))), F.lit(False))


def mix(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
        max_copies: int = MAX_COPIES) -> DataFrame:
    """Add source_size, target and copies to staged ``rows`` (row_id, id, source, size,
    preference). Within a source, expected copies are in proportion to ``preference``."""
    level = _level(F.col("preference")).alias("level")
    slim = rows.select("row_id", "id", "source", "size", level)
    levels = staged(slim.groupBy("source", "level").agg(F.sum("size").alias("size"), F.count("*").alias("documents")), "levels")
    sources = levels.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("documents").alias("documents"))
    sources = staged(targets(sources, weights, budget, max_copies), "targets")
    rates = _rates(_same_source(levels.drop("documents"), sources.select("source", "target")), max_copies)
    # One row per source: Spark broadcasts the staged table if its file is small enough.
    sources = staged(_same_source(sources, rates), "sources")
    ranked = _copies(_same_source(slim, sources), max_copies)
    cuts = staged(_cuts(ranked), "cuts")
    for _ in range(GAP_PICKS):
        after = F.abs(F.col("gap") - F.col("size"))
        open_rows = _same_source(ranked, cuts)
        best = open_rows.where(F.col("open") & ~_extra(open_rows) & (after < F.abs("gap"))).groupBy("source").agg(
            F.min(F.struct(after.alias("after"), "rank", "size")).alias("best"))
        cuts = staged(_same_source(cuts, best).select(
            "source", "cut_bin", "cut", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
            F.array_compact(F.array_append("picks", F.col("best.rank.row_id"))).alias("picks")), "cuts")
    result = _same_source(_copies(_same_source(rows.select("*", level), sources), max_copies), cuts)
    return result.select(*rows.columns, "source_size", "target", (F.col("whole") + _extra(result).cast("long")).alias("copies"))


def _rows(docs: DataFrame, name: str, preference: Column | None = None, **more: Column) -> DataFrame:
    size = words(docs["text"])
    preference = F.log2(size + 1) if preference is None else F.coalesce(preference.cast("double"), F.lit(0.0))
    return numbered(docs, name, id=docs["doc_id"].cast("long"), source=docs["source"], size=size, preference=preference, **more)


def mixed_documents(docs: DataFrame, preference: Column | None = None) -> DataFrame:
    """The documents of the mix with all their columns; a document taken twice is two rows."""
    taken = mix(_rows(docs, "documents", preference, doc=packed(docs))).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    mixed = mix(_rows(read_table(spark, data_dir, "documents"), "sizes"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
