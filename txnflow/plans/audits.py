"""Reports on what the jobs kept, replaced or set aside, and on how customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.operators.decode import decode_rows, distinct_messages
from txnflow.operators.stores import arrival_key, ingest_reject_reason
from txnflow.plans._inputs import formed, kept, messages, table
from txnflow.schema import FIELDS


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that the ingest job sets aside, with its raw key and value and one reason."""
    d = decode_rows(messages(spark, data_dir), ["key", "value"], with_keys=False)
    bad = d.withColumn("reason", ingest_reject_reason()).filter(F.col("reason").isNotNull())
    return distinct_messages(bad).select("partition", "offset", "key", "value", "reason")


def index_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document that the topic touches: whether the index held it before, how many messages
    replaced it, and which ones, in arrival order."""
    d = formed(spark, data_dir).filter(F.col("transactionId").isNotNull())
    writes = d.groupBy(F.col("transactionId").alias("doc_id")).agg(
        F.sort_array(F.collect_list(arrival_key())).alias("writes")
    )
    held = table(spark, data_dir, "index_docs").select("doc_id", F.lit(True).alias("held"))
    existed = F.col("held").isNotNull()
    # The first message of an id that the index lacks creates the document.
    replacing = F.when(existed, F.col("writes")).otherwise(F.slice("writes", 2, F.size("writes")))
    return writes.join(held, "doc_id", "left").select(
        "doc_id",
        existed.alias("existed"),
        F.size(replacing).cast("long").alias("replacements"),
        F.transform(replacing, lambda w: F.struct(w["partition"], w["offset"])).alias("replaced_by"),
    )


def window_sink_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the windows and categories that order_by_product holds with different values."""
    key, values = ["event_hour", "productCategory"], ["num_orders", "total_amount"]
    versions = table(spark, data_dir, "window_sink_rows").groupBy(*key, *values).agg(F.count("*").alias("copies"))
    counted = versions.withColumn("_versions", F.count("*").over(Window.partitionBy(*key)))
    return counted.filter(F.col("_versions") > 1).drop("_versions")


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each transaction with the period in which it was current.

    A message that repeats the content of the id's previous one begins no version; content that
    returns after a change does.
    """
    d = formed(spark, data_dir).filter(F.col("transactionId").isNotNull())
    by_arrival = Window.partitionBy("transactionId").orderBy("msg_ts", "partition", "offset")
    content = F.struct(*FIELDS)
    begins = d.withColumn("_new", ~content.eqNullSafe(F.lag(content).over(by_arrival))).filter("_new")
    return begins.select(
        "transactionId",
        F.row_number().over(by_arrival).alias("version"),
        *[f for f in FIELDS if f != "transactionId"],
        F.col("msg_ts").alias("valid_from"),
        F.lead("msg_ts").over(by_arrival).alias("valid_to"),
    )


def customer_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the week of their first purchase, and how many of them buy in each later week.

    Purchases shrink to one row per customer and week before anything else, so neither copies nor
    a customer with very many orders matter.
    """
    topic = kept(spark, data_dir, distinct=False).select("customerId", "event_time")
    history = table(spark, data_dir, "txn_history").select("customer_id", "transaction_date")
    week = F.to_date(F.date_trunc("week", "event_time")).alias("week")
    active = topic.union(history).filter("customerId IS NOT NULL AND event_time IS NOT NULL")
    active = active.select("customerId", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("customerId"))
    weeks_after = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    counts = (
        active.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", weeks_after.alias("weeks_after"))
        .agg(F.count("*").alias("customers"))
    )
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size)
