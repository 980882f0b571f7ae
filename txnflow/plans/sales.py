"""Batch reports of orders and revenue over the whole topic (no lateness rule applies)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.functions.money import to_cents
from txnflow.operators.windows import window_start, window_totals
from txnflow.plans._inputs import kept, table


def sales_by_category_window(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Orders and revenue per 5-minute window and category, open windows included."""
    return window_totals(kept(spark, data_dir, False), ["productCategory"], seconds, per_message=True)


def sales_by_window(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Orders and revenue per 5-minute window, open windows included."""
    return window_totals(kept(spark, data_dir, False), [], seconds, per_message=True)


def sales_by_product_window(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Orders and revenue per 5-minute window and product id."""
    return window_totals(kept(spark, data_dir, False), ["productId"], seconds, per_message=True)


def sales_by_currency_window(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Orders and revenue per 5-minute window and currency; currencies are never converted."""
    return window_totals(kept(spark, data_dir, False), ["currency"], seconds, per_message=True)


def sales_by_payment_method_window(
    spark: SparkSession, data_dir: str, seconds: int = 300
) -> DataFrame:
    """Orders and revenue per 5-minute window and payment method."""
    return window_totals(kept(spark, data_dir, False), ["paymentMethod"], seconds, per_message=True)


def sales_by_brand_window(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Orders and revenue per 5-minute window and brand."""
    return window_totals(kept(spark, data_dir, False), ["productBrand"], seconds, per_message=True)


def hourly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per one-hour window and category."""
    return window_totals(kept(spark, data_dir, False), ["productCategory"], 3600, per_message=True)


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per UTC day and category."""
    k = kept(spark, data_dir)
    day = F.to_date(window_start(F.col("event_time"), 86400))
    return k.groupBy(day.alias("day"), "productCategory").agg(
        F.count("transactionId").alias("num_orders"),
        F.sum(to_cents(F.col("totalAmount"))).cast("double").alias("total_amount"),
    )


def history_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the old snake-case table. Exact repeated rows were written once per delivery, so
    they count once."""
    h = table(spark, data_dir, "txn_history").filter(F.col("transaction_date").isNotNull()).distinct()
    return h.select(
        F.col("transaction_date").alias("event_time"),
        F.col("product_category").alias("productCategory"),
        F.col("transaction_id").alias("transactionId"),
        F.col("total_amount").alias("totalAmount"),
    )


def backfill_category_windows(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Orders and revenue per 5-minute window and category from the old snake-case table."""
    return window_totals(history_sales(spark, data_dir), ["productCategory"], seconds)


def append_backfill_to_category_sink(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """order_by_product after appending the history backfill's windows and categories it does
    not hold yet (null categories match nulls); stored rows never change."""
    from txnflow.operators.stores import append_absent

    new = backfill_category_windows(spark, data_dir, seconds).withColumn(
        "total_amount", F.col("total_amount").cast("decimal(18,2)")
    )
    return append_absent(table(spark, data_dir, "window_sink_rows"), new, ["event_hour", "productCategory"])


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and first and last purchase time per customer over the whole topic.

    One customer holds about a tenth of the messages; partial aggregation folds it to one row
    per task before the shuffle.
    """
    k = kept(spark, data_dir)
    return k.groupBy("customerId").agg(
        F.count("transactionId").alias("orders"),
        F.sum(to_cents(F.col("totalAmount"))).cast("double").alias("revenue"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the most revenue (ties by customerId in code-point order).

    ``orderBy().limit(k)`` is planned as a distributed top-k: each task keeps its k best rows
    and only those are merged.
    """
    t = customer_order_totals(spark, data_dir).filter(
        F.col("customerId").isNotNull() & F.col("revenue").isNotNull()
    )
    top = t.orderBy(F.col("revenue").desc(), F.col("customerId").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customerId").asc())),
    )
    return ranked.select(F.col("rank").cast("int"), "customerId", "orders", "revenue")


def approx_distinct_customers_by_window(
    spark: SparkSession, data_dir: str, seconds: int = 300, lg_config_k: int = 14
) -> DataFrame:
    """Exact orders and an HLL sketch estimate of distinct customers per 5-minute window.

    The DataSketches HLL aggregate keeps exact hash coupons while a group is small and switches
    to 2^lg_config_k registers when it grows (relative standard error about 0.8% at 14), so
    small windows are counted exactly and large ones within a few percent. Sketches merge, so
    partial aggregation happens before the shuffle.
    """
    k = kept(spark, data_dir)
    sketch = F.hll_sketch_agg("customerId", lg_config_k)
    return (
        k.groupBy(window_start(F.col("event_time"), seconds).alias("event_hour"))
        .agg(F.count("*").alias("orders"), sketch.alias("_sketch"))
        .select(
            "event_hour",
            "orders",
            F.hll_sketch_estimate("_sketch").cast("double").alias("customers_approx"),
        )
    )


def approx_order_value_quantiles_by_category(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, p90 and p99 of order value per category (rank error <= 1/accuracy)."""
    k = kept(spark, data_dir).filter(F.col("totalAmount").isNotNull())
    q = F.percentile_approx(F.col("totalAmount"), [0.5, 0.9, 0.99], accuracy)
    return (
        k.groupBy("productCategory")
        .agg(F.count("*").alias("orders"), q.alias("_q"))
        .select(
            "productCategory",
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
