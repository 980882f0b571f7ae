"""Forecasts, anomaly flags and customer segments built on the window and customer totals.

All three start from aggregates (one row per window and category, or per customer) computed
with partial aggregation over the whole topic, so their inputs are small and bounded by time
span or customer count, never by the number of messages.
"""

from __future__ import annotations


from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.operators.windows import MICROS, window_totals
from txnflow.plans._inputs import kept, stored
from txnflow.plans.sales import customer_order_totals

SLOT_SECONDS = 300
DAY_SECONDS = 86400
NO_LIMIT = 2**31 - 1
STANDSTILL = 1e-12  # sums of doubles differ by less when Spark adds them in another order


def forecast_window_orders(
    spark: SparkSession, data_dir: str, decay: float = 0.8, seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Forecast orders and revenue per category for each 5-minute window of the next UTC day.

    The forecast for a category and time of day is the weighted mean of that slot over the past
    days that hold any message, a day ``a`` days before the last one weighing ``decay ** a``; a
    slot without orders on a day counts as zero. The next day is the day after the last event,
    and every category gets all of its windows.
    """
    totals = stored(window_totals(kept(spark, data_dir, False), ["productCategory"], seconds, per_message=True), "window-totals")
    us = F.unix_micros("event_hour")
    day = F.floor(us / F.lit(DAY_SECONDS * MICROS))
    slot = F.pmod(us, F.lit(DAY_SECONDS * MICROS))
    t = totals.withColumn("_day", day).withColumn("_slot", slot)
    days = t.select("_day").distinct()
    last = days.agg(F.max("_day")).collect()[0][0]
    if last is None:
        return spark.createDataFrame(
            [], "event_hour timestamp, productCategory string, forecast_orders double, "
            "forecast_revenue double, history_days int"
        )
    weights = days.select(F.sum(F.pow(F.lit(decay), F.lit(last) - F.col("_day"))).alias("w"), F.count("*").alias("n"))
    w_total, n_days = weights.collect()[0]
    weight = F.pow(F.lit(decay), F.lit(last) - F.col("_day"))
    slots = F.sequence(*[F.lit(s * MICROS).cast("long") for s in (0, DAY_SECONDS - 1, seconds)])
    idle = t.select("productCategory").distinct().select(
        "productCategory", F.explode(slots).alias("_slot"), F.lit(0.0).alias("_n"), F.lit(0.0).alias("_amount")
    )
    amount = F.coalesce(F.col("total_amount"), F.lit(0.0))
    weighted = t.select("productCategory", "_slot", (weight * F.col("num_orders")).alias("_n"), (weight * amount).alias("_amount"))
    per_slot = weighted.unionByName(idle).groupBy("productCategory", "_slot").agg(
        (F.sum("_n") / F.lit(w_total)).alias("forecast_orders"),
        (F.sum("_amount") / F.lit(w_total)).alias("forecast_revenue"),
    )
    next_day_us = (last + 1) * DAY_SECONDS * MICROS
    return per_slot.select(
        F.timestamp_micros(F.lit(next_day_us) + F.col("_slot")).alias("event_hour"),
        "productCategory",
        "forecast_orders",
        "forecast_revenue",
        F.lit(int(n_days)).alias("history_days"),
    )


def window_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    history: int = 12,
    min_history: int = 6,
    threshold: float = 3.0,
    seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """5-minute windows whose orders or revenue depart from the ``history`` windows before them.

    For each window the mean and sample standard deviation of the windows that started in the
    previous ``history`` slots (windows without messages are absent, not zero) predict its value;
    it is flagged when the z-score of orders or revenue exceeds ``threshold`` and at least
    ``min_history`` earlier windows exist. The series has one row per window, so the ordered
    window function runs over a table bounded by the time span, not the message count.
    """
    t = window_totals(kept(spark, data_dir, False), [], seconds, per_message=True)
    t = t.withColumn("_s", F.unix_seconds("event_hour")).withColumn(
        "_amount", F.coalesce(F.col("total_amount"), F.lit(0.0))
    )
    recent = Window.orderBy("_s").rangeBetween(-history * seconds, -seconds)
    t = (
        t.withColumn("_n", F.count("*").over(recent))
        .withColumn("expected_orders", F.avg("num_orders").over(recent))
        .withColumn("_sd_orders", F.stddev_samp("num_orders").over(recent))
        .withColumn("expected_amount", F.avg("_amount").over(recent))
        .withColumn("_sd_amount", F.stddev_samp("_amount").over(recent))
    )

    def z(value: str, mean: str, sd: str):
        return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd))

    t = t.withColumn("orders_z", z("num_orders", "expected_orders", "_sd_orders")).withColumn(
        "amount_z", z("_amount", "expected_amount", "_sd_amount")
    )
    hot_o = F.coalesce(F.abs("orders_z") > threshold, F.lit(False))
    hot_a = F.coalesce(F.abs("amount_z") > threshold, F.lit(False))
    kind = F.when(hot_o & hot_a, "both").when(hot_o, "orders").when(hot_a, "revenue")
    return t.filter((F.col("_n") >= min_history) & (hot_o | hot_a)).select(
        "event_hour",
        "num_orders",
        "total_amount",
        "expected_orders",
        "expected_amount",
        "orders_z",
        "amount_z",
        kind.alias("anomaly"),
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, frequency and recency per customer (recency in days before the last event)."""
    c = customer_order_totals(spark, data_dir).filter(F.col("customerId").isNotNull())
    end = c.agg(F.max(F.unix_micros("last_time"))).first()[0]  # a number: it does not depend on a time zone
    recency = (F.lit(end or 0).cast("long") - F.unix_micros("last_time")) / F.lit(DAY_SECONDS * MICROS * 1.0)
    return c.select(
        "customerId",
        "orders",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        recency.alias("recency_days"),
    )


def customer_spend_segments(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7
) -> DataFrame:
    """Segment customers by spend, frequency and recency with k-means.

    Features are log(1 + |revenue|) with the revenue's sign, log(1 + orders) and recency in
    days, scaled to unit variance.
    Spark ML's k-means refines the centres iteratively (each pass one distributed aggregation)
    until they stand still, so that no customer changes segment any more. Segments are numbered
    by mean revenue, 0 the highest.
    """
    f = stored(customer_features(spark, data_dir), "customer-features")
    # Refunds can exceed a customer's purchases: spend below zero mirrors spend above it.
    spend = F.signum("revenue") * F.log1p(F.abs("revenue"))
    f = f.withColumn("_lr", spend).withColumn("_lo", F.log1p("orders"))
    vec = VectorAssembler(inputCols=["_lr", "_lo", "recency_days"], outputCol="_raw").transform(f)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = scaled.count()
    if n == 0:
        return f.select("customerId", "orders", "revenue", "recency_days", F.lit(0).alias("segment"))
    model = KMeans(k=min(k, n), seed=seed, maxIter=NO_LIMIT, tol=STANDSTILL, featuresCol="_features",
                   predictionCol="_cluster").fit(scaled)
    out = model.transform(scaled)
    # k rows: relabel clusters by mean revenue.
    order = out.groupBy("_cluster").agg(F.avg("revenue").alias("_mean"))
    order = order.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("_mean"), "_cluster")) - 1)
    return out.join(F.broadcast(order.select("_cluster", "segment")), "_cluster").select(
        "customerId", "orders", "revenue", "recency_days", F.col("segment").cast("int")
    )
