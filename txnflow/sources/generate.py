"""A seeded, distributed table of synthetic transactions in the producer's format.

Every field of row ``i`` is drawn from ``md5("<seed>:<i>:<field>")``, so the table is the same
for a given seed however Spark partitions it, and any number of rows can be made in parallel
from ``spark.range``. Draws are uniform and independent, as the producer's are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.money import line_total
from txnflow.functions.timefmt import format_event_time
from txnflow.schema import FIELDS

# Value lists the producer draws from, in its order.
PRODUCT_IDS = ["product1", "product2", "product3", "product4", "product5", "product6"]
PRODUCT_NAMES = ["laptop", "mobile", "tablet", "watch", "headphone", "speaker"]
CATEGORIES = ["electronic", "fashion", "grocery", "home", "beauty", "sports"]
BRANDS = ["apple", "samsung", "oneplus", "mi", "boat", "sony"]
CURRENCIES = ["USD", "GBP"]
PAYMENT_METHODS = ["credit_card", "debit_card", "online_transfer"]
# Price range (inclusive) and quantity range of the producer.
PRICE_MIN, PRICE_MAX = 10.0, 1000.0
QUANTITY_MIN, QUANTITY_MAX = 1, 10

_SYLLABLES = ["ta", "ko", "mi", "ren", "sul", "dor", "lin", "vex", "qu", "bo", "zel", "har"]


def _hex(seed: int, field: str, width: int = 8) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(field))
    return F.substring(F.md5(text), 1, width)


def _unit(seed: int, field: str) -> Column:
    """Uniform draw in [0, 1) from 32 hash bits."""
    return F.conv(_hex(seed, field), 16, 10).cast("double") / F.lit(float(2**32))


def _choice(seed: int, field: str, values: list[str]) -> Column:
    idx = F.floor(_unit(seed, field) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _uuid4(seed: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit("uuid")))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def _user_name(seed: int) -> Column:
    parts = [_choice(seed, f"user{i}", _SYLLABLES) for i in range(3)]
    number = (F.floor(_unit(seed, "userno") * 1000)).cast("int").cast("string")
    return F.concat(*parts, number)


def generate_transactions(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc),
    step_seconds: float = 10.0,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` transactions with the 12 producer fields; row ``i`` happens at start + i*step."""
    base = spark.range(0, rows, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    price = F.round(F.lit(PRICE_MIN) + _unit(seed, "price") * F.lit(PRICE_MAX - PRICE_MIN), 2)
    quantity = (F.floor(_unit(seed, "quantity") * (QUANTITY_MAX - QUANTITY_MIN + 1)) + QUANTITY_MIN).cast("int")
    start_us = int(start.timestamp() * 1_000_000)
    when = F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(int(step_seconds * 1_000_000)))
    df = base.select(
        "id",
        _uuid4(seed).alias("transactionId"),
        _choice(seed, "productId", PRODUCT_IDS).alias("productId"),
        _choice(seed, "productName", PRODUCT_NAMES).alias("productName"),
        _choice(seed, "productCategory", CATEGORIES).alias("productCategory"),
        price.alias("productPrice"),
        quantity.alias("productQuantity"),
        _choice(seed, "productBrand", BRANDS).alias("productBrand"),
        _choice(seed, "currency", CURRENCIES).alias("currency"),
        _user_name(seed).alias("customerId"),
        format_event_time(when).alias("transactionDate"),
        _choice(seed, "paymentMethod", PAYMENT_METHODS).alias("paymentMethod"),
    )
    df = df.withColumn("totalAmount", line_total(F.col("productPrice"), F.col("productQuantity")))
    return df.select(*FIELDS)


def as_messages(transactions: DataFrame) -> DataFrame:
    """Transactions -> (key, value) messages keyed by transaction id, as the producer sends them."""
    from txnflow.functions.json_codec import encode_json

    return transactions.select(
        F.col("transactionId").alias("key"), encode_json([F.col(f) for f in FIELDS]).alias("value")
    )
