"""Jobs that decode, validate and re-encode transaction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.functions.json_codec import encode_json
from txnflow.functions.money import line_total, to_cents
from txnflow.functions.timefmt import format_event_time, parse_event_time
from txnflow.operators.decode import accepted, rejected
from txnflow.plans._inputs import decoded, formed, strict, table
from txnflow.session import work_dir
from txnflow.sinks.topic import publish
from txnflow.schema import FIELDS, LEDGER_COLUMNS, SNAKE_COLUMNS


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message decoded into the 12 typed fields, malformed ones marked."""
    return decoded(spark, data_dir).select("partition", "offset", *FIELDS, "malformed")


def decode_transactions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are JSON objects with all 12 keys (JSON null allowed) and right types."""
    return accepted(strict(spark, data_dir)).select("partition", "offset", *FIELDS)


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message the strict decode rejects, with its raw key and value and one reason."""
    return rejected(strict(spark, data_dir)).select("partition", "offset", "key", "value", "reason")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason: the validation summary of a topic load."""
    return (
        rejected(strict(spark, data_dir))
        .groupBy("reason")
        .agg(F.count("*").alias("messages"))
    )


def parse_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """transactionDate text next to the UTC instant it names (null when it does not match)."""
    d = decoded(spark, data_dir).filter(F.col("transactionDate").isNotNull())
    return d.select(
        "partition",
        "offset",
        "transactionDate",
        parse_event_time(F.col("transactionDate")).alias("transaction_time"),
    )


def format_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger timestamps written back in the topic's date pattern with six fraction digits."""
    ledger = table(spark, data_dir, "ledger_rows")
    return ledger.select(
        "transactionId", format_event_time(F.col("transactionDatetime")).alias("transactionDate")
    )


def ledger_json(df: DataFrame) -> DataFrame:
    """Ledger rows -> (transactionId, json) keeping nulls and microseconds."""
    cols = [
        format_event_time(F.col(c)).alias(c) if c == "transactionDatetime" else F.col(c)
        for c in LEDGER_COLUMNS
    ]
    return df.select("transactionId", encode_json(cols).alias("json"))


def encode_ledger_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger row as one JSON object for publishing or export."""
    return ledger_json(table(spark, data_dir, "ledger_rows"))


def ledger_layout_messages(formed_msgs: DataFrame) -> DataFrame:
    """Well-formed messages with an id -> unkeyed JSON in the ledger's layout.

    transactionDatetime carries the parsed event time rendered in the topic pattern (or null);
    amounts stay the unrounded doubles of the message.
    """
    m = formed_msgs.filter(F.col("transactionId").isNotNull())
    cols = [
        format_event_time(parse_event_time(F.col("transactionDate"))).alias("transactionDatetime")
        if c == "transactionDatetime"
        else F.col(c)
        for c in LEDGER_COLUMNS
    ]
    return m.select(F.lit(None).cast("string").alias("key"), encode_json(cols).alias("value"))


def forward_ledger_rows_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a forwarding job publishes to the sink topic: one per accepted transaction
    message, unkeyed, in the ledger layout. The streaming job in ``streaming.forward`` writes
    them with a checkpoint; this is the same transformation over the whole topic."""
    return ledger_layout_messages(formed(spark, data_dir))


def history_messages(history: DataFrame) -> DataFrame:
    """Rows of the snake-case transactions table -> messages keyed by transaction id, in the
    producer's format (transactionDate rendered as text)."""
    cols = [
        format_event_time(F.col(s)).alias(f) if s == "transaction_date" else F.col(s).alias(f)
        for s, f in zip(SNAKE_COLUMNS, FIELDS)
    ]
    return history.select(
        F.col("transaction_id").alias("key"), encode_json(cols).alias("value")
    )


def publish_history_keyed(spark: SparkSession, data_dir: str, topic: str = "sales_txn_history", work: str | None = None,
                          kafka_servers: str | None = None) -> DataFrame:
    """Publish txn_history to ``topic``, one message per row, repeats included, and return the messages.

    The topic is a table under ``work``, or one of the Kafka cluster at ``kafka_servers``.
    """
    sent = history_messages(table(spark, data_dir, "txn_history"))
    path = f"{work or work_dir(spark, 'history')}/{topic}"
    publish(sent, path, kafka_servers, topic)
    return sent if kafka_servers else spark.read.schema(sent.schema).parquet(path)


def round_money_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and total as decimal(10,2), rounded half away from zero; overflow flagged."""
    d = formed(spark, data_dir)
    price, total = to_cents(F.col("productPrice")), to_cents(F.col("totalAmount"))
    overflow = (F.col("productPrice").isNotNull() & price.isNull()) | (
        F.col("totalAmount").isNotNull() & total.isNull()
    )
    return d.select(
        "partition",
        "offset",
        price.alias("productPrice"),
        total.alias("totalAmount"),
        overflow.alias("overflow"),
    )


def audit_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose total differs from price x quantity by more than half a cent."""
    d = formed(spark, data_dir).filter(
        F.col("productPrice").isNotNull()
        & F.col("productQuantity").isNotNull()
        & F.col("totalAmount").isNotNull()
    )
    d = d.withColumn("expected_total", line_total(F.col("productPrice"), F.col("productQuantity")))
    d = d.withColumn("difference", F.col("totalAmount") - F.col("expected_total"))
    return d.filter(F.abs(F.col("difference")) > F.lit(0.005)).select(
        "partition",
        "offset",
        "transactionId",
        "productPrice",
        "productQuantity",
        "totalAmount",
        "expected_total",
        "difference",
    )


def key_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key is missing or differs from the transactionId in the value."""
    d = formed(spark, data_dir)
    kind = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("transactionId").isNull(), F.lit("null_id"))
        .when(F.col("key") != F.col("transactionId"), F.lit("different"))
    )
    return (
        d.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("partition", "offset", "key", "transactionId", "kind")
    )


# Value domains the producer guarantees.
CURRENCIES = ["USD", "GBP"]
PAYMENT_METHODS = ["credit_card", "debit_card", "online_transfer"]


def domain_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message and broken producer rule (quantity, price, total, currency,
    payment, time). A rule whose fields include a null is not broken."""
    d = formed(spark, data_dir)
    p, q, t = F.col("productPrice"), F.col("productQuantity"), F.col("totalAmount")
    # More than two decimals in the shortest text of a double <=> it is not the double nearest
    # to its own value rounded to cents.
    rules = {
        "quantity": (q < 1) | (q > 10),
        "price": (p < 10) | (p > 1000) | (F.round(p, 2) != p),
        "total": F.abs(t - p * q) > F.lit(0.005),
        "currency": ~F.col("currency").isin(*CURRENCIES),
        "payment": ~F.col("paymentMethod").isin(*PAYMENT_METHODS),
        "time": F.col("transactionDate").isNotNull()
        & parse_event_time(F.col("transactionDate")).isNull(),
    }
    broken = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules.items()])
    return (
        d.select("partition", "offset", "transactionId", F.explode(broken).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .select("partition", "offset", "rule", "transactionId")
    )


def normal_category(c: F.Column) -> F.Column:
    """Category text without surrounding (Unicode) white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only in case or surrounding white space.

    Messages are counted per exact spelling first (a small table: one row per spelling), and
    only that table is windowed by normal form.
    """
    d = formed(spark, data_dir).filter(F.col("productCategory").isNotNull())
    per_spelling = d.groupBy(F.col("productCategory").alias("spelling")).agg(
        F.count("*").alias("messages")
    )
    per_spelling = per_spelling.withColumn("normalized", normal_category(F.col("spelling")))
    variants = per_spelling.withColumn(
        "_n", F.count("*").over(Window.partitionBy("normalized"))
    ).filter(F.col("_n") >= 2)
    return variants.select("spelling", "normalized", "messages")


def _changed_fields(a: str, b: str) -> F.Column:
    diffs = [F.when(~F.col(f"{a}.{f}").eqNullSafe(F.col(f"{b}.{f}")), F.lit(f)) for f in FIELDS]
    return F.filter(F.array(*diffs), lambda x: x.isNotNull())


def duplicate_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids carried by two or more messages, with their number of distinct versions.

    ``count(distinct struct)`` is planned as two aggregations (by id and version, then by id),
    each with partial aggregation, so one id holding many messages does not land in one task.
    """
    d = formed(spark, data_dir).filter(F.col("transactionId").isNotNull())
    version = F.struct(*[F.col(f) for f in FIELDS])
    return (
        d.groupBy("transactionId")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(version).alias("versions"),
            F.min("msg_ts").alias("first_msg_ts"),
            F.max("msg_ts").alias("last_msg_ts"),
        )
        .filter(F.col("messages") >= 2)
    )


def corrected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose last message (arrival order) differs from the first, with the changed fields."""
    d = formed(spark, data_dir).filter(F.col("transactionId").isNotNull())
    arrival = F.struct("msg_ts", "partition", "offset")
    body = F.struct(*[F.col(f) for f in FIELDS], "partition", "offset")
    g = d.groupBy("transactionId").agg(
        F.count("*").alias("_n"),
        F.min_by(body, arrival).alias("_first"),
        F.max_by(body, arrival).alias("_last"),
    )
    g = g.filter(F.col("_n") >= 2).withColumn("changed_fields", _changed_fields("_first", "_last"))
    return g.filter(F.size("changed_fields") > 0).select(
        "transactionId",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_last.partition").alias("last_partition"),
        F.col("_last.offset").alias("last_offset"),
        "changed_fields",
    )
