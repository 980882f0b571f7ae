"""Operators that keep the ledger, the search index and the window tables in step with the topic.

All of them are set operations keyed by transaction id or window: ``min_by`` / ``max_by``
aggregates pick the first or last message of an id in arrival order (partial aggregation, so a
hot id costs one row per task), and anti-joins keep stored rows untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_codec import malformed_flag, parse_value
from txnflow.functions.money import to_cents
from txnflow.functions.timefmt import parse_event_time
from txnflow.schema import FIELDS, LEDGER_COLUMNS, SNAKE_COLUMNS, STRING_FIELDS



def arrival_key() -> Column:
    """Arrival order of a message: broker time, then partition, then offset."""
    return F.struct("msg_ts", "partition", "offset")


def ledger_columns(prefix: str = "") -> list[Column]:
    """Decoded message fields -> ledger columns (cents, parsed event time)."""
    out = []
    for c in LEDGER_COLUMNS:
        if c in ("productPrice", "totalAmount"):
            out.append(to_cents(F.col(prefix + c)).alias(c))
        elif c == "transactionDatetime":
            out.append(parse_event_time(F.col(prefix + "transactionDate")).alias(c))
        else:
            out.append(F.col(prefix + c).alias(c))
    return out


def money_overflow(price: str = "productPrice", total: str = "totalAmount") -> Column:
    """True when a present amount does not fit decimal(10,2) once rounded."""
    p, t = F.col(price), F.col(total)
    return (p.isNotNull() & to_cents(p).isNull()) | (t.isNotNull() & to_cents(t).isNull())


def ingest_reject_reason() -> Column:
    """Why the ingest job sets a decoded message aside: malformed, null_id or overflow; null when
    it takes the message."""
    return (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("transactionId").isNull(), F.lit("null_id"))
        .when(money_overflow(), F.lit("overflow"))
    )


def ledger_candidates(formed: DataFrame) -> DataFrame:
    """Well-formed messages with an id and amounts that fit, in ledger layout plus arrival keys."""
    c = formed.filter(F.col("transactionId").isNotNull() & ~money_overflow())
    return c.select(*ledger_columns(), "msg_ts", "partition", "offset")


def _picked(rows: DataFrame, id_col: str, columns: list[str] | None, pick) -> DataFrame:
    """One row of each id. The id is the grouping key itself, so a join by it needs no new shuffle."""
    columns = columns or [c for c in rows.columns if c not in ("msg_ts", "partition", "offset")]
    body = F.struct(*[F.col(c) for c in columns if c != id_col])
    found = rows.groupBy(id_col).agg(pick(body, arrival_key()).alias("_row"))
    return found.select(*[c if c == id_col else f"_row.{c}" for c in columns])


def first_per_id(rows: DataFrame, id_col: str = "transactionId", columns: list[str] | None = None) -> DataFrame:
    """The first row of each id in arrival order (msg_ts, partition, offset)."""
    return _picked(rows, id_col, columns, F.min_by)


def last_per_id(rows: DataFrame, id_col: str = "transactionId", columns: list[str] | None = None) -> DataFrame:
    """The last row of each id in arrival order (msg_ts, partition, offset)."""
    return _picked(rows, id_col, columns, F.max_by)


def ends_per_id(formed: DataFrame) -> DataFrame:
    """Of each id's messages, those that the stores can take: the first one whose amounts fit the
    ledger, and the last one. They lie together by id, so the stores' steps by id move no rows."""
    body = F.struct(*[F.col(c) for c in formed.columns if c != "transactionId"])
    first = F.min_by(body, F.when(~money_overflow(), arrival_key()))
    ends = F.array_distinct(F.array_compact(F.array(first, F.max_by(body, arrival_key()))))
    found = formed.groupBy("transactionId").agg(ends.alias("_ends"))
    return found.select("transactionId", F.explode("_ends").alias("_row")).select("transactionId", "_row.*")


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str = "transactionId") -> DataFrame:
    """Target rows unchanged plus incoming rows whose key the target does not hold."""
    new = incoming.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def new_keys(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose keys no target row has; nulls match nulls, text compares exactly."""
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
    return incoming.join(t, cond, "left_anti")


def append_absent(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows (duplicates kept) plus incoming rows for keys the target lacks."""
    return target.unionByName(new_keys(target, incoming, keys).select(*target.columns))


def decode_documents(docs: DataFrame) -> DataFrame:
    """Index documents (doc_id, doc JSON) -> doc_id and the 12 decoded fields.

    A document body is read like a topic value; a malformed body gives all fields null.
    """
    p = docs.select("doc_id", F.col("doc").alias("_doc"), parse_value(F.col("doc")).alias("_p"))
    p = p.withColumn("_bad", malformed_flag(F.col("_doc"), F.col("_p")))
    cols = []
    for f in FIELDS:
        v = F.try_variant_get(F.col("_p")[f], "$", "string") if f in STRING_FIELDS else F.col("_p")[f]
        cols.append(F.when(~F.col("_bad"), v).alias(f))
    return p.select("doc_id", *cols)


def upsert_documents(existing: DataFrame, incoming_last: DataFrame) -> DataFrame:
    """Documents after an upsert: an incoming document replaces the stored one whole."""
    new = incoming_last.select(F.col("transactionId").alias("doc_id"), *FIELDS)
    kept = existing.join(new.select("doc_id"), "doc_id", "left_anti")
    return new.unionByName(kept.select("doc_id", *FIELDS))


def snake_case(df: DataFrame) -> DataFrame:
    """Decoded fields -> the replay table's snake-case columns (event time parsed)."""
    cols = [
        parse_event_time(F.col("transactionDate")).alias(s) if f == "transactionDate" else F.col(f).alias(s)
        for f, s in zip(FIELDS, SNAKE_COLUMNS)
    ]
    return df.select(*cols)


def history_as_ledger(history: DataFrame) -> DataFrame:
    """Snake-case rows -> ledger layout (amounts in cents, overflow marked in ``_overflow``)."""
    cols = []
    for s, c in zip(SNAKE_COLUMNS, LEDGER_COLUMNS):
        if c in ("productPrice", "totalAmount"):
            cols.append(to_cents(F.col(s)).alias(c))
        else:
            cols.append(F.col(s).alias(c))
    over = money_overflow("product_price", "total_amount").alias("_overflow")
    return history.select(*cols, over)
