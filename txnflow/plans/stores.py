"""Jobs that merge the topic into the stores, backfill them and reconcile them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.money import to_cents
from txnflow.functions.timefmt import parse_event_time
from txnflow.operators.decode import accepted
from txnflow.operators.stores import (
    decode_documents,
    first_per_id,
    history_as_ledger,
    insert_if_absent,
    last_per_id,
    ledger_candidates,
    snake_case,
    upsert_documents,
)
from txnflow.operators.windows import finished_window_totals
from txnflow.plans._inputs import formed, messages, stored, strict, table
from txnflow.plans.watermark import DELAY_SECONDS, WINDOW_SECONDS, flagged_messages
from txnflow.schema import FIELDS, LEDGER_COLUMNS, SNAKE_COLUMNS
from txnflow.session import work_dir
from txnflow.sinks.jdbc import jdbc_replay_rows
from txnflow.sinks.stores import DuplicateKeyError, WindowStore
from txnflow.streaming.replay import replay_stores


def merged_ledger(ledger: DataFrame, formed_msgs: DataFrame) -> DataFrame:
    """Ledger after taking the topic: stored rows unchanged, plus the first acceptable message
    of every id it does not hold (a message whose amount overflows is skipped)."""
    first = first_per_id(ledger_candidates(formed_msgs), columns=LEDGER_COLUMNS)
    return insert_if_absent(ledger.select(*LEDGER_COLUMNS), first)


def merge_ledger(spark: SparkSession, data_dir: str, fail_on_existing: bool = False) -> DataFrame:
    """The whole ledger table after merging the topic into it (insert-if-absent by id).

    With ``fail_on_existing``, an incoming id that is already stored stops the job instead.
    """
    ledger, msgs = table(spark, data_dir, "ledger_rows"), formed(spark, data_dir)
    if fail_on_existing:
        known = ledger_candidates(msgs).join(ledger.select("transactionId"), "transactionId", "left_semi").select("transactionId").first()
        if known:
            raise DuplicateKeyError(f"the ledger already stores {known[0]}")
    return merged_ledger(ledger, msgs)


def upserted_index(docs: DataFrame, formed_msgs: DataFrame) -> DataFrame:
    """Index after taking the topic: the last message of each id replaces its document."""
    incoming = formed_msgs.filter(F.col("transactionId").isNotNull()).select(
        *FIELDS, "msg_ts", "partition", "offset"
    )
    return upsert_documents(decode_documents(docs), last_per_id(incoming, columns=FIELDS))


def upsert_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the index after upserting the topic into it."""
    return upserted_index(table(spark, data_dir, "index_docs"), formed(spark, data_dir))


def _appended_windows(spark: SparkSession, data_dir: str, name: str, base: str, keys: list[str], work: str | None,
                      seconds: int, delay_seconds: int) -> DataFrame:
    """Append the topic's finished windows to window table ``name`` as one unit, and read it back."""
    store = WindowStore(f"{work or work_dir(spark, 'window-table')}/{name}", ["event_hour", *keys], table(spark, data_dir, base))
    flagged = flagged_messages(spark, data_dir, seconds, delay_seconds)
    store.append_absent(spark, stored(finished_window_totals(flagged, keys, seconds, amount_as="decimal"), "windows"), 0)
    return store.read(spark)


def merge_category_window_sink(
    spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS, delay_seconds: int = DELAY_SECONDS, work: str | None = None
) -> DataFrame:
    """order_by_product, stored under ``work``, after appending finished windows it does not hold yet."""
    return _appended_windows(spark, data_dir, "order_by_product", "window_sink_rows", ["productCategory"], work, seconds, delay_seconds)


def merge_total_window_sink(
    spark: SparkSession, data_dir: str, seconds: int = WINDOW_SECONDS, delay_seconds: int = DELAY_SECONDS, work: str | None = None
) -> DataFrame:
    """order_by_window, stored under ``work``, after appending finished windows it does not hold yet."""
    return _appended_windows(spark, data_dir, "order_by_window", "window_total_rows", [], work, seconds, delay_seconds)


def replay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly accepted messages in the replay table's snake-case layout."""
    return snake_case(accepted(strict(spark, data_dir)))


def insert_replay_rows(spark: SparkSession, data_dir: str, work: str | None = None, url: str | None = None,
                       properties: dict | None = None) -> DataFrame:
    """The transactions table after inserting every strictly decoded message once.

    The table lies under ``work``, or in the database at ``url``, where rows are sent 200 at a time. Both
    record which messages they hold: a failed write is tried again up to 5 times, and neither that nor a
    rerun inserts a message twice.
    """
    job = replay_stores(work or work_dir(spark, "transactions"), table(spark, data_dir, "txn_history"), stop_on_reject=False, console=False)
    if url:
        job.store = jdbc_replay_rows(url, properties)
    job.process(messages(spark, data_dir), 0)
    return job.store.read(spark).select(*SNAKE_COLUMNS)


def history_candidates(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """History ids the ledger lacks, with ``status``: insert, conflict or overflow."""
    h = history.filter(F.col("transaction_id").isNotNull()).distinct()
    h = history_as_ledger(h)
    h = h.join(ledger.select("transactionId"), "transactionId", "left_anti")
    per_id = h.groupBy("transactionId").agg(
        F.count("*").alias("_rows"),
        F.max("_overflow").alias("_over"),
        F.first(F.struct(*LEDGER_COLUMNS)).alias("_row"),
    )
    status = (
        F.when(F.col("_rows") > 1, F.lit("conflict"))
        .when(F.col("_over"), F.lit("overflow"))
        .otherwise(F.lit("insert"))
    )
    return per_id.select("_row.*", status.alias("status"))


def backfill_ledger_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after inserting the history ids it lacks (conflicting or overflowing ids
    stay out; ``backfill_left_out`` lists them)."""
    ledger = table(spark, data_dir, "ledger_rows").select(*LEDGER_COLUMNS)
    cand = history_candidates(table(spark, data_dir, "txn_history"), ledger)
    return ledger.unionByName(cand.filter(F.col("status") == "insert").select(*LEDGER_COLUMNS))


def backfill_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """History ids a ledger backfill leaves out, with the reason (conflict or overflow)."""
    ledger = table(spark, data_dir, "ledger_rows")
    cand = history_candidates(table(spark, data_dir, "txn_history"), ledger)
    return cand.filter(F.col("status") != "insert").select("transactionId", F.col("status").alias("reason"))


# Ledger columns compared between the stores, in ledger column order.
def _index_as_ledger(prefix: str) -> dict[str, F.Column]:
    out = {}
    for c in LEDGER_COLUMNS:
        if c in ("productPrice", "totalAmount"):
            out[c] = to_cents(F.col(prefix + c))
        elif c == "transactionDatetime":
            out[c] = parse_event_time(F.col(prefix + "transactionDate"))
        else:
            out[c] = F.col(prefix + c)
    return out


def ledger_index_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids missing from the ledger or the index, or stored differently in the two."""
    msgs = formed(spark, data_dir)
    ledger = merged_ledger(table(spark, data_dir, "ledger_rows"), msgs)
    index = upserted_index(table(spark, data_dir, "index_docs"), msgs)
    l = ledger.select(F.col("transactionId").alias("_id"), F.struct(*LEDGER_COLUMNS).alias("l"))
    ix = index.select(
        F.col("doc_id").alias("_id"),
        F.struct(*[v.alias(k) for k, v in _index_as_ledger("").items()]).alias("i"),
    )
    j = l.join(ix, "_id", "full_outer")
    in_l, in_i = F.col("l").isNotNull(), F.col("i").isNotNull()
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"i.{c}")), F.lit(c)) for c in LEDGER_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    differing = F.when(in_l & in_i, diffs).otherwise(F.array().cast("array<string>"))
    out = j.select(
        F.col("_id").alias("transaction_id"),
        in_l.alias("in_ledger"),
        in_i.alias("in_index"),
        differing.alias("differing_fields"),
    )
    return out.filter(~F.col("in_ledger") | ~F.col("in_index") | (F.size("differing_fields") > 0))


def ledger_daily_revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and exact revenue per UTC day and currency from the ledger after the merge."""
    ledger = merge_ledger(spark, data_dir).filter(F.col("transactionDatetime").isNotNull())
    return ledger.groupBy(F.to_date("transactionDatetime").alias("day"), "currency").agg(
        F.count("*").alias("orders"),
        F.sum("totalAmount").cast("decimal(20,2)").alias("revenue"),
    )


def history_topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in both the old replay table and the topic, and whether all their copies agree."""
    h = table(spark, data_dir, "txn_history").filter(F.col("transaction_id").isNotNull())
    h = h.select(
        F.col("transaction_id").alias("_id"),
        F.struct(*[F.col(s).alias(f) for s, f in zip(SNAKE_COLUMNS, FIELDS)]).alias("_v"),
        F.lit(1).alias("_h"),
    )
    m = formed(spark, data_dir).filter(F.col("transactionId").isNotNull())
    m = m.select(
        F.col("transactionId").alias("_id"),
        F.struct(
            *[
                parse_event_time(F.col(f)).alias(f) if f == "transactionDate" else F.col(f)
                for f in FIELDS
            ]
        ).alias("_v"),
        F.lit(0).alias("_h"),
    )
    both = h.unionByName(m).groupBy("_id").agg(
        F.sum("_h").cast("long").alias("history_rows"),
        F.sum(1 - F.col("_h")).cast("long").alias("messages"),
        F.count_distinct("_v").alias("_versions"),
    )
    return both.filter((F.col("history_rows") > 0) & (F.col("messages") > 0)).select(
        F.col("_id").alias("transaction_id"),
        "history_rows",
        "messages",
        (F.col("_versions") == 1).alias("agree"),
    )
