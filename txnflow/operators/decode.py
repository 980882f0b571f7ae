"""Decoding topic messages into transactions.

A topic export can hold the same message more than once (same topic, partition and offset);
such rows are copies and count once. Producer retries sit at other offsets and are separate
messages. Values are decoded in the scan and copies are removed afterwards, so only the fields
that a job uses are shuffled, not the raw text. Window totals fold copies away in a first
aggregation keyed by message id instead (see ``operators.windows.window_totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_codec import is_one_value, malformed_flag, parse_value, present_keys
from txnflow.functions.timefmt import parse_event_time
from txnflow.schema import FIELDS, MESSAGE_ID, STRING_FIELDS

REASONS = ["null_value", "not_object", "missing_key", "wrong_type"]


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per topic message (topic, partition, offset); copies of a row are dropped."""
    return raw.dropDuplicates(MESSAGE_ID)


def decode_rows(raw: DataFrame, keep: list[str], with_keys: bool) -> DataFrame:
    """Decode every row as it is (copies included): ids, ``keep`` columns, 12 fields, malformed.

    With ``with_keys`` the top-level keys (``_keys``) and raw text (``_value``) are kept for the
    strict check. Works on streaming DataFrames too.
    """
    # Parse once into a struct column; later projections read its fields. Catalyst keeps the
    # parse in its own projection because it is not cheap to repeat.
    extra = [present_keys(F.col("value")).alias("_keys")] if with_keys else []
    parsed = raw.select(*MESSAGE_ID, *keep, F.col("value").alias("_value"),
                        parse_value(F.col("value")).alias("_p"), *extra)
    bad = malformed_flag(F.col("_value"), F.col("_p"))
    parsed = parsed.withColumn("malformed", bad)
    fields = []
    for f in FIELDS:
        raw_field = (
            F.try_variant_get(F.col("_p")[f], "$", "string") if f in STRING_FIELDS else F.col("_p")[f]
        )
        fields.append(F.when(~F.col("malformed"), raw_field).alias(f))
    cols = [*MESSAGE_ID, *keep, *fields, "malformed"]
    if with_keys:
        cols += ["_keys", "_value"]
    return parsed.select(*cols)


def decode_messages(raw: DataFrame, keep: tuple[str, ...] = ("key", "msg_ts")) -> DataFrame:
    """Decode every distinct message.

    Output: topic, partition, offset, the ``keep`` columns, the 12 typed fields and
    ``malformed``. A message is malformed when its value is not one JSON object (null, empty,
    the text null, an array, broken text) or when a field has the wrong JSON type: amounts must
    be numbers, quantity an integer that fits 32 bits, the other nine fields strings. Keys match
    exactly (case-sensitive); absent keys and JSON nulls give null; extra keys are ignored.
    """
    return distinct_messages(decode_rows(raw, list(keep), with_keys=False))


def well_formed(
    raw: DataFrame, keep: tuple[str, ...] = ("key", "msg_ts"), distinct: bool = True
) -> DataFrame:
    """Well-formed messages with their decoded fields.

    With ``distinct=False`` copies of a message are kept; the caller must fold them away, for
    example by aggregating per message id first.
    """
    d = decode_rows(raw, list(keep), with_keys=False).filter(~F.col("malformed")).drop("malformed")
    return distinct_messages(d) if distinct else d


def kept_messages(
    raw: DataFrame, keep: tuple[str, ...] = ("key", "msg_ts"), distinct: bool = True
) -> DataFrame:
    """Well-formed messages whose transactionDate parses; adds ``event_time`` (UTC)."""
    k = (
        well_formed(raw, keep, distinct=False)
        .withColumn("event_time", parse_event_time(F.col("transactionDate")))
        .filter(F.col("event_time").isNotNull())
    )
    return distinct_messages(k) if distinct else k


def strict_decode(raw: DataFrame, keep: tuple[str, ...] = ("key", "msg_ts")) -> DataFrame:
    """Decode with the strict rule and give each message a ``reason`` (null when accepted).

    The reason is the first that applies: null_value, not_object, missing_key (one of the 12
    keys absent as an exact key; an explicit JSON null is fine), wrong_type.
    """
    d = decode_rows(raw, list(keep), with_keys=True)
    required = F.array(*[F.lit(f) for f in FIELDS])
    missing = F.size(F.array_except(required, F.coalesce(F.col("_keys"), F.array()))) > 0
    not_object = F.col("_keys").isNull() | ~F.coalesce(is_one_value(F.col("_value")), F.lit(False))
    reason = (
        F.when(F.col("_value").isNull(), F.lit("null_value"))
        .when(not_object, F.lit("not_object"))
        .when(missing, F.lit("missing_key"))
        .when(F.col("malformed"), F.lit("wrong_type"))
    )
    return distinct_messages(d.withColumn("reason", reason).withColumnRenamed("_value", "value").drop("_keys"))


class RejectedMessageError(RuntimeError):
    """The strict decode rejected a message and the caller asked to stop on it."""


def require_accepted(strict: DataFrame) -> DataFrame:
    """Stop at the first rejected message (arrival order) instead of setting it aside.

    Runs one aggregation over the decoded messages; returns the accepted ones when none is
    rejected.
    """
    arrival = F.struct("msg_ts", "partition", "offset")
    first = rejected(strict).select(
        F.min_by(F.struct("partition", "offset", "reason"), arrival).alias("r")
    ).collect()[0]["r"]
    if first is not None:
        raise RejectedMessageError(
            f"partition {first['partition']} offset {first['offset']}: {first['reason']}"
        )
    return accepted(strict)


def accepted(strict: DataFrame) -> DataFrame:
    """Messages the strict decode accepts."""
    return strict.filter(F.col("reason").isNull())


def rejected(strict: DataFrame) -> DataFrame:
    """Messages the strict decode rejects, with their raw text and reason."""
    return strict.filter(F.col("reason").isNotNull())
