"""Repairing rejected messages whose content is complete but wrongly written.

The value is read as a map of variants, so that keys and types show as they were sent. Only these
faults are repaired: an object alone in an array, a key in another case, a number sent as text,
and a whole quantity written with a fraction. Nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.functions.json_codec import is_one_value, parse_objects
from txnflow.schema import FIELDS, INT_FIELDS, STRING_FIELDS

_JSON_NUMBER = r"^(?U)\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_INT_MAX = 2**31 - 1


def _entry(entries: Column, name: str) -> Column:
    """The entry of a field: under its exact key, else under the only key that differs in case."""
    exact = F.filter(entries, lambda e: e["key"] == name)
    similar = F.filter(entries, lambda e: F.translate(e["key"], _UPPER, _LOWER) == name.lower())
    one_key = F.size(F.array_distinct(F.transform(similar, lambda e: e["key"]))) == 1
    # Of a repeated key the last value counts, as in the decoder.
    return F.when(F.size(exact) > 0, F.element_at(exact, -1)).when(one_key, F.element_at(similar, -1))


def _number(value: Column) -> Column:
    """A JSON number, or text that is one, as a double; null for anything else."""
    kind = F.schema_of_variant(value)
    text = F.regexp_extract(F.try_variant_get(value, "$", "string"), _JSON_NUMBER, 1)
    sent = F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(value, "$", "double"))
    number = F.when(kind == "STRING", text.try_cast("double")).otherwise(sent)
    return F.when(F.abs(number) < float("inf"), number)


def repaired_fields(value: Column) -> Column:
    """The 12 fields of a repaired message as a struct; null when the message cannot be repaired."""
    objects = parse_objects(value)
    first = F.get(objects, F.lit(0))
    entries = F.map_entries(first)
    usable = is_one_value(value) & (F.size(objects) == 1) & first.isNotNull()
    fields = []
    for name in FIELDS:
        entry = _entry(entries, name)
        sent = entry["value"]
        empty = sent.isNull() | (F.schema_of_variant(sent) == "VOID")
        if name in STRING_FIELDS:
            fixed = F.when(F.schema_of_variant(sent) == "STRING", F.try_variant_get(sent, "$", "string"))
        else:
            fixed = _number(sent)
        if name in INT_FIELDS:
            whole = (fixed == F.floor(fixed)) & fixed.between(-_INT_MAX - 1, _INT_MAX)
            fixed = F.when(whole, fixed.cast("int"))
        usable = usable & entry.isNotNull() & (empty | fixed.isNotNull())
        if name == "transactionId":
            usable = usable & fixed.isNotNull()
        fields.append(fixed.alias(name))
    return F.when(usable, F.struct(*fields))
