"""JSON codec for transaction messages.

Decoding is a single ``from_json`` pass. The nine text fields are read as VARIANT so that their
JSON type can be checked (a number or object where text belongs makes the message malformed,
while plain ``from_json`` would quietly turn it into text). Amounts and quantity are read with
the JSON reader's own numeric types, and any value it cannot convert lands in the corrupt-record
column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.schema import DOUBLE_FIELDS, FIELDS, INT_FIELDS, STRING_FIELDS

_CORRUPT = "_corrupt_record"

_PARSE_SCHEMA = T.StructType(
    [
        T.StructField(
            f,
            T.DoubleType()
            if f in DOUBLE_FIELDS
            else T.IntegerType()
            if f in INT_FIELDS
            else T.VariantType(),
        )
        for f in FIELDS
    ]
    + [T.StructField(_CORRUPT, T.StringType())]
)

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def is_one_value(value: Column) -> Column:
    """Whether the text is one JSON value with nothing after it (null when it is not JSON).

    ``from_json`` reads the first value and ignores the rest. As the content of an array, one
    value makes one element, and two when another follows. A text that closes the array itself
    gives the same count in both cases, so it cannot pass.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]")))
    return (alone == 1) & (followed == 2)


def parse_value(value: Column) -> Column:
    """Raw struct from one JSON parse: variant text fields, typed numbers, corrupt marker."""
    return F.from_json(value, _PARSE_SCHEMA, _PARSE_OPTIONS)


def parse_objects(value: Column) -> Column:
    """The objects of a JSON array, or the one object that the text is, each as a map from key to
    variant; null when the text is neither."""
    options = {k: v for k, v in _PARSE_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    alone = F.from_json(value, "map<string,variant>", options)
    listed = F.from_json(value, "array<map<string,variant>>", options)
    return F.when(F.json_array_length(value).isNotNull(), listed).when(alone.isNotNull(), F.array(alone))


def _text_ok(v: Column) -> Column:
    """A text field is acceptable when absent, JSON null, or a JSON string."""
    kind = F.schema_of_variant(v)
    return v.isNull() | kind.isin("STRING", "VOID")


def malformed_flag(value: Column, parsed: Column) -> Column:
    """True when the value is not one JSON object or a field has a type the record forbids."""
    bad = (
        value.isNull()
        | ~is_one_value(value)
        | parsed.isNull()
        | parsed[_CORRUPT].isNotNull()
    )
    for f in STRING_FIELDS:
        bad = bad | ~_text_ok(parsed[f])
    return F.coalesce(bad, F.lit(True))


def decode_value(value: Column) -> list[Column]:
    """Columns for the 12 typed fields plus ``malformed``; a malformed message has null fields."""
    parsed = parse_value(value)
    bad = malformed_flag(value, parsed)
    cols = []
    for f in FIELDS:
        if f in STRING_FIELDS:
            raw = F.try_variant_get(parsed[f], "$", "string")
        else:
            raw = parsed[f]
        cols.append(F.when(~bad, raw).alias(f))
    cols.append(bad.alias("malformed"))
    return cols


def present_keys(value: Column) -> Column:
    """Top-level keys of a JSON object as written (null when the value is not an object)."""
    return F.json_object_keys(value)


def encode_json(columns: list[Column]) -> Column:
    """One JSON object per row; nulls are written as JSON null and timestamps keep microseconds."""
    return F.to_json(
        F.struct(*columns),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
