"""Column expressions shared by the jobs; all run inside the JVM, none is a Python UDF."""

from txnflow.functions.json_codec import decode_value, encode_json, malformed_flag, present_keys
from txnflow.functions.money import line_total, to_cents
from txnflow.functions.timefmt import EVENT_TIME_PATTERN, format_event_time, parse_event_time

__all__ = [
    "EVENT_TIME_PATTERN",
    "decode_value",
    "encode_json",
    "format_event_time",
    "line_total",
    "malformed_flag",
    "parse_event_time",
    "present_keys",
    "to_cents",
]
