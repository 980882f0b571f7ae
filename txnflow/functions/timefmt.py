"""Event-time text of the topic: parse it to an instant and render an instant back to it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The producer writes transactionDate in UTC with this pattern and no zone suffix.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Exact text shape accepted as an event time: date, 'T', time, and 1 to 6 fraction digits.
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$"


def parse_event_time(text: Column) -> Column:
    """transactionDate text -> UTC timestamp, or null when the text is not an exact match.

    The shape check rejects surrounding white space, zone suffixes, a space for 'T' and a
    missing fraction; the strict parser then rejects impossible dates such as 30 February.
    An explicit +0000 offset makes the result independent of the session time zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(EVENT_TIME_PATTERN + "Z"))
    return F.when(text.rlike(_EVENT_TIME_SHAPE), parsed)


def format_event_time(ts: Column) -> Column:
    """UTC timestamp -> text in the topic's pattern, always with six fraction digits.

    Rendering uses the session zone, which the jobs pin to UTC (see ``session.use_utc``).
    """
    return F.date_format(ts, EVENT_TIME_PATTERN)
