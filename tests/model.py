"""Brute-force model of the jobs in plain Python, used to check the Spark results.

It reads the same Parquet tables with pyarrow and applies each rule record by record, in the
most direct way: ``json.loads`` for decoding, a loop in arrival order for the watermark,
Python ``Decimal`` for money. It is slow and single-threaded on purpose; it only runs on the
small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

FIELDS = [
    "transactionId", "productId", "productName", "productCategory", "productPrice",
    "productQuantity", "productBrand", "currency", "customerId", "transactionDate",
    "paymentMethod", "totalAmount",
]
NUMBER_FIELDS = {"productPrice", "totalAmount"}
UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    """(fields dict, malformed) for one message value."""
    if value is None:
        return None, True
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return None, True
    if not isinstance(obj, dict):
        return None, True
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif f in NUMBER_FIELDS:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return None, True
            out[f] = float(v)
        elif f == "productQuantity":
            if isinstance(v, bool) or not isinstance(v, int) or not -(2**31) <= v < 2**31:
                return None, True
            out[f] = v
        else:
            if not isinstance(v, str):
                return None, True
            out[f] = v
    return out, False


def keys_of(value):
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return set(obj) if isinstance(obj, dict) else None


_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}")


def parse_time(text):
    if text is None or not _TIME.fullmatch(text):
        return None
    date, clock = text.split("T")
    y, mo, d = (int(x) for x in date.split("-"))
    hms, frac = clock.split(".")
    h, mi, s = (int(x) for x in hms.split(":"))
    try:
        return dt.datetime(y, mo, d, h, mi, s, int(frac.ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None


def fmt_time(ts):
    return None if ts is None else ts.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")


def cents(x):
    """Shortest decimal text of the double, rounded half away from zero; None on overflow."""
    if x is None:
        return None
    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(d) >= Decimal(10) ** 8 else d


def micros(ts):
    delta = ts - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us):
    return EPOCH + dt.timedelta(microseconds=us)


def window_start(ts, seconds=300):
    us = micros(ts)
    return from_micros(us - us % (seconds * 1_000_000))


class Topic:
    """Decoded view of txn_messages, one entry per distinct (topic, partition, offset)."""

    def __init__(self, data_dir: str):
        seen = {}
        for r in read(data_dir, "txn_messages"):
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
        self.messages = list(seen.values())
        for m in self.messages:
            m["fields"], m["malformed"] = decode(m["value"])
        self.formed = [m for m in self.messages if not m["malformed"]]
        for m in self.formed:
            m["event_time"] = parse_time(m["fields"]["transactionDate"])
        self.kept = [m for m in self.formed if m["event_time"] is not None]

    def arrival(self, rows):
        return sorted(rows, key=lambda m: (m["msg_ts"], m["partition"], m["offset"]))


def sum_cents(values):
    vals = [cents(v) for v in values]
    vals = [v for v in vals if v is not None]
    return sum(vals, Decimal(0)) if vals else None


def totals(rows, key, seconds=300):
    groups = defaultdict(list)
    for m in rows:
        groups[(window_start(m["event_time"], seconds),) + key(m)].append(m["fields"])
    out = {}
    for k, fs in groups.items():
        n = sum(1 for f in fs if f["transactionId"] is not None)
        s = sum_cents([f["totalAmount"] for f in fs])
        out[k] = (n, None if s is None else float(s))
    return out


def watermark(topic: Topic, seconds=300, delay=15):
    """Per-record watermark: list of (message, max_before, late) and the final max."""
    rows = []
    m_max = None
    for m in topic.arrival(topic.kept):
        end = window_start(m["event_time"], seconds) + dt.timedelta(seconds=seconds)
        late = m_max is not None and end <= m_max - dt.timedelta(seconds=delay)
        rows.append((m, m_max, late))
        m_max = m["event_time"] if m_max is None else max(m_max, m["event_time"])
    return rows, m_max


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def norm_eq(a, b):
    """Equality where a null equals only a null."""
    if a is None or b is None:
        return a is None and b is None
    return norm(a) == norm(b)
