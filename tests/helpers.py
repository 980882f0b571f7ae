import datetime as dt
from collections import Counter

from tests.model import close


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def as_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_keyed(actual, expected, nkey, label=""):
    """Compare row lists keyed by their first ``nkey`` values; floats compared closely."""
    a = {tuple(norm(x) for x in r[:nkey]): [norm(x) for x in r[nkey:]] for r in actual}
    e = {tuple(norm(x) for x in r[:nkey]): [norm(x) for x in r[nkey:]] for r in expected}
    assert len(a) == len(actual), f"{label}: duplicate keys in result"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"{label}: missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = [(k, a[k], e[k]) for k in e if not all(close(x, y) for x, y in zip(a[k], e[k]))]
    assert not bad, f"{label}: {len(bad)} differing rows, e.g. {bad[:3]}"


def assert_bag(actual, expected, label=""):
    a = Counter(tuple(norm(x) for x in r) for r in actual)
    e = Counter(tuple(norm(x) for x in r) for r in expected)
    assert a == e, f"{label}: only in result {list((a - e).items())[:3]}, only expected {list((e - a).items())[:3]}"
