"""Forecast, anomaly and segment jobs against brute-force versions."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from tests import model
from tests.helpers import as_rows, assert_keyed
from tests.test_streaming import T0, message
from txnflow.plans import models
from txnflow.schema import TOPIC_MESSAGE


def _window_totals(topic, key):
    return model.totals(topic.kept, key)


def test_forecast(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    topic = model.Topic(d)
    totals = _window_totals(topic, lambda m: (m["fields"]["productCategory"],))
    days = sorted({k[0].date() for k in totals})
    last = days[-1]
    w_total = sum(0.8 ** (last - x).days for x in days)
    acc = defaultdict(lambda: [0.0, 0.0])
    for (start, cat), (n, s) in totals.items():
        w = 0.8 ** (last - start.date()).days
        slot = start - dt.datetime.combine(start.date(), dt.time(), tzinfo=dt.timezone.utc)
        a = acc[(slot, cat)]
        a[0] += w * n
        a[1] += w * (s or 0.0)
    nxt = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    for cat in {cat for _, cat in acc}:
        for k in range(288):
            acc[(dt.timedelta(minutes=5 * k), cat)]
    exp = [(nxt + slot, cat, a[0] / w_total, a[1] / w_total, len(days)) for (slot, cat), a in acc.items()]
    assert_keyed(as_rows(models.forecast_window_orders(spark, d)), exp, 2, "forecast")


def test_anomalies(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    topic = model.Topic(d)
    totals = sorted((k[0], v[0], v[1]) for k, v in _window_totals(topic, lambda m: ()).items())
    exp = []
    for i, (start, n, s) in enumerate(totals):
        prev = [(x[1], x[2] or 0.0) for x in totals[:i] if dt.timedelta(0) < start - x[0] <= dt.timedelta(minutes=60)]
        if len(prev) < 6:
            continue
        zs = []
        for j, v in ((0, n), (1, s or 0.0)):
            vals = [p[j] for p in prev]
            mean = sum(vals) / len(vals)
            sd = math.sqrt(sum((x - mean) ** 2 for x in vals) / (len(vals) - 1))
            zs.append((v - mean) / sd if sd > 0 else None)
        hot = [z is not None and abs(z) > 3 for z in zs]
        if any(hot):
            kind = "both" if all(hot) else "orders" if hot[0] else "revenue"
            exp.append((start, n, kind))
    got = [(r[0], r[1], r[7]) for r in as_rows(models.window_revenue_anomalies(spark, d))]
    assert_keyed(got, exp, 1, "anomalies")


def test_segments_are_a_kmeans_fixed_point(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = as_rows(models.customer_spend_segments(spark, d))
    assert len({r[0] for r in rows}) == len(rows)
    x = np.array([[math.log1p(r[2]), math.log1p(r[1]), r[3]] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    seg = np.array([r[4] for r in rows])
    centres = np.array([x[seg == s].mean(axis=0) for s in sorted(set(seg))])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == seg).all()
    revenue = [np.mean([r[2] for r in rows if r[4] == s]) for s in sorted(set(seg))]
    assert revenue == sorted(revenue, reverse=True)


def test_segments_take_customers_with_more_refunds_than_purchases(spark, tmp_path):
    revenue = {"refunded": -743.14, "even": 0.0, "small": 20.0, "large": 90_000.0}  # made up
    rows = [message(f"t{k}", "shoes", amount, T0, k, customerId=c) for k, (c, amount) in enumerate(revenue.items())]
    spark.createDataFrame(rows, TOPIC_MESSAGE).write.parquet(f"{tmp_path}/txn_messages.parquet")
    found = {r["customerId"]: (r["revenue"], r["segment"]) for r in models.customer_spend_segments(spark, str(tmp_path)).collect()}
    assert found == {"large": (90_000.0, 0), "small": (20.0, 1), "even": (0.0, 2), "refunded": (-743.14, 3)}
