"""Window totals and the per-record watermark against the brute-force model."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests import model
from tests.helpers import as_rows, assert_keyed
from txnflow.plans import sales


@pytest.fixture(scope="module")
def topic_model(data_dir):
    return model.Topic(data_dir)


def _flat(d):
    return [k + v for k, v in d.items()]


@pytest.mark.parametrize(
    "job,field",
    [
        (sales.sales_by_category_window, "productCategory"),
        (sales.sales_by_product_window, "productId"),
        (sales.sales_by_currency_window, "currency"),
        (sales.sales_by_payment_method_window, "paymentMethod"),
        (sales.sales_by_brand_window, "productBrand"),
    ],
)
def test_window_by_field(spark, data_dir, topic_model, job, field):
    exp = model.totals(topic_model.kept, lambda m: (m["fields"][field],))
    assert_keyed(as_rows(job(spark, data_dir)), _flat(exp), 2, job.__name__)


def test_window_hour_day(spark, data_dir, topic_model):
    exp = model.totals(topic_model.kept, lambda m: ())
    assert_keyed(as_rows(sales.sales_by_window(spark, data_dir)), _flat(exp), 1, "window")
    exp = model.totals(topic_model.kept, lambda m: (m["fields"]["productCategory"],), 3600)
    assert_keyed(as_rows(sales.hourly_sales_by_category(spark, data_dir)), _flat(exp), 2, "hourly")
    exp = model.totals(topic_model.kept, lambda m: (m["fields"]["productCategory"],), 86400)
    exp = [(k[0].date(), k[1], *v) for k, v in exp.items()]
    assert_keyed(as_rows(sales.daily_sales_by_category(spark, data_dir)), exp, 2, "daily")


def test_backfill_category_windows(spark, data_dir):
    rows = {tuple(r.items()) for r in model.read(data_dir, "txn_history")}
    rows = [dict(r) for r in rows if dict(r)["transaction_date"] is not None]
    kept = [{"event_time": r["transaction_date"],
             "fields": {"productCategory": r["product_category"], "transactionId": r["transaction_id"],
                        "totalAmount": r["total_amount"]}} for r in rows]
    exp = model.totals(kept, lambda m: (m["fields"]["productCategory"],))
    assert_keyed(as_rows(sales.backfill_category_windows(spark, data_dir)), _flat(exp), 2, "backfill")


def test_customers(spark, data_dir, topic_model):
    groups = defaultdict(list)
    for m in topic_model.kept:
        groups[m["fields"]["customerId"]].append(m)
    exp = []
    for c, ms in groups.items():
        s = model.sum_cents([m["fields"]["totalAmount"] for m in ms])
        exp.append((c, sum(1 for m in ms if m["fields"]["transactionId"] is not None),
                    None if s is None else float(s), min(m["event_time"] for m in ms), max(m["event_time"] for m in ms)))
    assert_keyed(as_rows(sales.customer_order_totals(spark, data_dir)), exp, 1, "customers")
    ranked = sorted([r for r in exp if r[0] is not None and r[2] is not None],
                    key=lambda r: (-r[2], r[0].encode("utf-8")))[:100]
    exp_top = [(i + 1, r[0], r[1], r[2]) for i, r in enumerate(ranked)]
    assert_keyed(as_rows(sales.top_customers_by_revenue(spark, data_dir)), exp_top, 1, "top")


def test_approximations(spark, data_dir, topic_model):
    per_window = defaultdict(list)
    for m in topic_model.kept:
        per_window[model.window_start(m["event_time"])].append(m["fields"]["customerId"])
    got = {r[0]: r[1:] for r in as_rows(sales.approx_distinct_customers_by_window(spark, data_dir))}
    assert set(got) == {k.replace(tzinfo=None) for k in per_window}
    within5 = 0
    for k, cs in per_window.items():
        orders, approx = got[k.replace(tzinfo=None)]
        exact = len({c for c in cs if c is not None})
        assert orders == len(cs)
        err = abs(approx - exact) / max(exact, 1)
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(per_window)

    per_cat = defaultdict(list)
    for m in topic_model.kept:
        if m["fields"]["totalAmount"] is not None:
            per_cat[m["fields"]["productCategory"]].append(m["fields"]["totalAmount"])
    got = {r[0]: r[1:] for r in as_rows(sales.approx_order_value_quantiles_by_category(spark, data_dir))}
    assert set(got) == set(per_cat)
    for c, vals in per_cat.items():
        vals.sort()
        n = len(vals)
        assert got[c][0] == n
        for q, v in zip((0.5, 0.9, 0.99), got[c][1:]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def _category(m):
    return (m["fields"]["productCategory"],)
