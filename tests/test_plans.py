"""Physical-plan checks: JVM-only expressions, pruned scans, and the flagship's shuffles."""

import bisect
import os

import pytest

from txnflow.operators.decode import decode_rows
from txnflow.operators.stores import ends_per_id, first_per_id, last_per_id, ledger_candidates
from txnflow.plans import decoding, sales, stores, topic
from txnflow.schema import FIELDS, LEDGER_COLUMNS
from txnflow.sources.topic import read_topic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_flagship_reads_four_columns_and_shuffles_twice(spark, small):
    df = sales.sales_by_category_window(spark, small)
    plan = _plan(df)
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint>" in _formatted(spark, df)
    hashed = plan.count("Exchange hashpartitioning")
    assert hashed == 2, plan


def test_ledger_scan_pushes_id_filter(spark, small):
    df = stores.merge_ledger(spark, small)
    text = _formatted(spark, df)
    assert "PushedFilters: [IsNotNull(transactionId)]" in text


@pytest.mark.parametrize("job", [
    sales.customer_order_totals, sales.daily_sales_by_category, decoding.key_mismatch_report,
    decoding.reject_reason_counts, decoding.parse_transaction_time, topic.topic_throughput_by_hour,
    topic.arrival_delay_percentiles, topic.out_of_order_rows_by_partition,
])
def test_raw_text_is_not_shuffled(spark, small, job):
    assert "first(value" not in _plan(job(spark, small)).replace("first(_value", "first(value")


def test_both_stores_take_a_batch_shuffled_once(spark, small):
    arrival = ["msg_ts", "partition", "offset"]
    decoded = decode_rows(read_topic(spark, small), ["msg_ts"], with_keys=False)
    ends = ends_per_id(decoded.filter("not malformed and transactionId is not null").select(*FIELDS, *arrival))
    first = first_per_id(ledger_candidates(ends), columns=LEDGER_COLUMNS)
    for rows in (first, first.groupBy("transactionId").count(), last_per_id(ends, columns=[*FIELDS, *arrival])):
        assert _plan(rows).count("Exchange hashpartitioning") == 1
