"""Plan shapes: built-in expressions only, no shuffle in the generator, top-k as top-k,
per-partition limits before a top-k-per-group shuffle, filters pushed into the scans."""

import pytest

from basketlens.jobs import analytics, marts, raw
from basketlens.operators.cleaning import unseen, with_row_key
from basketlens.sources.tables import purchases


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [raw.typed_purchase_scan, raw.file_quality_summary, marts.customer_segmentation,
                                 analytics.revenue_cube, analytics.spend_outliers_by_tier,
                                 analytics.stratified_sample_by_tier])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_products_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(marts.top_products(spark, sf001))


def test_top_customers_limit_each_partition_first(spark, sf001):
    df = analytics.top_customers_per_city(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_filters_reach_the_scan(spark, sf001):
    df = analytics.revenue_per_day_by_tier(spark, sf001)
    df.collect()
    assert "PushedFilters: [IsNotNull(days_since_last_purchase)]" in _plan(df)


def test_history_join_reads_the_key_alone(spark, tmp_path):
    rows = with_row_key(spark.createDataFrame([(1, "a")], "n int, s string"), ["n", "s"])
    rows.write.parquet(f"{tmp_path}/seen")
    plan = _plan(unseen(rows, spark.read.parquet(f"{tmp_path}/seen")))
    assert "ReadSchema: struct<row_key:struct<a:bigint,b:bigint>>" in plan
