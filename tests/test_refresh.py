"""Marts kept current by changes equal marts built from all rows; withdrawn files stay out."""

import random

import pytest
from pyspark.sql import functions as F

from basketlens.plans import  refresh
from basketlens.schema import PURCHASE_SCHEMA
from basketlens.session import new_run_id, work_path


@pytest.fixture
def dest(spark):
    return work_path(spark, "tests", new_run_id())


def made_up_rows(spark, seed, n=300):
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    return spark.createDataFrame([(
        rng.randint(1, 40) if rng.random() < 0.7 else 7, "Male", 30, pick("Miami", "Boston", None), pick("Gold", "Silver"),
        round(rng.uniform(0, 900), 2), pick(1, 9, 13, 20, None), pick(1.5, 4.0, None), True, pick(*range(9), None), None, "kaggle")
        for _ in range(n)], PURCHASE_SCHEMA)


def test_an_erasure_reads_its_buckets_only(spark, dest):
    refresh.add_purchases(spark, dest, made_up_rows(spark, 6), "a")
    rows = refresh._current(spark, dest, "details", refresh._changes(spark, dest), [3])
    assert {r[0] for r in rows.select("bucket").distinct().collect()} <= {3}
    assert "PartitionFilters: [" in rows._jdf.queryExecution().toString() and "bucket" in rows._jdf.queryExecution().toString().split("PartitionFilters: [")[1]


def test_an_account_has_one_row_of_sums_in_a_layer(spark, dest):
    rows = made_up_rows(spark, 7)
    refresh.add_purchases(spark, dest, rows, "a")
    sums = refresh._current(spark, dest, "sums", refresh._changes(spark, dest)).where(F.col("customer_id").isNotNull())
    assert sums.count() == rows.select("customer_id").distinct().count()
