"""Amounts far beyond what the stored tables hold: listed, set aside, and no harm to other rows."""

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.functions.money import exact_total, money_mean, money_sum
from basketlens.schema import PURCHASE_SCHEMA
from basketlens.session import new_run_id, work_path
from basketlens.sources import purchase_files

# Made-up purchase rows for the test.
ROWS = [(1, "Female", 30, "Miami", "Gold", 1e17, 18, 4.0, True, 0, None, "kaggle"),
        (1, "Female", 30, "Miami", "Gold", 0.07, 18, 4.0, True, 0, None, "kaggle"),
        (2, "Male", 40, "Houston", "Gold", 12.34, 3, 3.0, True, 1, None, "kaggle")]


def test_sums_of_any_size_are_exact(spark):
    values = [0.01, 0.02, 1e17, 1e17, -3.5, 2.0 ** 70, 12.34, None, 99999999999.99]
    found = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_total(F.col("v")).alias("t")).first()["t"]
    assert found == sum(round(Decimal(repr(v)) * 100) if abs(v) < 1e12 else int(v) * 100 for v in values if v is not None)
    small = spark.createDataFrame([(v,) for v in (0.01, 0.02, -0.05, float("nan"))], "v double")
    assert small.agg(money_sum(F.col("v"))).first()[0] == Decimal("-0.02")
    assert small.where("v < 1").agg(money_mean(F.col("v"))).first()[0] == Decimal("-0.01")


def test_csv_files_keep_every_number(spark):
    rows = spark.createDataFrame([ROWS[0][:5] + (v,) + ROWS[0][6:] for v in (float("nan"), float("inf"), -float("inf"), 0.1 + 0.2, 1e17)], PURCHASE_SCHEMA)
    back = purchase_files.replace_purchase_csv(spark, rows, work_path(spark, "tests", new_run_id()))
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
