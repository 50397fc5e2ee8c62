"""Inputs that once lost or changed data: every value is made up for the test."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from basketlens.functions.parse import parse_integral
from basketlens.operators import learning
from basketlens.plans import incremental
from basketlens.schema import PURCHASE_SCHEMA, RAW_LINE_SCHEMA
from basketlens.session import new_run_id, work_path
from basketlens.sources.csv_exports import read_exports


def _purchase(**values):
    row = dict(customer_id=1, gender="Female", age=30, city="Tulsa", membership_type="Gold", total_spend=10.0,
               items_purchased=2, average_rating=4.0, discount_applied=False, days_since_last_purchase=3,
               satisfaction_level="Satisfied", data_source="kaggle") | values
    return tuple(row[f.name] for f in PURCHASE_SCHEMA.fields)


def test_wide_and_blank_headers_keep_their_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = [f"extra {i}" for i in range(40)] + ["", "Customer ID", "", "Gender"]
    with open(os.path.join(folder, "purchase_export_20260105_0000009.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(names) + "\n" + ",".join(["x"] * 40 + ["junk", "77", "junk", "Male"]) + "\n")
    files, lines = read_exports(spark, folder)
    assert files.first()["header"] == names
    row = lines.first()
    assert (row["customer_id"], row["gender"]) == ("77", "Male")


def test_whole_numbers_keep_their_digits(spark):
    cases = {"9007199254740993.0": 9007199254740993, "12\n": None, "1e1": 10, "14.5": None, "9007199254740993.5": None,
             "1e-30": None, "-3.00": -3, "9223372036854775807": 9223372036854775807, "1e19": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["v"] for r in df.select("t", parse_integral(F.col("t"), "bigint").alias("v")).collect()} == cases


def test_files_wait_for_their_lines(spark):
    header = ["Customer ID", "Total Spend", "Membership Type"]
    now = dt.datetime(2026, 1, 2)
    schema = "file_id bigint, file_name string, received_at timestamp, extract_date date, header array<string>, byte_size bigint"
    files = spark.createDataFrame([(5, "f.csv", now, now.date(), header, 9)], schema)
    line = {"file_id": 5, "line_no": 2, "customer_id": "8", "total_spend": "4.5", "membership_type": "Gold"}
    lines = spark.createDataFrame([tuple(line.get(f.name) for f in RAW_LINE_SCHEMA.fields)], RAW_LINE_SCHEMA)
    state = work_path(spark, "incremental-test", new_run_id())
    incremental.ingest_new_files(spark, files, lines.limit(0), state)
    assert incremental.purchase_table(spark, state).count() == 0
    incremental.ingest_new_files(spark, files, lines, state)
    assert [r["customer_id"] for r in incremental.purchase_table(spark, state).collect()] == [8]


def test_models_take_empty_columns_and_absent_labels(spark):
    rows = spark.createDataFrame([_purchase(customer_id=i, age=None, total_spend=5.0 + i % 7, items_purchased=i % 5,
                                            satisfaction_level="Satisfied" if i % 3 else "Neutral") for i in range(60)], PURCHASE_SCHEMA)
    scored = learning.satisfaction_classifier(rows).collect()
    assert len(scored) == 6 and all(r["p_unsatisfied"] == 0 for r in scored)
    assert learning.spend_regression(rows).where("predicted is null").count() == 0
