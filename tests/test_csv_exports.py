"""CSV exports read back into the landed-file and raw-line tables, headers bound by name."""

import os
import tempfile
from basketlens.session import listing_many_folders
from basketlens.sources.csv_exports import read_exports

# Made-up export files for the test: a standard file, one with reordered columns and a quoted
# spend, one without the optional Age column, and one that is header only.
FILES = {
    "purchase_export_20260115_0000001.csv": (
        "Customer ID,Gender,Age,City,Membership Type,Total Spend,Items Purchased,Average Rating,"
        "Discount Applied,Days Since Last Purchase,Satisfaction Level\n"
        "7011,Male,28,Chicago,Silver,120.5,3,2.1,FALSE,61,Neutral\n"
        "7012,Female, 66,Miami,Bronze,88.0,1,4.4,TRUE,5,\n"
        "\n"
        "7012,Female, 66,Miami,Bronze,88.0,1,4.4,TRUE,5,\n"),
    "purchase_export_20260201_0000002.csv": (
        "Total Spend,Customer ID,Gender,Age,City,Membership Type,Items Purchased,Average Rating,"
        "Discount Applied,Days Since Last Purchase,Satisfaction Level\n"
        "\"$2,045.10\",103,FEMALE,41,Miami ,gold,7,NA,yes ,3,Neutral\n"),
    "purchase_export_20260301_0000003.csv": (
        "Customer ID,Gender,City,Membership Type,Total Spend,Items Purchased,Average Rating,"
        "Discount Applied,Days Since Last Purchase,Satisfaction Level\n"
        "104,Male,Chicago,Bronze,450,8,3.9,1,7,Unsatisfied\n"),
    "purchase_export_20260302_0000004.csv": "Customer ID,Total Spend,Membership Type\n",
}


def _write(folder):
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


def test_exports_read_back_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder)
    files, lines = read_exports(spark, folder)
    f = {os.path.basename(r["file_name"]): r for r in files.collect()}
    assert set(f) == set(FILES)
    assert str(f["purchase_export_20260201_0000002.csv"]["extract_date"]) == "2026-02-01"
    assert f["purchase_export_20260301_0000003.csv"]["header"][2] == "City"
    assert f["purchase_export_20260115_0000001.csv"]["byte_size"] == len(FILES["purchase_export_20260115_0000001.csv"])
    rows = {(os.path.basename([n for n, r in f.items() if r["file_id"] == x["file_id"]][0]), x["line_no"]): x
            for x in lines.collect()}
    # The blank line is no record.
    assert sorted(k[1] for k in rows if k[0].endswith("0000001.csv")) == [2, 3, 4]
    quoted = rows[("purchase_export_20260201_0000002.csv", 2)]
    assert quoted["total_spend"] == "$2,045.10" and quoted["customer_id"] == "103"
    assert quoted["city"] == "Miami " and quoted["discount_applied"] == "yes "
    assert rows[("purchase_export_20260115_0000001.csv", 3)]["age"] == " 66"
    assert rows[("purchase_export_20260301_0000003.csv", 2)]["age"] is None


def test_line_numbers_exact_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "Customer ID,Total Spend,Membership Type\n"
    body = "".join(f"{1000 + i},{i}.25,Gold\n" for i in range(3000))
    with open(os.path.join(folder, "purchase_export_20260401_0000009.csv"), "w") as fh:
        fh.write(header + body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        _, lines = read_exports(spark, folder)
        assert lines.rdd.getNumPartitions() >= 1
        got = {r["line_no"]: r["customer_id"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 2: str(1000 + i) for i in range(3000)}


def test_a_large_export_is_read_by_many_tasks(spark):
    import csv
    import random

    folder, rng = tempfile.mkdtemp(prefix="run-", dir="/tmp"), random.Random(3)
    # Cities made up for the test: long, and with quotes, commas and line breaks that a split may cut.
    cities = ["".join(rng.choices(["a", "B ", ",", '"', "\n", "\r\n", "é", "\n\n"], k=rng.choice([1, 5, 9000 if i % 97 == 0 else 30]))) + "x" for i in range(800)]
    with open(os.path.join(folder, "purchase_export_20260401_0000009.csv"), "w", newline="", encoding="utf-8") as fh:
        fh.write("\n\r\n")
        w = csv.writer(fh, lineterminator="\r\n")
        w.writerow(["Customer ID", "Remark\nof the clerk", "City", "Total Spend"])
        w.writerows([i, "", city, i / 4] for i, city in enumerate(cities))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        files, lines = read_exports(spark, folder)
        assert files.first()["header"] == ["Customer ID", "Remark\nof the clerk", "City", "Total Spend"]
        got = {r["line_no"]: (r["customer_id"], r["city"], r["total_spend"]) for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 2: (str(i), city, str(i / 4)) for i, city in enumerate(cities)}


def test_dirty_lines_round_trip_through_csv_files(spark, sf001):
    import csv

    import pyarrow.parquet as pq

    from basketlens.schema import FIELDS, HEADER_TO_FIELD

    files = pq.read_table(os.path.join(sf001, "landed_files.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(sf001, "purchase_raw.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_id"], []).append(r)
    expected = {}
    for f in files:
        rows = sorted(by_file.get(f["file_id"], []), key=lambda r: r["line_no"])
        if not rows or [r["line_no"] for r in rows] != list(range(2, len(rows) + 2)):
            continue
        name = f"purchase_export_{f['extract_date']:%Y%m%d}_{f['file_id']:07d}.csv"
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, lineterminator="\n")
            w.writerow(f["header"])
            for r in rows:
                w.writerow(["" if r[HEADER_TO_FIELD[h]] is None else r[HEADER_TO_FIELD[h]] for h in f["header"]])
                expected[(name, r["line_no"])] = tuple(r[c] or None for c in FIELDS)
    assert len(expected) >= 0.9 * len(lines)
    got_files, got_lines = read_exports(spark, folder)
    names = {r["file_id"]: os.path.basename(r["file_name"]) for r in got_files.collect()}
    got = {(names[r["file_id"]], r["line_no"]): tuple(r[c] or None for c in FIELDS) for r in got_lines.collect()}
    assert got == expected


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    slots = spark.sparkContext.defaultParallelism
    for i in range(4 * slots + 40):
        (tmp_path / f"day={i}").mkdir()
        (tmp_path / f"day={i}" / "export_20260101.csv").write_text("Customer ID,City\n1,Miami\n")
    spark.sparkContext.setJobGroup("many folders", "listing")
    try:
        with listing_many_folders(spark):
            spark.read.text(str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("many folders") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(s.numTasks <= 4 * slots for s in stages)
