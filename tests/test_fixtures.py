"""Small hand-built inputs with known answers: thresholds and half-cent ties, a rolling mean
across a date gap, histogram bin edges, and a dirty export file."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from basketlens.operators import cleaning, insights, marts, quality, timeseries
from basketlens.schema import PURCHASE_SCHEMA
from basketlens.sources.csv_exports import read_exports
from basketlens.sources.raw import typed_lines

AS_OF = "2024-03-01"
# Made-up rows for the test, on the thresholds and half-cent ties:
# customer, city, tier, spend, items, rating, days.
THRESHOLD_ROWS = [
    (1, "Chicago", "Gold", 1000.00, 18, 4.1, 0),
    (1, "Miami", "Silver", 1000.00, 17, 4.2, 1),
    (2, "Houston", "Gold", 1999.99, 12, 3.0, 1),
    (3, "Houston", "Bronze", 450.00, 11, 5.0, 0),
    (3, "Chicago", "Gold", 450.00, 8, 4.0, 3),
    (4, "Miami", "Bronze", 899.99, 7, 1.0, 3),
    (5, "Miami", "Bronze", None, None, 2.4, 3),
]


def _purchases(spark):
    rows = [(c, "Male", 30, city, tier, spend, items, rating, False, days, "Neutral", "kaggle")
            for c, city, tier, spend, items, rating, days in THRESHOLD_ROWS]
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def test_daily_mart_rounds_half_cent_ties_up(spark):
    got = [tuple(r) for r in marts.revenue_per_day(_purchases(spark), AS_OF).collect()]
    assert got == [
        (dt.date(2024, 2, 27), Decimal("1349.99"), 3, Decimal("675.00")),
        (dt.date(2024, 2, 29), Decimal("2999.99"), 2, Decimal("1500.00")),
        (dt.date(2024, 3, 1), Decimal("1450.00"), 2, Decimal("725.00")),
    ]


def test_product_mart_and_top_k(spark):
    got = [tuple(r) for r in marts.top_products(_purchases(spark), 10, AS_OF).collect()]
    assert got == [("Smart Bundle", Decimal("2999.99"), 29, 2), ("Premium Bundle", Decimal("1000.00"), 18, 1),
                   ("Essentials", Decimal("900.00"), 19, 2), ("Basics", Decimal("899.99"), 7, 2)]
    assert [r[0] for r in marts.top_products(_purchases(spark), 2, AS_OF).collect()] == ["Smart Bundle",
                                                                                       "Premium Bundle"]


def test_customer_mart_thresholds_and_greatest_labels(spark):
    got = [tuple(r) for r in marts.customer_segmentation(_purchases(spark)).collect()]
    assert got == [
        (1, Decimal("2000.00"), Decimal("4.15"), 35, "Silver", "Miami", "High Value"),
        (2, Decimal("1999.99"), Decimal("3.00"), 12, "Gold", "Houston", "Mid Value"),
        (3, Decimal("900.00"), Decimal("4.50"), 19, "Gold", "Houston", "Mid Value"),
        (4, Decimal("899.99"), Decimal("1.00"), 7, "Bronze", "Miami", "Low Value"),
        (5, None, Decimal("2.40"), None, "Bronze", "Miami", "Low Value"),
    ]


def test_membership_mix_and_spend_per_tier(spark):
    customers = marts.customer_segmentation(_purchases(spark), sort=False)
    mix = [tuple(r) for r in insights.membership_mix(customers).collect()]
    assert mix == [("Bronze", 2, 40.0), ("Gold", 2, 40.0), ("Silver", 1, 20.0)]
    spend = {r[0]: r[1] for r in insights.spend_by_membership(customers).collect()}
    assert spend == {"Bronze": 899.99, "Gold": 1449.995, "Silver": 2000.0}


def test_rolling_mean_ignores_date_gaps(spark):
    days = [1, 2, 3, 4, 5, 9, 10, 11, 12]
    schema = T.StructType([T.StructField("purchase_date", T.DateType()),
                           T.StructField("revenue", T.DecimalType(18, 2))])
    daily = spark.createDataFrame([(dt.date(2024, 5, d), Decimal(10 * (i + 1))) for i, d in enumerate(days)], schema)
    got = [r["rolling_avg"] for r in timeseries.rolling_revenue(daily).orderBy("purchase_date").collect()]
    assert got == [None, None, None, 40.0, 50.0, 60.0, None, None, None]
    short = timeseries.rolling_revenue(daily.limit(6))
    assert all(r["rolling_avg"] is None for r in short.collect())


def _ratings(spark, values):
    schema = T.StructType([T.StructField("membership_type", T.StringType()),
                           T.StructField("avg_rating", T.DecimalType(4, 2))])
    return spark.createDataFrame([("Gold", Decimal(str(v))) for v in values], schema)


def test_histogram_bins_close_on_the_left(spark):
    values = [i / 10 for i in range(10, 51)]
    hist = insights.rating_histogram(_ratings(spark, values))
    counts = {r["bin"]: r["customers"] for r in hist.collect()}
    assert sum(counts.values()) == 41 and len(counts) == 20
    expected = {1.0: 0, 1.2: 1, 1.4: 2, 2.4: 6, 3.4: 11, 3.8: 13, 4.8: 18, 5.0: 19}
    for x, b in expected.items():
        # With the extremes 1.0 and 5.0 present, the edges equal those of the 41 values.
        one = insights.rating_histogram(_ratings(spark, [1.0, x, 5.0]))
        got = {r["bin"]: r["customers"] for r in one.collect() if r["customers"]}
        want = {0: 1, 19: 1}
        want[b] = want.get(b, 0) + 1
        assert got == want, (x, got)
    constant = insights.rating_histogram(_ratings(spark, [3.0, 3.0]))
    assert [r["bin"] for r in constant.collect() if r["customers"]] == [10]


# A made-up dirty export: bounds, out-of-range values, odd labels, a duplicate pair whose
# ratings are written differently, and empty cells.
DIRTY = (
    "Customer ID,Gender,Age,City,Membership Type,Total Spend,Items Purchased,Average Rating,"
    "Discount Applied,Days Since Last Purchase,Satisfaction Level\n"
    "1,Female,18,Miami,Gold,100000,1,5.0,TRUE,0,Satisfied\n"
    "2,Male,100,Chicago,Silver,0,10000,1.0,yes,3650,\n"
    "2,Male,100,Chicago,Silver,0,10000,1,yes,3650,\n"
    "3,Other,17,Boston,Platinum,-0.01,0,5.1,y,-1,Neutral\n"
    "4,male,101,Austin,Bronze,100000.01,10001,0.9,1,3651,Happy\n"
    "5,Female,,NA,Gold,12.5,3,4.0,,7,Unsatisfied\n"
)


def test_dirty_export_findings_and_cleaning(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "purchase_export_20240301_0000001.csv"), "w") as fh:
        fh.write(DIRTY)
    files, lines = read_exports(spark, folder)
    typed = typed_lines(lines, files)
    nulls = {r["column_name"]: r["nulls"] for r in quality.null_profile(typed).collect()}
    assert nulls == {"age": 1, "city": 1, "satisfaction_level": 2}
    assert quality.duplicate_row_count(typed).first()["duplicate_rows"] == 1
    ranges = {r["column_name"]: r["out_of_range"] for r in quality.out_of_range_counts(typed).collect()}
    assert ranges == {c: 2 for c in ranges} and len(ranges) == 5
    odd = {}
    for r in quality.unexpected_values(typed).collect():
        odd.setdefault(r["column_name"], set()).add(r["value"])
    assert odd == {"gender": {"Other", "male"}, "city": {"Austin", "Boston"},
                   "membership_type": {"Platinum"}, "satisfaction_level": {"Happy"}}
    clean = {r["customer_id"]: r for r in cleaning.clean_lenient(typed).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 5]
    assert clean[2]["satisfaction_level"] == "Unknown"
    assert [clean[c]["discount_applied"] for c in range(1, 6)] == [True, True, False, True, False]
    stats = cleaning.cleaning_stats(typed).first()
    assert (stats["rows_before"], stats["rows_after"], stats["duplicates_removed"],
            stats["rows_removed_missing_critical"]) == (6, 5, 1, 0)
