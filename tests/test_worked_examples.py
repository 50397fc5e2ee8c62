"""Small tables with answers worked out by hand: breakdowns, time series, profiles, deliveries and snapshots."""

import datetime as dt
from decimal import Decimal

import pytest

from basketlens.operators import breakdowns, cleaning, deliveries, profiles, snapshots, timeseries
from basketlens.schema import FIELDS, PURCHASE_SCHEMA, RAW_LINE_SCHEMA

AS_OF = "2024-03-01"  # a Friday
# Made-up purchases for the test.
ROWS = [
    (1, "Female", 34, "Chicago", "Gold", 100.00, 18, 4.0, True, 0, "Satisfied", "kaggle"),
    (1, "Female", 34, "Chicago", "Gold", 50.01, 18, 5.0, True, 7, "Neutral", "kaggle"),
    (2, "Male", 39, "Chicago", "Gold", 49.99, 5, None, False, 8, "Satisfied", "generated"),
    (3, "Male", None, "Miami", None, 10.00, None, 3.0, False, None, None, "generated"),
]


def money(text):
    return Decimal(text)


def day(month, number):
    return dt.date(2024, month, number)


BREAKDOWNS = {
    breakdowns.revenue_by_city_category: {
        ("Chicago", "Premium Bundle", money("150.01"), 36, 2, 0.75005), ("Chicago", "Basics", money("49.99"), 5, 1, 0.24995),
        ("Miami", "Basics", money("10.00"), None, 1, 1.0)},
    breakdowns.satisfaction_share_by_tier: {("Gold", "Satisfied", 2, 2 / 3), ("Gold", "Neutral", 1, 1 / 3), (None, None, 1, 1.0)},
    breakdowns.discount_effect_by_tier: {
        ("Gold", True, 2, money("75.01"), 18.0, 4.5), ("Gold", False, 1, money("49.99"), 5.0, None),
        (None, False, 1, money("10.00"), None, 3.0)},
    breakdowns.spend_by_gender_age_band: {
        ("Female", 30, 2, money("150.01"), money("75.01")), ("Male", 30, 1, money("49.99"), money("49.99")),
        ("Male", None, 1, money("10.00"), money("10.00"))},
    breakdowns.customer_order_frequency: {(2, 1, money("150.01")), (1, 2, money("59.99"))},
    timeseries.recency_distribution: {(0, 1, 1, money("100.00")), (1, 2, 2, money("100.00")), (None, 1, 1, money("10.00"))},
}
BY_DATE = {
    breakdowns.revenue_per_day_by_tier: {
        (day(2, 22), "Gold", money("49.99"), 1, money("49.99")), (day(2, 23), "Gold", money("50.01"), 1, money("50.01")),
        (day(3, 1), "Gold", money("100.00"), 1, money("100.00"))},
    timeseries.cumulative_revenue: {
        (day(2, 22), money("49.99"), money("49.99")), (day(2, 23), money("50.01"), money("100.00")),
        (day(3, 1), money("100.00"), money("200.00"))},
    timeseries.revenue_day_over_day: {
        (day(2, 22), money("49.99"), None, None, None, None),
        (day(2, 23), money("50.01"), day(2, 22), money("49.99"), money("0.02"), 200 / 4999),
        (day(3, 1), money("100.00"), day(2, 23), money("50.01"), money("49.99"), 499900 / 5001)},
    timeseries.weekly_revenue: {(day(2, 19), money("100.00"), 2, 2), (day(2, 26), money("100.00"), 1, 1)},
    timeseries.monthly_revenue: {(day(2, 1), money("100.00"), 2, 2, money("50.00")), (day(3, 1), money("100.00"), 1, 1, money("100.00"))},
    timeseries.first_purchase_cohorts: {(day(2, 19), 2, 3, money("200.00"))},
}


@pytest.fixture(scope="module")
def purchases(spark):
    return spark.createDataFrame(ROWS, PURCHASE_SCHEMA).cache()


def rows_of(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("job", BREAKDOWNS, ids=lambda job: job.__name__)
def test_breakdown(purchases, job):
    assert rows_of(job(purchases)) == BREAKDOWNS[job]


@pytest.mark.parametrize("job", BY_DATE, ids=lambda job: job.__name__)
def test_series(purchases, job):
    assert rows_of(job(purchases, AS_OF)) == BY_DATE[job]


def test_leading_accounts_and_conflicts(spark, purchases):
    assert rows_of(breakdowns.top_customers_per_city(purchases, 1)) == {
        ("Chicago", 1, 1, money("150.01"), 2), ("Miami", 1, 3, money("10.00"), 1)}
    assert rows_of(breakdowns.customer_concentration(purchases, 1)) == {(1, 1, 2, money("150.01"), 0.5, 15001 / 21000)}
    other = (2, "Male", 39, "Austin", "Silver", 1.0, 1, 1.0, False, 0, None, "kaggle")
    found = breakdowns.customer_attribute_conflicts(spark.createDataFrame([*ROWS, other], PURCHASE_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(2, 2, ["Gold", "Silver"], ["Austin", "Chicago"])]


def test_tier_profiles_and_outliers(spark, purchases):
    gold = profiles.tier_profile(purchases).collect()
    assert len(gold) == 1 and tuple(gold[0])[:2] == ("Gold", 2)
    assert tuple(gold[0])[2:] == pytest.approx((75.005, 49.99 / 2**0.5, 18, 0, 1, 0.5, 0.5, 0))
    spend = profiles.source_profile_comparison(purchases).where("metric = 'spend_mean'").first()
    assert tuple(spend)[2:] == pytest.approx((75.005, 49.99, -25.015))
    # eleven equal values and one other: the other lies 11 / sqrt(12) deviations from the mean
    rows = [(i, *ROWS[0][1:5], 1000.0 if i == 5 else 10.0, *ROWS[0][6:]) for i in range(12)]
    found = profiles.spend_outliers_by_tier(spark.createDataFrame(rows, PURCHASE_SCHEMA)).collect()
    assert [r.customer_id for r in found] == [5] and found[0].z == pytest.approx(11 / 12**0.5)


def test_late_and_repeated_deliveries(spark):
    at = lambda d, h: dt.datetime(2026, 1, d, h, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [(1, "a", at(3, 0), dt.date(2026, 1, 1), ["x"]), (2, "b", at(3, 1), dt.date(2026, 1, 1), ["x"]),
         (3, "c", at(1, 5), dt.date(2026, 1, 1), ["x"]), (4, "d", at(1, 5), dt.date(2026, 1, 1), ["y"])],
        "file_id bigint, file_name string, received_at timestamp, extract_date date, header array<string>")
    assert [(r.file_id, r.delay_hours) for r in deliveries.late_files(files).collect()] == [(2, 49.0)]
    text = ["t"] * (len(FIELDS) - 1)
    lines = [(f, n, *text, last) for f, last in ((1, None), (2, None), (3, ""), (4, None)) for n in (2, 3)]
    found = deliveries.redelivered_files(files, spark.createDataFrame(lines, RAW_LINE_SCHEMA))
    assert rows_of(found) == {(2, 1, 2)}  # an empty text is no null, and another header is another file


def test_segment_changes_and_history(spark):
    values = "customer_id bigint, lifetime_spend decimal(14,2), avg_rating decimal(4,2), total_items bigint, membership_type string, city string, segment string"
    row = lambda i, spend, segment, city="Miami": (i, money(spend), money("4.00"), 1, "Gold", city, segment)
    before, run = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    old = spark.createDataFrame([(*row(1, "900.00", "Mid Value"), before), (*row(2, "5.00", "Low Value", None), before),
                                 (*row(3, "7.00", "Low Value"), before)], values + ", published_at timestamp")
    new = spark.createDataFrame([row(1, "2500.00", "High Value"), row(2, "6.00", "Low Value", None), row(4, "1.00", "Low Value")], values)
    assert rows_of(snapshots.segment_changes(old, new)) == {
        (1, "moved", "Mid Value", "High Value", money("900.00"), money("2500.00")),
        (3, "gone", "Low Value", None, money("7.00"), None), (4, "new", None, "Low Value", None, money("1.00"))}
    history = snapshots.segment_history(old, new, run)
    spans = {(r.customer_id, r.lifetime_spend, r.a, r.b, r.is_current) for r in history.selectExpr(
        "*", "unix_seconds(valid_from) as a", "unix_seconds(valid_to) as b").collect()}
    a, b = int(before.timestamp()), int(run.timestamp())
    assert spans == {(1, money("900.00"), a, b, False), (1, money("2500.00"), b, None, True), (2, money("5.00"), a, None, True),
                     (3, money("7.00"), a, None, True), (4, money("1.00"), b, None, True)}


def test_rows_seen_before_are_told_by_their_key(spark):
    schema = "a string, b string, c double"
    seen = spark.createDataFrame([("x", None, 1.0), (None, None, None), ("x", "y", 0.0)], schema)
    new = spark.createDataFrame([("x", None, 1.0), (None, "x", 1.0), (None, None, None), ("xy", "", 0.0), ("x", "y", -0.0)], schema)
    key = lambda df: cleaning.with_row_key(df, df.columns)
    assert rows_of(cleaning.unseen(key(new), key(seen)).select("a", "b", "c")) == {(None, "x", 1.0), ("xy", "", 0.0)}
