"""Analysis jobs over the typed purchase table (and the published segment snapshot)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.derive import DEFAULT_AS_OF
from basketlens.operators import (
    breakdowns,
    cleaning,
    conformance,
    insights,
    marts,
    profiles,
    sampling,
    scoring,
    sketches,
    snapshots,
    timeseries,
)
from basketlens.operators.snapshots import DEFAULT_RUN_TIME
from basketlens.sources.tables import in_small_tasks, purchases, segment_snapshot, shuffling_in_small_tasks


def _customers(spark, root):
    return marts.customer_segmentation(purchases(spark, root), sort=False)


def deduplicate_purchases(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct purchase row."""
    return cleaning.deduplicate(in_small_tasks(purchases(spark, root)))


def duplicate_row_groups(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows occurring more than once, with their number of copies."""
    return cleaning.duplicate_groups(in_small_tasks(purchases(spark, root)))


def membership_mix(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per mart tier and each tier's percentage."""
    return insights.membership_mix(_customers(spark, root))


def spend_by_membership(spark: SparkSession, root: str) -> DataFrame:
    """Mean lifetime spend per mart tier."""
    return insights.spend_by_membership(_customers(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bin histogram of account mean ratings per tier."""
    return insights.rating_histogram(_customers(spark, root))


def row_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows and accounts per data source."""
    return insights.row_counts_by_source(purchases(spark, root))


def rolling_revenue_7(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seven-row centred rolling mean of daily revenue."""
    return timeseries.rolling_revenue(marts.daily_revenue(marts.prepare(purchases(spark, root), as_of)))


def mart_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five accounts with the highest lifetime spend."""
    return insights.preview(_customers(spark, root))


def segment_tier_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by value segment and tier."""
    return insights.segment_tier_matrix(_customers(spark, root))


def revenue_per_day_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per row tier."""
    return breakdowns.revenue_per_day_by_tier(purchases(spark, root))


def revenue_by_city_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per city and product category."""
    return breakdowns.revenue_by_city_category(purchases(spark, root))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue cube over tier, category and city."""
    return breakdowns.revenue_cube(purchases(spark, root))


def satisfaction_share_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Satisfaction mix per tier."""
    return breakdowns.satisfaction_share_by_tier(purchases(spark, root))


def discount_effect_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Discounted versus full-price orders per tier."""
    return breakdowns.discount_effect_by_tier(purchases(spark, root))


def top_customers_per_city(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top accounts by spend in each city."""
    return breakdowns.top_customers_per_city(purchases(spark, root), k)


def spend_by_gender_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Orders and spend per gender and age band."""
    return breakdowns.spend_by_gender_age_band(purchases(spark, root))


def customer_order_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of accounts by row count."""
    return breakdowns.customer_order_frequency(purchases(spark, root))


def customer_concentration(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The accounts with the most rows and their shares."""
    return breakdowns.customer_concentration(purchases(spark, root), k)


def customer_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose rows disagree on tier or city."""
    return breakdowns.customer_attribute_conflicts(purchases(spark, root))


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running total of daily revenue."""
    return timeseries.cumulative_revenue(purchases(spark, root))


def revenue_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue change against the previous date with purchases."""
    return timeseries.revenue_day_over_day(purchases(spark, root))


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar week."""
    return timeseries.weekly_revenue(purchases(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month."""
    return timeseries.monthly_revenue(purchases(spark, root))


def recency_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per week of recency."""
    return timeseries.recency_distribution(purchases(spark, root))


def first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped by the week of their first purchase."""
    return timeseries.first_purchase_cohorts(purchases(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of each first-purchase week that buy again, week by week."""
    return timeseries.cohort_retention(purchases(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every account scored from 1 to 5 on recency, frequency and spend."""
    return scoring.rfm_scores(purchases(spark, root))


def tier_profile_from_seed(spark: SparkSession, root: str) -> DataFrame:
    """Per-tier profile of the seed-export rows."""
    return profiles.tier_profile(purchases(spark, root))


def source_profile_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Generated rows compared with seed-export rows per tier."""
    return profiles.source_profile_comparison(purchases(spark, root))


def spend_outliers_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an extreme order value for their tier."""
    return profiles.spend_outliers_by_tier(purchases(spark, root))


def _marts_one_scan(spark, root):
    """The three marts cut from one grouping-sets aggregate of the purchase table, computed
    once and checkpointed so the marts do not each scan the purchases again."""
    from basketlens.operators.joins import materialise
    from basketlens.plans.build import grouped_marts, marts_from_grouped

    rows = purchases(spark, root)
    with shuffling_in_small_tasks(rows):
        grouped = materialise(grouped_marts(rows))
    return marts_from_grouped(grouped, wide=True, ordered=False)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Revenue totals of the purchases and the three marts, and whether they agree."""
    m = _marts_one_scan(spark, root)
    return conformance.revenue_reconciliation(
        purchases(spark, root), m["revenue_per_day"], m["top_products"], m["customer_segmentation"])


def mart_conformance_violations(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows the stored database schema would reject."""
    return conformance.violations(_marts_one_scan(spark, root))


def upsert_segment_snapshot(spark: SparkSession, root: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Merge freshly computed segments into the published snapshot and replace the snapshot
    table atomically; returns the table as written."""
    from basketlens.plans.segments import publish_snapshot
    from basketlens.session import default_output, new_run_id

    return publish_snapshot(spark, segment_snapshot(spark, root), _customers(spark, root),
                            f"{default_output(spark, 'segment_snapshot', root)}/{new_run_id()}", run_time)


def segment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts new, gone or moved between segments since the snapshot."""
    return snapshots.segment_changes(segment_snapshot(spark, root), _customers(spark, root))


def segment_history_scd2(spark: SparkSession, root: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Apply freshly computed segments to the versioned segment history and replace the history
    table atomically; returns the history as written."""
    from basketlens.plans.segments import publish_history
    from basketlens.session import default_output, new_run_id

    return publish_history(spark, segment_snapshot(spark, root), _customers(spark, root),
                           f"{default_output(spark, 'segment_history', root)}/{new_run_id()}", run_time)


def customer_mart_history_as_of(spark: SparkSession, root: str, instant="2025-11-15 02:00:00") -> DataFrame:
    """The customer segments as they stood at ``instant`` (UTC), from the segment history."""
    return snapshots.valid_at(segment_history_scd2(spark, root), instant)


def approx_distinct_customers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per purchase date."""
    return sketches.approx_distinct_customers_per_day(purchases(spark, root))


def approx_spend_quantiles_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order-value quantiles per tier."""
    return sketches.approx_spend_quantiles_by_tier(purchases(spark, root))


def approx_median_order_value_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median order value per purchase date."""
    return sketches.approx_median_order_value_per_day(purchases(spark, root))


def stratified_sample_by_tier(spark: SparkSession, root: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Repeatable sample with the same rate in every tier."""
    return sampling.bernoulli_sample(in_small_tasks(purchases(spark, root)), fraction, seed)


def kmeans_customer_segments(spark: SparkSession, root: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Accounts clustered on standardised spend, rating and items."""
    from basketlens.operators import learning

    return learning.kmeans_segments(_customers(spark, root), k, seed)


def satisfaction_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Satisfaction level predicted for held-out orders."""
    from basketlens.operators import learning

    return learning.satisfaction_classifier(purchases(spark, root))


def spend_regression(spark: SparkSession, root: str) -> DataFrame:
    """Order value predicted for held-out orders."""
    from basketlens.operators import learning

    return learning.spend_regression(purchases(spark, root))


def repeat_purchase_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance of buying again within two weeks for held-out accounts."""
    from basketlens.operators import learning

    return learning.repeat_purchase_scores(purchases(spark, root))


def shareable_purchases(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Purchase rows in which no account stands out by gender, age band, city and tier."""
    return insights.shareable_purchases(purchases(spark, root), k)
