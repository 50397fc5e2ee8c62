import pytest

from basketlens.jobs import analytics as jobs
from basketlens.jobs import analytics_sql as sql
from basketlens.jobs import files as file_jobs
from oracle import assert_same_rows

NAMES = [
    "deduplicate_purchases", "duplicate_row_groups", "membership_mix", "spend_by_membership",
    "rating_histogram", "row_counts_by_source", "rolling_revenue_7", "mart_preview",
    "segment_tier_matrix", "revenue_per_day_by_tier", "revenue_by_city_category", "revenue_cube",
    "satisfaction_share_by_tier", "discount_effect_by_tier", "spend_by_gender_age_band",
    "top_customers_per_city", "customer_order_frequency", "customer_concentration",
    "customer_attribute_conflicts", "cumulative_revenue", "revenue_day_over_day", "weekly_revenue",
    "monthly_revenue", "recency_distribution", "first_purchase_cohorts", "tier_profile_from_seed",
    "source_profile_comparison", "spend_outliers_by_tier", "revenue_reconciliation",
    "mart_conformance_violations", "upsert_segment_snapshot", "segment_changes", "segment_history_scd2",
    "cohort_retention", "rfm_scores", "customer_mart_history_as_of", "shareable_purchases",
]
FILE_NAMES = ["late_files", "redelivered_files"]


@pytest.mark.parametrize("name", NAMES + FILE_NAMES)
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_analysis_matches_reference_sql(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    module = file_jobs if name in FILE_NAMES else jobs
    assert_same_rows(getattr(module, name)(spark, root), root, getattr(sql, name.upper() + "_SQL"))
