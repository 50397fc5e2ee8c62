"""Approximate aggregates for dashboards over very large tables, with stated error bounds.

* distinct customers per date: HyperLogLog++ (``approx_count_distinct``) with
  a 1% relative standard deviation, so estimates stay within 5% (five standard
  errors); dates whose estimate is small are recounted exactly, restricted to
  those dates, so small counts are exact.
* quantiles: Greenwald-Khanna sketches (``percentile_approx``) that return
  observed values whose rank error is at most n / accuracy.

Every sketch merges map-side, so a hot date or tier never sends its rows to
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.derive import DEFAULT_AS_OF, purchase_date
from basketlens.operators.joins import join_checked, materialise

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Estimates below this are replaced by an exact count. A true count under 100 gives an estimate
# far below 200 (the sketch's error is 1% per standard deviation), so every such count is exact.
EXACT_BELOW = 200
# Rank accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _dated(purchases: DataFrame, as_of) -> DataFrame:
    return (purchases.where(F.col("days_since_last_purchase").isNotNull())
            .select(purchase_date(F.col("days_since_last_purchase"), as_of).alias("purchase_date"),
                    "customer_id", "total_spend"))


def approx_distinct_customers_per_day(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact orders and estimated distinct customers per purchase date."""
    rows = _dated(purchases, as_of)
    est = materialise(rows.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("estimate")))
    small = est.where(F.col("estimate") < F.lit(EXACT_BELOW)).select("purchase_date")
    exact = (join_checked(rows, small, "purchase_date", "left_semi")
             .groupBy("purchase_date").agg(F.count_distinct("customer_id").alias("exact")))
    out = est.join(exact, "purchase_date", "left")
    return out.select("purchase_date", "orders",
                      F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("customers_estimate"))


def approx_spend_quantiles_by_tier(purchases: DataFrame, qs=(0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of order value per row tier: observed values, never interpolated."""
    g = purchases.groupBy("membership_type").agg(
        F.percentile_approx("total_spend", list(qs), QUANTILE_ACCURACY).alias("values"),
        F.count(F.lit(1)).alias("rows"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return g.select("membership_type",
                    F.explode(F.arrays_zip(qarr.alias("q"), F.col("values").alias("value"))).alias("p"),
                    "rows").select("membership_type", F.col("p.q").alias("q"),
                                   F.col("p.value").alias("value"), "rows")


def approx_median_order_value_per_day(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact orders and an approximate median order value per purchase date."""
    return _dated(purchases, as_of).groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_spend", 0.5, QUANTILE_ACCURACY).alias("median_spend"))
