"""Distribution profiles per membership tier: the seed-export profile that drives the
generator, seed-versus-generated comparison, and per-tier spend outliers.

Means and standard deviations come from exact integer sums of scaled values
(cents for money, ten-thousandths for ratings), so they carry no summation
drift whatever the row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import exact_mean, exact_stddev, ratio
from basketlens.operators.joins import join_checked
from basketlens.schema import ALLOWED_VALUES, PURCHASE_COLUMNS, SOURCE_EXPORT, SOURCE_GENERATED

TIERS = ALLOWED_VALUES["membership_type"]


def tier_profile(purchases: DataFrame, source: str | None = SOURCE_EXPORT) -> DataFrame:
    """Per standard tier: rows, spend and items mean and sample sd, discount rate and
    satisfaction shares (of all the tier's rows), over rows of ``source``."""
    rows = purchases.where(F.col("membership_type").isin(*TIERS))
    if source is not None:
        rows = rows.where(F.col("data_source") == F.lit(source))
    n = F.count(F.lit(1))

    def share(cond):
        return ratio(F.count_if(cond), n)

    sat = F.col("satisfaction_level")
    return rows.groupBy("membership_type").agg(
        n.alias("rows"),
        exact_mean(F.col("total_spend"), 2).alias("spend_mean"),
        exact_stddev(F.col("total_spend"), 2).alias("spend_sd"),
        exact_mean(F.col("items_purchased"), 0).alias("items_mean"),
        exact_stddev(F.col("items_purchased"), 0).alias("items_sd"),
        share(F.col("discount_applied")).alias("discount_rate"),
        share(sat == F.lit("Satisfied")).alias("satisfied_share"),
        share(sat == F.lit("Neutral")).alias("neutral_share"),
        share(sat == F.lit("Unsatisfied")).alias("unsatisfied_share"),
    )


_METRICS = ["spend_mean", "items_mean", "rating_mean", "age_mean", "discount_rate", "satisfied_share"]


def source_profile_comparison(purchases: DataFrame) -> DataFrame:
    """Per standard tier and metric: the seed-export value, the generated value and their
    difference. One aggregate with conditional measures, then an unpivot."""
    rows = purchases.where(F.col("membership_type").isin(*TIERS))

    def side(src):
        on = F.col("data_source") == F.lit(src)

        def pick(c):
            return F.when(on, c)

        n = F.count_if(on)
        return [
            exact_mean(pick(F.col("total_spend")), 2),
            exact_mean(pick(F.col("items_purchased")), 0),
            exact_mean(pick(F.col("average_rating")), 4),
            exact_mean(pick(F.col("age")), 0),
            ratio(F.count_if(on & F.col("discount_applied")), n),
            ratio(F.count_if(on & (F.col("satisfaction_level") == F.lit("Satisfied"))), n),
        ]

    seed, gen = side(SOURCE_EXPORT), side(SOURCE_GENERATED)
    aggs = [F.struct(s.alias("seed_value"), g.alias("generated_value")).alias(m)
            for m, s, g in zip(_METRICS, seed, gen)]
    wide = rows.groupBy("membership_type").agg(*aggs)
    long = wide.unpivot(["membership_type"], _METRICS, "metric", "v")
    return long.select("membership_type", "metric",
                       F.col("v.seed_value").alias("seed_value"),
                       F.col("v.generated_value").alias("generated_value"),
                       (F.col("v.generated_value") - F.col("v.seed_value")).alias("difference"))


def spend_outliers_by_tier(purchases: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose spend lies more than ``threshold`` sample standard deviations from their
    tier's mean (a null tier is a group of its own); tiers with no spread give none.

    The per-tier statistics (one row per tier) are joined back on the tier with
    null-safe equality, broadcast after a size check so the few, very large
    tiers are never shuffled to single tasks.
    """
    stats = purchases.groupBy("membership_type").agg(
        exact_mean(F.col("total_spend"), 2).alias("tier_mean"),
        exact_stddev(F.col("total_spend"), 2).alias("tier_sd"))
    stats = stats.withColumnRenamed("membership_type", "_tier")
    j = join_checked(purchases, stats, purchases["membership_type"].eqNullSafe(stats["_tier"]))
    z = (F.col("total_spend") - F.col("tier_mean")) / F.col("tier_sd")
    out = j.where(F.col("tier_sd").isNotNull() & (F.col("tier_sd") != 0)) \
           .select(*PURCHASE_COLUMNS, "tier_mean", "tier_sd", z.alias("z"))
    return out.where(F.abs(F.col("z")) > F.lit(threshold))

