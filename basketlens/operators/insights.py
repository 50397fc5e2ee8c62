"""Analyses of the customer mart and the purchase table: membership mix, spend per tier,
rating histogram, row accounting, segment matrix, preview.

The customer mart has one row per account. Breakdowns of it group by a few
label values; shares use a window over those few grouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import cents, half_up_quotient, ratio
from basketlens.operators.joins import materialise


def membership_mix(customers: DataFrame) -> DataFrame:
    """Accounts per mart tier (null tier left out) and each tier's percentage, one decimal."""
    g = (customers.where(F.col("membership_type").isNotNull())
         .groupBy("membership_type").agg(F.count(F.lit(1)).alias("customers")))
    total = F.sum("customers").over(Window.partitionBy())
    pct = half_up_quotient(F.col("customers") * F.lit(1000), total).cast("double") / F.lit(10.0)
    return g.select("membership_type", "customers", pct.alias("pct")) \
            .orderBy(F.col("customers").desc(), F.col("membership_type"))


def spend_by_membership(customers: DataFrame) -> DataFrame:
    """Unrounded mean lifetime spend per mart tier, a mean over accounts."""
    g = (customers.where(F.col("membership_type").isNotNull())
         .groupBy("membership_type")
         .agg(F.sum(cents(F.col("lifetime_spend"))).alias("s"), F.count("lifetime_spend").alias("n")))
    mean = F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n").cast("double") / F.lit(100.0))
    return g.select("membership_type", mean.alias("avg_lifetime_spend")) \
            .orderBy(F.col("avg_lifetime_spend").asc_nulls_last(), F.col("membership_type"))


def histogram_edges(values: DataFrame, col: str) -> tuple[float, float] | None:
    """(lo, hi) of a column, widened by 0.5 each way when constant; None when empty.

    One global aggregate; only its single row reaches the driver.
    """
    row = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi


def rating_histogram(customers: DataFrame, bins: int = 20) -> DataFrame:
    """Accounts per mart tier in ``bins`` equal-width bins of mean rating, shared edges.

    A value x is in bin b, the number of i in 1..bins-1 with x >= lo + i * w, so
    bins close on the left and the last one holds the maximum. Empty bins are
    reported with 0. The rated accounts are computed once, for the edges and the counts;
    counting is one aggregate per tier with one counter per bin.
    """
    rated = materialise(customers.where(F.col("avg_rating").isNotNull() & F.col("membership_type").isNotNull())
                        .select("membership_type", F.col("avg_rating").cast("double").alias("x")))
    edges = histogram_edges(rated, "x")
    schema = "membership_type string, bin int, bin_low double, bin_high double, customers bigint"
    if edges is None:
        return rated.sparkSession.createDataFrame([], schema)
    lo, hi = edges
    w = (hi - lo) / bins
    b = sum(((F.col("x") >= F.lit(lo + i * w)).cast("int") for i in range(1, bins)), F.lit(0))
    counts = (rated.select("membership_type", b.alias("bin"))
              .groupBy("membership_type")
              .agg(*[F.count_if(F.col("bin") == i).alias(f"b{i}") for i in range(bins)]))
    long = counts.unpivot(["membership_type"], [f"b{i}" for i in range(bins)], "bin_name", "customers")
    bin_no = F.substring(F.col("bin_name"), 2, 3).cast("int")
    return long.select(
        "membership_type", bin_no.alias("bin"),
        (F.lit(lo) + bin_no.cast("double") * F.lit(w)).alias("bin_low"),
        (F.lit(lo) + (bin_no + 1).cast("double") * F.lit(w)).alias("bin_high"),
        F.col("customers").cast("long").alias("customers"))


def row_counts_by_source(purchases: DataFrame) -> DataFrame:
    """Rows and distinct accounts per data source."""
    return purchases.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"))


def segment_tier_matrix(customers: DataFrame) -> DataFrame:
    """Accounts, mean lifetime spend and share of the segment per value segment and tier."""
    g = (customers.groupBy("segment", "membership_type")
         .agg(F.count(F.lit(1)).alias("customers"),
              F.sum(cents(F.col("lifetime_spend"))).alias("s"),
              F.count("lifetime_spend").alias("n")))
    seg_total = F.sum("customers").over(Window.partitionBy("segment"))
    mean = F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n").cast("double") / F.lit(100.0))
    return g.select("segment", "membership_type", "customers", mean.alias("avg_lifetime_spend"),
                    ratio(F.col("customers"), seg_total).alias("share_of_segment"))


def preview(customers: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` accounts by lifetime spend (descending, nulls last, ties by id)."""
    return customers.orderBy(F.col("lifetime_spend").desc_nulls_last(), F.col("customer_id").asc()).limit(n)


def shareable_purchases(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Purchase rows without ids, of groups in which at least ``k`` accounts can't be told apart.

    A group has the same gender, ten-year age band, city and tier; nulls equal each other. Rows of
    smaller groups are left out whole. An account counts once per group.
    """
    group = ["gender", "age_band", "city", "membership_type"]
    banded = purchases.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    accounts = banded.select(*group, "customer_id").distinct().groupBy(*group).count().where(F.col("count") >= k)
    large = accounts.select(*[F.col(c).alias(f"_{c}") for c in group])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return banded.join(large, same, "left_semi").select(
        *group, "total_spend", "items_purchased", "average_rating", "discount_applied", "days_since_last_purchase", "satisfaction_level")
