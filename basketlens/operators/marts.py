"""The three result tables ("marts") built from the typed purchase table.

* revenue per day: revenue, orders and average order value per purchase date;
* top products: revenue, units and orders per product category, top-k by revenue;
* customer segmentation: per account lifetime value, mean rating, items, tier,
  city and value segment.

Each mart is one grouped aggregate. Spark plans it as a partial aggregate on
every input partition followed by a final one after the shuffle, so a hot key
(one account may hold a large share of all rows) reaches the shuffle as one row
per input partition rather than as all its rows. Money is summed as whole cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.derive import DEFAULT_AS_OF, product_category, purchase_date, value_segment
from basketlens.functions.money import exact_total, mean_half_up, money_mean, money_sum


def prepare(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchase rows with ``purchase_date`` and ``product_category`` added (one projection)."""
    return purchases.select(
        "*",
        purchase_date(F.col("days_since_last_purchase"), as_of).alias("purchase_date"),
        product_category(F.col("items_purchased")).alias("product_category"),
    )


def daily_revenue(prepared: DataFrame, keys=("purchase_date",)) -> DataFrame:
    """Revenue, order count and average order value per group of ``keys`` (no sort)."""
    return prepared.groupBy(*keys).agg(
        money_sum(F.col("total_spend"), 18).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        money_mean(F.col("total_spend"), 10).alias("avg_order_value"),
    )


def revenue_per_day(purchases: DataFrame, as_of=DEFAULT_AS_OF, prepared: bool = False) -> DataFrame:
    """Daily revenue mart, date ascending; a null date (null days) is its own row.

    ``avg_order_value`` divides by the rows with a non-null spend.
    """
    rows = purchases if prepared else prepare(purchases, as_of)
    return daily_revenue(rows).orderBy(F.col("purchase_date").asc_nulls_first())


def product_totals(prepared: DataFrame) -> DataFrame:
    """Revenue, units and orders per product category (all categories)."""
    return prepared.groupBy("product_category").agg(
        money_sum(F.col("total_spend"), 18).alias("revenue"),
        F.sum(F.col("items_purchased").cast("long")).alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def top_products(purchases: DataFrame, limit: int = 10, as_of=DEFAULT_AS_OF,
                 prepared: bool = False) -> DataFrame:
    """Product mart: the ``limit`` categories with the most revenue, ties by name.

    Planned as a top-k (``TakeOrderedAndProject``), never a full sort.
    """
    rows = purchases if prepared else prepare(purchases, as_of)
    return (product_totals(rows)
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_category").asc())
            .limit(limit))


def customer_kpis(purchases: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per-account lifetime spend, mean rating, items, greatest tier and city, and segment.

    Tier and city are the greatest non-null values in code-point order, taken
    separately: 'Silver' beats 'Gold', and the two may come from different rows.
    """
    return (purchases.groupBy(key)
            .agg(
                money_sum(F.col("total_spend"), 14).alias("lifetime_spend"),
                mean_half_up(exact_total(F.col("average_rating"), 4), F.count("average_rating"), 4, 4).alias("avg_rating"),
                F.sum(F.col("items_purchased").cast("long")).alias("total_items"),
                F.max("membership_type").alias("membership_type"),
                F.max("city").alias("city"),
            )
            .withColumn("segment", value_segment(F.col("lifetime_spend"))))


def customer_segmentation(purchases: DataFrame, sort: bool = True) -> DataFrame:
    """Customer mart, lifetime spend descending (ties by account id)."""
    kpis = customer_kpis(purchases)
    if not sort:
        return kpis
    return kpis.orderBy(F.col("lifetime_spend").desc_nulls_last(), F.col("customer_id").asc())
