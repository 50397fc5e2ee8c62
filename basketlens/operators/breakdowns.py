"""Grouped breakdowns of the purchase table: by tier, city, category, gender and age.

All are grouped aggregates combined map-side before their shuffle. Shares
within a group (share of a city, of a tier) are taken with a window over the
already aggregated rows, whose count is bounded by the number of groups, never
by the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.derive import DEFAULT_AS_OF, product_category, purchase_date
from basketlens.functions.money import cents, exact_mean, mean_half_up, ratio, to_decimal


def _money(s: str = "_cents", precision: int = 18):
    return to_decimal(F.col(s), precision, 2)


def revenue_per_day_by_tier(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue, orders and average order value per purchase date and row tier (dated rows only)."""
    g = (purchases.where(F.col("days_since_last_purchase").isNotNull())
         .select(purchase_date(F.col("days_since_last_purchase"), as_of).alias("purchase_date"),
                 "membership_type", cents(F.col("total_spend")).alias("c"))
         .groupBy("purchase_date", "membership_type")
         .agg(F.sum("c").alias("_cents"), F.count(F.lit(1)).alias("orders")))
    return g.select("purchase_date", "membership_type", _money().alias("revenue"), "orders",
                    mean_half_up(F.col("_cents"), F.col("orders"), 2, 10).alias("avg_order_value"))


def revenue_by_city_category(purchases: DataFrame) -> DataFrame:
    """Revenue, units, orders and share of the city's revenue per city and product category."""
    g = (purchases.select("city", product_category(F.col("items_purchased")).alias("product_category"),
                          cents(F.col("total_spend")).alias("c"), "items_purchased")
         .groupBy("city", "product_category")
         .agg(F.sum("c").alias("_cents"),
              F.sum(F.col("items_purchased").cast("long")).alias("units"),
              F.count(F.lit(1)).alias("orders")))
    city_total = F.sum("_cents").over(Window.partitionBy("city"))
    return g.select("city", "product_category", _money().alias("revenue"), "units", "orders",
                    ratio(F.col("_cents"), city_total).alias("share_of_city"))


def revenue_cube(purchases: DataFrame) -> DataFrame:
    """Revenue and orders over all eight groupings of tier, category and city.

    ``grouping_id`` has bit 4 for tier, 2 for category and 1 for city when that
    dimension is rolled up; 7 is the grand total.
    """
    g = (purchases.select("membership_type",
                          product_category(F.col("items_purchased")).alias("product_category"),
                          "city", cents(F.col("total_spend")).alias("c"))
         .cube("membership_type", "product_category", "city")
         .agg(F.grouping_id().cast("int").alias("grouping_id"),
              F.sum("c").alias("_cents"), F.count(F.lit(1)).alias("orders")))
    return g.select("membership_type", "product_category", "city", "grouping_id",
                    _money().alias("revenue"), "orders")


def satisfaction_share_by_tier(purchases: DataFrame) -> DataFrame:
    """Orders per tier and satisfaction level, and their share of the tier's orders."""
    g = purchases.groupBy("membership_type", "satisfaction_level").agg(F.count(F.lit(1)).alias("orders"))
    tier_orders = F.sum("orders").over(Window.partitionBy("membership_type"))
    return g.select("membership_type", "satisfaction_level", "orders",
                    ratio(F.col("orders"), tier_orders).alias("share"))


def discount_effect_by_tier(purchases: DataFrame) -> DataFrame:
    """Orders, mean order value (cents, half up), mean items and mean rating per tier and
    discount flag."""
    return purchases.groupBy("membership_type", "discount_applied").agg(
        F.count(F.lit(1)).alias("orders"),
        mean_half_up(F.sum(cents(F.col("total_spend"))), F.count("total_spend"), 2, 10)
        .alias("avg_order_value"),
        exact_mean(F.col("items_purchased"), 0).alias("avg_items"),
        exact_mean(F.col("average_rating"), 4).alias("avg_rating"),
    )


def spend_by_gender_age_band(purchases: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per gender and ten-year age band."""
    band = (F.col("age") - F.pmod(F.col("age"), F.lit(10))).cast("int")
    g = (purchases.select("gender", band.alias("age_band"), cents(F.col("total_spend")).alias("c"))
         .groupBy("gender", "age_band")
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("c").alias("_cents")))
    return g.select("gender", "age_band", "orders", _money().alias("revenue"),
                    mean_half_up(F.col("_cents"), F.col("orders"), 2, 10).alias("avg_order_value"))


def top_customers_per_city(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest spend in each city, ranked (ties by account id).

    ``row_number() <= k`` lets Spark keep only each partition's top k per city
    before the shuffle (a partial window group limit), so a city holding most
    accounts never sends them all to one task.
    """
    g = (purchases.where(F.col("city").isNotNull())
         .select("city", "customer_id", cents(F.col("total_spend")).alias("c"))
         .groupBy("city", "customer_id")
         .agg(F.sum("c").alias("_cents"), F.count(F.lit(1)).alias("orders")))
    w = Window.partitionBy("city").orderBy(F.col("_cents").desc_nulls_last(), F.col("customer_id").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "customer_id",
                         _money().alias("spend"), "orders")


def customer_attribute_conflicts(purchases: DataFrame) -> DataFrame:
    """Accounts whose rows disagree on tier or city, with their distinct values sorted."""
    g = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("membership_type")).alias("tiers"),
        F.array_sort(F.collect_set("city")).alias("cities"),
    )
    return g.where((F.size("tiers") >= 2) | (F.size("cities") >= 2))


def customer_order_frequency(purchases: DataFrame) -> DataFrame:
    """How many accounts have each number of purchase rows, and their revenue."""
    per_customer = (purchases.select("customer_id", cents(F.col("total_spend")).alias("c"))
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders_per_customer"), F.sum("c").alias("c")))
    g = per_customer.groupBy("orders_per_customer").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("c").alias("_cents"))
    return g.select("orders_per_customer", "customers", _money(precision=20).alias("revenue"))


def customer_concentration(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most rows, with their shares of all orders and revenue.

    The ranking is a top-k (no full sort); the two table totals are one global
    aggregate whose single row is read back as scalars.
    """
    rows = purchases.select("customer_id", cents(F.col("total_spend")).alias("c"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("c").alias("s")).first()
    per_customer = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                                  F.sum("c").alias("_cents"))
    top = per_customer.orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("orders").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "orders",
        _money(precision=20).alias("spend"),
        ratio(F.col("orders"), F.lit(totals["n"])).alias("share_of_orders"),
        ratio(F.col("_cents"), F.lit(totals["s"])).alias("share_of_revenue"),
    )
