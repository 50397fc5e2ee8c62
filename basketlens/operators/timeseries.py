"""Revenue over time: running totals, day-over-day change, calendar weeks and months,
recency and first-purchase cohorts.

Windows ordered by date run over the daily aggregate, which has one row per
date, so a single ordered task is bounded by the number of distinct dates,
never by the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.derive import DEFAULT_AS_OF, purchase_date, week_start, month_start
from basketlens.functions.money import cents, exact_total, mean_half_up, ratio, to_decimal


def dated(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows with a known purchase date: customer, date and spend in cents."""
    return (purchases.where(F.col("days_since_last_purchase").isNotNull())
            .select("customer_id",
                    purchase_date(F.col("days_since_last_purchase"), as_of).alias("purchase_date"),
                    cents(F.col("total_spend")).alias("c")))


def daily_cents(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue in cents per known purchase date."""
    return dated(purchases, as_of).groupBy("purchase_date").agg(F.sum("c").alias("_cents"))


def cumulative_revenue(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each date's revenue and the running total up to and including it."""
    w = Window.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = daily_cents(purchases, as_of)
    return d.select("purchase_date", to_decimal(F.col("_cents"), 18).alias("revenue"),
                    to_decimal(F.sum("_cents").over(w), 20).alias("cumulative_revenue"))


def revenue_day_over_day(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue against the previous date that has purchases: change and percent change."""
    w = Window.orderBy("purchase_date")
    d = daily_cents(purchases, as_of).select(
        "purchase_date", "_cents",
        F.lag("purchase_date").over(w).alias("prev_date"),
        F.lag("_cents").over(w).alias("_prev"))
    change = F.col("_cents") - F.col("_prev")
    return d.select(
        "purchase_date", to_decimal(F.col("_cents"), 18).alias("revenue"), "prev_date",
        to_decimal(F.col("_prev"), 18).alias("prev_revenue"),
        to_decimal(change, 18).alias("change"),
        ratio(change * F.lit(100), F.col("_prev")).alias("pct_change"))


def rolling_revenue(daily: DataFrame, size: int = 7) -> DataFrame:
    """Centred rolling mean of daily revenue over ``size`` rows, null unless all exist.

    Takes the daily mart (one row per date); null dates are left out. The mean
    is over rows, whatever the gaps between dates.
    """
    half = size // 2
    w = Window.orderBy("purchase_date").rowsBetween(-half, half)
    d = daily.where(F.col("purchase_date").isNotNull()).select("purchase_date", "revenue")
    total = F.sum(F.col("revenue")).over(w)
    n = F.count(F.col("revenue")).over(w)
    return d.select("purchase_date", "revenue",
                    F.when(n == size, total.cast("double") / F.lit(float(size))).alias("rolling_avg"))


def weekly_revenue(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue, orders and distinct customers per calendar week (weeks start on Monday)."""
    g = (dated(purchases, as_of).withColumn("week_start", week_start(F.col("purchase_date")))
         .groupBy("week_start")
         .agg(F.sum("c").alias("_cents"), F.count(F.lit(1)).alias("orders"),
              F.count_distinct("customer_id").alias("customers")))
    return g.select("week_start", to_decimal(F.col("_cents"), 18).alias("revenue"), "orders", "customers")


def monthly_revenue(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue, orders, distinct customers and mean order value per calendar month."""
    g = (dated(purchases, as_of).withColumn("month_start", month_start(F.col("purchase_date")))
         .groupBy("month_start")
         .agg(F.sum("c").alias("_cents"), F.count(F.lit(1)).alias("orders"),
              F.count_distinct("customer_id").alias("customers")))
    return g.select("month_start", to_decimal(F.col("_cents"), 18).alias("revenue"), "orders",
                    "customers", mean_half_up(F.col("_cents"), F.col("orders"), 2, 10).alias("avg_order_value"))


def recency_distribution(purchases: DataFrame) -> DataFrame:
    """Orders, customers and revenue per whole week of days since the last purchase."""
    days = F.col("days_since_last_purchase")
    weeks = ((days - F.pmod(days, F.lit(7))) / F.lit(7)).cast("int")
    g = (purchases.select(weeks.alias("weeks_ago"), "customer_id", cents(F.col("total_spend")).alias("c"))
         .groupBy("weeks_ago")
         .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
              F.sum("c").alias("_cents")))
    return g.select("weeks_ago", "orders", "customers", to_decimal(F.col("_cents"), 18).alias("revenue"))


def first_purchase_cohorts(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts grouped by the week of their earliest dated purchase: size, orders, revenue."""
    per_customer = dated(purchases, as_of).groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_date"), F.count(F.lit(1)).alias("orders"),
        F.sum("c").alias("c"))
    g = (per_customer.withColumn("cohort_week", week_start(F.col("first_date")))
         .groupBy("cohort_week")
         .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
              F.sum("c").alias("_cents")))
    return g.select("cohort_week", "customers", "orders", to_decimal(F.col("_cents"), 20).alias("revenue"))


def cohort_retention(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many accounts of each first-purchase week buy again in each later week.

    An account has at most one row per week after the first step, so the window over an account
    stays small however many purchases it has.
    """
    weeks = dated(purchases, as_of).select("customer_id", week_start(F.col("purchase_date")).alias("week")).distinct()
    seen = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    counts = (seen.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", ratio(F.col("customers"), F.col("cohort_size"))))


def revenue_as_known(arrivals: DataFrame) -> DataFrame:
    """How the revenue of each purchase date grew with every day on which rows of it arrived.

    ``arrivals`` has ``purchase_date``, ``known_on`` and ``total_spend``. The running totals stand over
    daily sums, at most one row per purchase date and day of arrival.
    """
    daily = arrivals.groupBy("purchase_date", "known_on").agg(exact_total(F.col("total_spend")).alias("s"), F.count(F.lit(1)).alias("added_orders"))
    so_far = Window.partitionBy("purchase_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("purchase_date", "known_on", to_decimal(F.col("s"), 18).alias("added_revenue"), "added_orders",
                        to_decimal(F.sum("s").over(so_far), 18).alias("revenue"), F.sum("added_orders").over(so_far).alias("orders"))
