"""Mart jobs over a data set folder: each reads the purchase table and returns one mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.derive import DEFAULT_AS_OF
from basketlens.operators import marts
from basketlens.sources.tables import purchases


def prepared_purchases(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every purchase row with its derived purchase date and product category."""
    return marts.prepare(purchases(spark, root), as_of)


def revenue_per_day(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue mart of the purchase table."""
    return marts.revenue_per_day(purchases(spark, root), as_of)


def top_products(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Product mart: the categories with the most revenue (ten by default)."""
    return marts.top_products(purchases(spark, root), limit)


def top_products_limit_2(spark: SparkSession, root: str) -> DataFrame:
    """Product mart cut to its two best-selling categories."""
    return marts.top_products(purchases(spark, root), 2)


def customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Customer mart of the purchase table."""
    return marts.customer_segmentation(purchases(spark, root))
