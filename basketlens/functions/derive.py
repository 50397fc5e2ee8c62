"""Derived purchase columns: purchase date, product category, value segment, calendar buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.schema import (
    DEFAULT_CATEGORY,
    DEFAULT_SEGMENT,
    PRODUCT_CATEGORIES,
    VALUE_SEGMENTS,
)

# Reference date of the purchase table: purchase dates count back from it.
DEFAULT_AS_OF = dt.date(2026, 7, 1)


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text, or a date Column as is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def purchase_date(days: Column, as_of=DEFAULT_AS_OF) -> Column:
    """The reference date minus the days since the purchase; null days give null."""
    return F.date_sub(as_date(as_of), days)


def threshold_label(value: Column, thresholds, default: str) -> Column:
    """First label whose lower bound ``value`` reaches, checked from the highest; else default.

    A null value falls through to the default.
    """
    expr = None
    for bound, label in thresholds:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def product_category(items: Column) -> Column:
    """Bundle name from the item count: 18+ Premium, 12+ Smart, 8+ Essentials, else Basics."""
    return threshold_label(items, PRODUCT_CATEGORIES, DEFAULT_CATEGORY)


def value_segment(lifetime_spend: Column) -> Column:
    """Value segment from lifetime spend: 2000+ High, 900+ Mid, else (null too) Low."""
    return threshold_label(lifetime_spend, VALUE_SEGMENTS, DEFAULT_SEGMENT)


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(d, "month")
