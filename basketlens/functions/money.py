"""Exact money arithmetic.

Order values carry at most two decimals. Summing doubles drifts, so sums are
taken over whole cents as 64-bit integers (a fast, code-generated long add that
Spark combines map-side) and turned into decimals only at the end. An amount of
2**40 or more is split into a multiple of 2**40 and a rest, summed apart, so one
absurd amount neither fails a job nor spoils the other sums. Rounding is
half up (away from zero on a tie), done in integer arithmetic so no
intermediate rounding can create a false tie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled(c: Column, scale: int = 2) -> Column:
    """The value times 10**scale as a long (cents for scale 2); null stays null."""
    return F.round(c * F.lit(10 ** scale)).cast("long")


def cents(c: Column) -> Column:
    """Whole cents of a dollar amount."""
    return scaled(c, 2)


# Amounts are split at multiples of this power of two, which is exact for doubles.
_LARGE = 2 ** 40
_MOST_LARGE = 2 ** 31


def split_amount(c: Column, scale: int = 2) -> tuple[Column, Column]:
    """(multiples of 2**40, the rest in units of 10**-scale) of a number, as longs whose sums don't overflow.

    Numbers of 2**71 and more count as 2**71, which no stored type can hold either. Null and NaN give nulls.
    """
    times = F.floor(F.abs(c) / F.lit(float(_LARGE)))
    fits = times < F.lit(_MOST_LARGE)
    rest = F.abs(c) - F.when(fits, times).otherwise(0) * F.lit(float(_LARGE))
    large = F.signum(c) * F.when(fits, times).otherwise(F.lit(_MOST_LARGE))
    known = c.isNotNull() & ~F.isnan(c)
    return (F.when(known, large).cast("long"),
            F.when(known & fits, F.round(F.signum(c) * rest * F.lit(10 ** scale))).when(known, F.lit(0.0)).cast("long"))


def joined_amount(large: Column, rest: Column, scale: int = 2) -> Column:
    """Sums of the two parts as one exact ``decimal(38,0)`` of 10**-scale units."""
    return large.cast("decimal(19,0)") * F.lit(Decimal(_LARGE * 10 ** scale)) + rest.cast("decimal(19,0)")


def exact_total(c: Column, scale: int = 2) -> Column:
    """Exact sum of ``c`` in units of 10**-scale, of any size (aggregate)."""
    large, rest = split_amount(c, scale)
    return joined_amount(F.sum(large), F.sum(rest), scale)


def to_decimal(units: Column, precision: int, scale: int = 2) -> Column:
    """An integer count of 10**-scale units as ``decimal(precision, scale)``."""
    whole = units.cast("decimal(38,0)")
    return (whole / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero, in whole decimals of any size.

    Null when the denominator is zero or null.
    """
    n = denominator.cast("decimal(20,0)")
    x = F.abs(numerator.cast("decimal(36,0)")) * 2 + n
    m = n * 2
    # x - (x mod m) is a multiple of m, so the quotient is an exact integer.
    q = ((x - F.pmod(x, m)) / m).cast("decimal(36,0)")
    return F.when(n > 0, F.when(numerator < 0, -q).otherwise(q))


def mean_half_up(scaled_sum: Column, count: Column, scale: int, precision: int,
                 out_scale: int = 2) -> Column:
    """Mean of values summed at ``scale``, rounded half up to ``out_scale`` decimals."""
    step = 10 ** (scale - out_scale)
    units = half_up_quotient(scaled_sum, count * F.lit(step))
    return to_decimal(units, precision, out_scale)


def money_sum(c: Column, precision: int = 18) -> Column:
    """Exact sum of a dollar column as ``decimal(precision, 2)`` (aggregate)."""
    return to_decimal(exact_total(c), precision, 2)


def money_mean(c: Column, precision: int = 10) -> Column:
    """Mean of the non-null values of a dollar column, rounded half up to cents (aggregate)."""
    return mean_half_up(exact_total(c), F.count(c), 2, precision)


def exact_mean(c: Column, scale: int = 2) -> Column:
    """Mean of the non-null values of ``c`` as a double, from an exact sum at ``scale``
    decimals (aggregate). Null when there are no values."""
    n = F.count(c)
    s = F.sum(scaled(c, scale)).cast("double")
    return F.when(n > 0, s / n.cast("double") / F.lit(float(10 ** scale)))


def exact_stddev(c: Column, scale: int = 2) -> Column:
    """Sample standard deviation of the non-null values of ``c`` (aggregate).

    Sums of the scaled values and of their squares are exact integers, so the
    variance numerator ``n * S2 - S1 * S1`` has no cancellation error. Null for
    fewer than two values.
    """
    x = scaled(c, scale).cast("decimal(38,0)")
    n = F.count(c).cast("decimal(38,0)")
    s1 = F.sum(x)
    s2 = F.sum(x * x)
    num = (n * s2 - s1 * s1).cast("double")
    den = (n * (n - F.lit(1))).cast("double")
    return F.when(F.count(c) > 1, F.sqrt(num / den) / F.lit(float(10 ** scale)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is zero or null."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d)
