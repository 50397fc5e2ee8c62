"""Column expressions that turn raw export text into typed values.

Every function takes and returns a ``Column``, so no Python runs per row. A value that is used
several times is bound to a name (``_with``). It is then computed once, and the expression stays
short: code that Spark generates from very long ones is never compiled by the JVM and runs many times slower.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.schema import NULL_TOKENS, TRUE_TOKENS

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Inclusive integral bounds, as doubles that are exact.
_INT_RANGE = (-2147483648.0, 2147483647.0)
# 2**63 as a double; a long must be strictly below it.
_LONG_LIMIT = 9223372036854775808.0


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _finite(text: Column) -> Column:
    """The finite number written as ``text``, else null."""
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return _with(number, lambda n: F.when(F.abs(n) < F.lit(float("inf")), n))


def parse_double(c: Column) -> Column:
    """A finite number written in plain or exponent notation, else null.

    Spaces around the number are ignored; currency signs, thousands separators,
    words (null tokens too) and infinities give null.
    """
    return _with(F.trim(c), _finite)


def parse_integral(c: Column, type_name: str) -> Column:
    """A whole number that fits ``type_name`` ('int' or 'bigint'), else null.

    ``14.0`` and ``1e1`` give 14 and 10; ``14.5`` gives null. Plain digit strings
    are cast directly so a long keeps all its digits.
    """
    def whole(text: Column) -> Column:
        other = _with(_finite(text), lambda n: whole_number(n, text, type_name))
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name)).otherwise(other)

    return _with(F.trim(c), whole)


def whole_number(number: Column, text: Column, type_name: str) -> Column:
    """The number written as ``text``, whose double is ``number``, as ``type_name`` when it is whole
    and fits the type, else null. All digits are kept, also those that a double can't hold."""
    if type_name == "int":
        fits = (number >= F.lit(_INT_RANGE[0])) & (number <= F.lit(_INT_RANGE[1]))
    else:
        fits = (number >= F.lit(-_LONG_LIMIT)) & (number < F.lit(_LONG_LIMIT))
    exact = text.try_cast("decimal(38,18)")
    return F.when(fits & (number == F.floor(number)) & (exact == F.floor(exact)), exact.try_cast(type_name))


def parse_flag(c: Column) -> Column:
    """True exactly when the untrimmed text, lower-cased, is a true token; else false."""
    return F.coalesce(F.lower(c).isin(*TRUE_TOKENS), F.lit(False))


def parse_label(c: Column) -> Column:
    """Label text kept exactly (spaces and case); empty text and null tokens (exact match) are null."""
    return F.when(~c.isin("", *NULL_TOKENS), c)
