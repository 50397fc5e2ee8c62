"""Raw purchase exports: parse landed CSV lines into typed purchase columns.

Landed exports are described by a file table (one row per file, with its CSV
header as an array) and a line table (one all-text row per CSV line, fields
under their snake_case names). Parsing is one projection of built-in
expressions over the lines joined to their file's header; the join is on
``file_id`` and Spark broadcasts the file table only while its measured size is
under the broadcast threshold, otherwise it shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.parse import parse_double, parse_flag, parse_integral, parse_label
from basketlens.schema import (
    EXPECTED_HEADERS,
    FIELD_TO_HEADER,
    FIELDS,
    HEADER_TO_FIELD,
    NUMERIC_FIELDS,
)


def header_has(header: Column, name: str) -> Column:
    """True when the file header lists ``name`` (exact spelling); true when the header is unknown."""
    return F.coalesce(F.array_contains(header, F.lit(name)), F.lit(True))


def _typed(name: str) -> Column:
    """The value of field ``name``, from its text."""
    text = F.col(name)
    if name == "discount_applied":
        return parse_flag(text)
    if name in ("total_spend", "average_rating"):
        return parse_double(text)
    if name in NUMERIC_FIELDS:
        return parse_integral(text, "bigint" if name == "customer_id" else "int")
    return parse_label(text)


def parse_columns(df: DataFrame, header: str | None = "header", carry: list[str] | None = None,
                  missing: str | None = None) -> DataFrame:
    """Parse the eleven raw text fields of ``df`` into typed columns.

    One projection, no shuffle and no Python. Fields absent from the ``header`` array column are
    null (the discount flag is false). ``carry`` names columns kept in front. Where the headers that
    a file lacks are known, column ``missing`` holds them instead of ``header``.
    """
    def value(name: str) -> Column:
        if missing:
            present = ~F.coalesce(F.array_contains(missing, F.lit(FIELD_TO_HEADER[name])), F.lit(False))
        elif header:
            present = header_has(F.col(header), FIELD_TO_HEADER[name])
        else:
            return _typed(name)
        return F.when(present, _typed(name)).otherwise(F.lit(False if name == "discount_applied" else None))

    return df.select(*(carry or []), *[value(name).alias(name) for name in FIELDS])


def typed_lines(lines: DataFrame, files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per raw line: ``file_id``, ``line_no``, the eleven parsed fields.

    ``keep`` names further columns of the joined input to carry along (for
    example ``extract_date``).
    """
    # Headers are compared once for each file, not for each line.
    known = files.select("file_id", missing_headers(F.col("header")).alias("_missing"), *(keep or []))
    typed = parse_columns(lines.join(known, "file_id", "left"), None, ["file_id", "line_no", *(keep or [])], "_missing")
    return typed.select("file_id", "line_no", *FIELDS, *(keep or []))


def missing_headers(header: Column, names=EXPECTED_HEADERS) -> Column:
    """The names of ``names`` absent from a header array, in the order of ``names``."""
    return F.filter(F.array(*[F.lit(n) for n in names]), lambda n: ~F.array_contains(header, n))


__all__ = [
    "HEADER_TO_FIELD",
    "header_has",
    "missing_headers",
    "parse_columns",
    "typed_lines",
]
