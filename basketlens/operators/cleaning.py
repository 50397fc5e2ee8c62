"""Cleaning of parsed purchase rows: deduplicate, drop incomplete rows, fill, tag, combine.

Deduplication compares whole parsed rows with nulls equal, which is what a
grouping does; it costs one shuffle of the rows, keyed by the whole row, so
even an account holding a large share of rows spreads over many tasks (its
rows differ in their other fields).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.schema import (
    CRITICAL_FIELDS,
    FIELDS,
    PURCHASE_COLUMNS,
    SOURCE_EXPORT,
    UNKNOWN_SATISFACTION,
)


def deduplicate(rows: DataFrame, columns=None) -> DataFrame:
    """One copy of each distinct row over ``columns`` (all columns by default), nulls equal."""
    return rows.dropDuplicates(list(columns) if columns else None)


def with_row_key(rows: DataFrame, columns=FIELDS) -> DataFrame:
    """``rows`` with ``row_key``: 128 bits that equal rows over ``columns`` share, nulls equal.

    Different rows share a key with a chance of about 1e-15 among a million million rows.
    """
    # hashing passes over nulls, so their places are hashed too
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    half = [F.xxhash64(F.lit(seed), nulls, *columns) for seed in ("first half", "second half")]
    return rows.withColumn("row_key", F.struct(half[0].alias("a"), half[1].alias("b")))


def unseen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """``rows`` whose ``row_key`` is not in ``seen``, of which no other column is read."""
    return rows.join(seen.select("row_key"), "row_key", "left_anti")


def drop_incomplete(rows: DataFrame, columns=CRITICAL_FIELDS) -> DataFrame:
    """Rows with a value in every critical column; all other rows untouched."""
    return rows.dropna(how="any", subset=list(columns))


def fill_defaults(rows: DataFrame) -> DataFrame:
    """A missing satisfaction level becomes 'Unknown'; other nulls stay."""
    return rows.fillna({"satisfaction_level": UNKNOWN_SATISFACTION})


def tag_source(rows: DataFrame, source: str = SOURCE_EXPORT) -> DataFrame:
    """Set the ``data_source`` lineage tag."""
    return rows.withColumn("data_source", F.lit(source))


def to_purchase_rows(rows: DataFrame, source: str = SOURCE_EXPORT) -> DataFrame:
    """Fill and tag parsed rows and return them in purchase-table column order."""
    return tag_source(fill_defaults(rows.select(*FIELDS)), source).select(*PURCHASE_COLUMNS)


def clean_lenient(typed: DataFrame, source: str = SOURCE_EXPORT) -> DataFrame:
    """Non-strict cleaning of all lines: deduplicate on the eleven parsed fields, then drop
    rows missing a critical field, fill satisfaction and tag the source."""
    return to_purchase_rows(drop_incomplete(deduplicate(typed.select(*FIELDS))), source)


def cleaning_stats(typed: DataFrame) -> DataFrame:
    """One row: rows before, rows after, duplicates removed and incomplete rows removed.

    One grouping of whole rows gives all four counts.
    """
    groups = typed.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    incomplete = F.greatest(*[F.col(c).isNull() for c in CRITICAL_FIELDS])
    return (groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(incomplete).alias("rows_removed_missing_critical"))
        .select(
            "rows_before",
            (F.col("distinct_rows") - F.col("rows_removed_missing_critical")).alias("rows_after"),
            (F.col("rows_before") - F.col("distinct_rows")).alias("duplicates_removed"),
            "rows_removed_missing_critical"))


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """Each distinct row occurring two or more times, with its number of copies."""
    return (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def combine(*frames: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
