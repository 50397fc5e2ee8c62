"""CSV exports of the three marts, and reading them back with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.derive import DEFAULT_AS_OF
from basketlens.plans.build import build_marts, read_marts


def export_marts_csv(spark: SparkSession, purchases: DataFrame, dest: str, as_of=DEFAULT_AS_OF,
                     limit: int = 10) -> dict[str, DataFrame]:
    """Write the marts as sorted CSV with a header line, then read all three back.

    Nulls are written as ``\\N`` so they read back as nulls, not as text; all
    three outputs are resolved before any is read, so a missing one fails first.
    """
    paths = build_marts(spark, purchases, dest, as_of, limit, fmt="csv")
    return read_marts(spark, paths, fmt="csv")
