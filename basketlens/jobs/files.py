"""Jobs over the landed-file records: late and re-delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import deliveries
from basketlens.sources.tables import landed_files, raw_lines


def late_files(spark: SparkSession, root: str, late_after_hours: float = 48.0) -> DataFrame:
    """Files that landed long after their extract date."""
    return deliveries.late_files(landed_files(spark, root), late_after_hours)


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that exactly repeat an earlier file, with their original."""
    return deliveries.redelivered_files(landed_files(spark, root), raw_lines(spark, root))
