"""Jobs over the landed raw exports: parsing, validation findings and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning, drift, ingest, labels, quality, timeseries, tracing
from basketlens.session import default_output, new_run_id
from basketlens.sources.raw import typed_lines
from basketlens.sources.tables import landed_files, raw_lines


def typed_purchase_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line parsed into typed purchase columns, with file_id and line_no."""
    return typed_lines(raw_lines(spark, root), landed_files(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count per parsed column, columns with nulls only."""
    return quality.null_profile(typed_purchase_scan(spark, root))


def duplicate_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct parsed rows and duplicate copies over all raw lines."""
    return quality.duplicate_row_count(typed_purchase_scan(spark, root))


def out_of_range_counts(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range values per ranged column over all raw lines."""
    return quality.out_of_range_counts(typed_purchase_scan(spark, root))


def unexpected_values(spark: SparkSession, root: str) -> DataFrame:
    """Labels outside the allowed sets, with their line counts."""
    return quality.unexpected_values(typed_purchase_scan(spark, root))


def file_gate_results(spark: SparkSession, root: str) -> DataFrame:
    """Gate verdict of every landed file."""
    files = landed_files(spark, root)
    return quality.file_gate_results(files, typed_lines(raw_lines(spark, root), files))


def file_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quality scorecard of every landed file."""
    files = landed_files(spark, root)
    return quality.file_quality_summary(files, typed_lines(raw_lines(spark, root), files))


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Landed files grouped by header layout."""
    return quality.header_layouts(landed_files(spark, root))


def strict_validation_gate(spark: SparkSession, root: str) -> DataFrame:
    """Strict validation verdict of all landed input taken as one data set."""
    files = landed_files(spark, root)
    return quality.strict_validation_gate(files, typed_lines(raw_lines(spark, root), files))


def drop_incomplete_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines that carry a customer, a spend and a tier."""
    return cleaning.drop_incomplete(typed_purchase_scan(spark, root))


def clean_purchases_lenient(spark: SparkSession, root: str) -> DataFrame:
    """All lines cleaned without per-file rejection."""
    return cleaning.clean_lenient(typed_purchase_scan(spark, root))


def cleaning_stats(spark: SparkSession, root: str) -> DataFrame:
    """What lenient cleaning removes, as counts."""
    return cleaning.cleaning_stats(typed_purchase_scan(spark, root))


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows strict ingestion keeps: passing files only, deduplicated across files."""
    files = landed_files(spark, root)
    return ingest.ingest_rows(files, typed_lines(raw_lines(spark, root), files))


def purchase_row_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every ingested purchase row with the line that first delivered it and its deliveries."""
    return tracing.purchase_row_lineage(landed_files(spark, root), raw_lines(spark, root))


def rejected_line_details(spark: SparkSession, root: str) -> DataFrame:
    """Every critical field that could not be used, with its text as it landed."""
    return tracing.rejected_line_details(landed_files(spark, root), raw_lines(spark, root))


def export_file_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each file's numbers from those of all other files, per column."""
    return drift.file_drift(typed_purchase_scan(spark, root))


def revenue_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each purchase date as it was known after every day of arrivals (UTC)."""
    files = landed_files(spark, root)
    rows = tracing.purchase_row_lineage(files, raw_lines(spark, root)).join(files.select("file_id", "extract_date", "received_at"), "file_id")
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    return timeseries.revenue_as_known(rows.select(F.date_sub("extract_date", F.col("days_since_last_purchase")).alias("purchase_date"),
                                                   day.alias("known_on"), "total_spend"))


def standardise_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with its labels in their allowed spelling; labels that match nothing are written as a list."""
    lines = labels.standardise_labels(typed_purchase_scan(spark, root))
    quality.unexpected_values(lines).write.mode("overwrite").parquet(f"{default_output(spark, 'unmatched_labels', root)}/{new_run_id()}")
    return lines
