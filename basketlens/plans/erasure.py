"""Erasing customers on request from the purchases, the raw export lines and the published segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import new_run_id
from basketlens.sources.outputs import commit_run, run_path
from basketlens.sources.raw import parse_columns


def _other(customer_ids: list[int]) -> Column:
    """True for rows of other accounts and of none."""
    return ~F.coalesce(F.col("customer_id").isin(*customer_ids), F.lit(False))


def _other_lines(files: DataFrame, lines: DataFrame, customer_ids: list[int]) -> DataFrame:
    """The raw lines, unchanged, whose parsed account isn't among ``customer_ids``."""
    headers = files.groupBy("file_id").agg(F.max("header").alias("header"))
    whole = lines.select("file_id", "customer_id", F.struct(*lines.columns).alias("line"))
    fields = whole.join(headers, "file_id", "left").select("line.*", "line", "header")
    return parse_columns(fields, "header", ["line"]).where(_other(customer_ids)).select("line.*")


def erase_customers(spark: SparkSession, purchases: DataFrame, files: DataFrame, lines: DataFrame,
                    snapshot: DataFrame, customer_ids: list[int], dest: str) -> DataFrame:
    """Write all three tables under ``dest`` without the rows of ``customer_ids``.

    The new versions become current together, once all are complete; a stop before that leaves the
    earlier ones. Returns (table_name, rows_removed, rows_kept).
    """
    run_id = new_run_id()
    tables = {
        "customer_purchases": (purchases, purchases.where(_other(customer_ids))),
        "purchase_raw": (lines, _other_lines(files, lines, customer_ids)),
        "segment_snapshot": (snapshot, snapshot.where(_other(customer_ids))),
    }
    counts = []
    for name, (before, after) in tables.items():
        path = run_path(dest, run_id, name)
        after.write.parquet(path)
        kept = spark.read.parquet(path).count()
        counts.append((name, before.count() - kept, kept))
    commit_run(spark, dest, run_id)
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")
