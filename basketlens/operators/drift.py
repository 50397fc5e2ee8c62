"""How far the numbers of one export file depart from those of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.joins import materialise
from basketlens.schema import VALUE_RANGES

# Distinct values that are summed up in one window; longer runs of values are cut into such blocks.
_BLOCK = 1_000


def _running(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` with ``upto``, the sum of ``count`` over all values of the same ``keys`` up to the row's own.

    Blocks of neighbouring values are summed first, so no window holds all values of a column.
    """
    block = F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), F.col("value"))) / _BLOCK)
    rows = rows.withColumn("block", block)
    blocks = rows.groupBy(*keys, "block").agg(F.sum(count).alias("in_block"))
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "block", F.coalesce(F.sum("in_block").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*keys, "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(blocks, [*keys, "block"]).withColumn("upto", F.col("before") + F.sum(count).over(within)).drop("block", "before")


def file_drift(typed: DataFrame) -> DataFrame:
    """(file_id, column_name, file_values, other_values, distance) for each file and ranged column.

    ``distance`` is the greatest difference between the share of the file's values up to a number and that
    share among all other files (the Kolmogorov-Smirnov distance): 0 for equal distributions, 1 for
    separate ones. Nulls don't count. A file or column without values on either side has no row. Between two
    values of a file its own share stands still, so the difference is greatest right at or right before
    one of them; only those places are compared.
    """
    columns = list(VALUE_RANGES)
    cells = typed.select("file_id", *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(["file_id"], columns, "column_name", "value")
    per_file = cells.where("value is not null").groupBy("file_id", "column_name", "value").agg(F.count("*").alias("n"))
    per_file = materialise(per_file)
    everywhere = _running(per_file.groupBy("column_name", "value").agg(F.sum("n").alias("all_n")), ["column_name"], "all_n")
    own = _running(per_file, ["file_id", "column_name"], "n").join(
        everywhere.withColumnRenamed("upto", "all_upto"), ["column_name", "value"])
    sizes = per_file.groupBy("file_id", "column_name").agg(F.sum("n").alias("file_values"))
    totals = sizes.groupBy("column_name").agg(F.sum("file_values").alias("total"))
    sizes = sizes.join(totals, "column_name").withColumn("other_values", F.col("total") - F.col("file_values")).where("other_values > 0")

    def gap(own_upto, all_upto):
        return F.abs(own_upto / F.col("file_values") - (all_upto - own_upto) / F.col("other_values"))

    at, before = gap(F.col("upto"), F.col("all_upto")), gap(F.col("upto") - F.col("n"), F.col("all_upto") - F.col("all_n"))
    return (own.join(sizes, ["file_id", "column_name"]).groupBy("file_id", "column_name", "file_values", "other_values")
            .agg(F.max(F.greatest(at, before)).alias("distance")))
