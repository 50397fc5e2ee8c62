"""The purchase table as CSV files: written with a header line, read back typed by name.

The header names are those of the raw exports, and ``data_source``. Written text
keeps every value exactly (no trimming; nulls as ``\\N`` so an empty text and a
null stay apart). Reading binds columns by the header names, never by position,
and casts the numbers as they were written, NaN and infinities included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.schema import FIELD_TO_HEADER, PURCHASE_COLUMNS, PURCHASE_SCHEMA
from basketlens.session import new_run_id
from basketlens.sources.outputs import commit_run, current_run, run_path
from basketlens.sources.csv_text import read_csv, write_csv


def write_purchase_csv(purchases: DataFrame, path: str) -> None:
    """Replace the CSV purchase table at ``path``."""
    write_csv(purchases.select(*[F.col(c).alias(FIELD_TO_HEADER.get(c, c)) for c in PURCHASE_COLUMNS]), path)


def read_purchase_csv(spark: SparkSession, path: str) -> DataFrame:
    """The purchase table from CSV files at ``path``: all text on read, then typed by name.

    A column missing from the files is null.
    """
    text = read_csv(spark, path)
    present = set(text.columns)
    cols = []
    for name in PURCHASE_COLUMNS:
        header = FIELD_TO_HEADER.get(name, name)
        c = F.col(f"`{header}`") if header in present else F.lit(None).cast("string")
        cols.append(c.cast(PURCHASE_SCHEMA[name].dataType).alias(name))
    return text.select(*cols)


def replace_purchase_csv(spark: SparkSession, purchases: DataFrame, dest: str) -> DataFrame:
    """Make ``purchases`` the CSV data set of ``dest`` and load it back; a failed write leaves the
    earlier data set in place."""
    run_id = new_run_id()
    write_purchase_csv(purchases, run_path(dest, run_id, "purchases"))
    commit_run(spark, dest, run_id)
    return read_purchase_csv(spark, run_path(dest, current_run(spark, dest), "purchases"))
