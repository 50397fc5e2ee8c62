"""Reading the input tables of a data set folder.

A data set folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reads go through ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from basketlens.schema import RAW_LINE_SCHEMA
from basketlens.session import SHUFFLE_TASKS_KEY, setting

PURCHASES = "customer_purchases"
LANDED_FILES = "landed_files"
RAW_LINES = "purchase_raw"
SEGMENT_SNAPSHOT = "segment_snapshot"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Scans with fewer splits than this (and than the task slots) are spread over the slots.
SPREAD_BELOW_SPLITS = 16


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has only a few splits over the cluster's task slots.

    A table stored as one large row group is read by one task; a round-robin
    repartition lets every core work on what follows. Only scans with very few
    splits qualify, so a large table (hundreds of splits or more) is never
    shuffled just to use more cores.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(slots, SPREAD_BELOW_SPLITS):
        return df.repartition(slots)
    return df


# Rows that one task holds at once, where a step keeps rows or groups of them in memory.
ROWS_PER_TASK = 1_000_000


def tasks_needed(df: DataFrame) -> int:
    """Tasks of ROWS_PER_TASK rows that ``df`` fills."""
    return -(-df.count() // ROWS_PER_TASK)


def in_small_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by whole rows, or by ``keys``, so that no task has many more than ROWS_PER_TASK different ones.

    Columnar files hold many rows in few bytes, so a task that reads little can have a lot to keep in memory.
    Equal rows or keys come to one task, where a grouping by them needs no further shuffle. A table whose tasks are
    small already stays as it is.
    """
    tasks = tasks_needed(df)
    return df.repartition(tasks, *(keys or df.columns)) if tasks > df.rdd.getNumPartitions() else df


def shuffling_in_small_tasks(df: DataFrame) -> AbstractContextManager[None]:
    """The session while its groupings and sorts have a task for each ROWS_PER_TASK rows of ``df`` at least."""
    spark = df.sparkSession
    return setting(spark, SHUFFLE_TASKS_KEY, str(max(int(spark.conf.get(SHUFFLE_TASKS_KEY)), tasks_needed(df))))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the data set folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """The typed purchase table (the largest table; spread over all task slots)."""
    return spread(read_table(spark, root, PURCHASES))


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_FILES)


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw export lines read with the declared all-text schema (no inference)."""
    return spread(spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(root, RAW_LINES)))


def segment_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SEGMENT_SNAPSHOT)
