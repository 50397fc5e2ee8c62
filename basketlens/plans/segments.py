"""Publishing customer segments: the merged snapshot table and the versioned segment history,
each replaced atomically (a run folder plus a pointer switched at the end).

The history keeps closed versions as they are and merges the fresh segments
into its open versions, so applying the same run time twice changes nothing:
an account whose open version already starts at that time with the same
values keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import snapshots
from basketlens.session import new_run_id
from basketlens.sources.outputs import commit_run, read_current, run_path


def _has_run(spark: SparkSession, dest: str) -> bool:
    try:
        read_current(spark, dest, "table")
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "no committed run" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return False
        raise


def _write(spark: SparkSession, df: DataFrame, dest: str) -> DataFrame:
    run_id = new_run_id()
    df.write.mode("overwrite").parquet(run_path(dest, run_id, "table"))
    commit_run(spark, dest, run_id)
    return read_current(spark, dest, "table")


def publish_snapshot(spark: SparkSession, snapshot: DataFrame, fresh: DataFrame, dest: str,
                     run_time=snapshots.DEFAULT_RUN_TIME) -> DataFrame:
    """Merge ``fresh`` segments into the current snapshot table at ``dest`` (``snapshot`` when
    ``dest`` has none yet) and replace it; returns the table as written."""
    current = read_current(spark, dest, "table") if _has_run(spark, dest) else snapshot
    return _write(spark, snapshots.upsert(current, fresh, run_time), dest)


def publish_history(spark: SparkSession, snapshot: DataFrame, fresh: DataFrame, dest: str,
                    run_time=snapshots.DEFAULT_RUN_TIME) -> DataFrame:
    """Apply ``fresh`` segments to the history table at ``dest`` (started from ``snapshot`` when
    ``dest`` has none yet) and replace it; returns the history as written."""
    if _has_run(spark, dest):
        history = read_current(spark, dest, "table")
        closed = history.where(~F.col("is_current"))
        open_rows = history.where(F.col("is_current"))
        as_snapshot = open_rows.select(*snapshots.SEGMENT_COLUMNS, F.col("valid_from").alias("published_at"))
        merged = snapshots.segment_history(as_snapshot, fresh, run_time).unionByName(closed)
    else:
        merged = snapshots.segment_history(snapshot, fresh, run_time)
    return _write(spark, merged, dest)
