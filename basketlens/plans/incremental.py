"""Incremental ingestion: each scheduled run takes only the landed files not processed before.

State lives under the state folder:

* ``accepted``: distinct parsed lines of passing files (the eleven fields before the
  fill), in a folder for each run;
* ``seen``: the keys of these lines (see ``plans.seen_rows``), of which a run reads only
  those that its own lines may equal;
* ``processed``: every file a run looked at, with its gate result.

A run adds the passing lines that equal no accepted line (nulls equal). The purchase table
is the accepted lines filled and tagged. Files are recorded as processed only after the
lines and their keys are written, and only lines of recorded runs are read. So the lines of
a run that stopped midway stay invisible, and the next run replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators import ingest
from basketlens.operators.cleaning import deduplicate, to_purchase_rows, with_row_key
from basketlens.plans import seen_rows
from basketlens.schema import FIELDS, PURCHASE_SCHEMA
from basketlens.session import new_run_id
from basketlens.sources.raw import typed_lines

_PROCESSED = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("reason", T.StringType()),
                           T.StructField("passed", T.BooleanType()), T.StructField("run_id", T.StringType())])


def _accepted_schema() -> T.StructType:
    fields = [f for f in PURCHASE_SCHEMA.fields if f.name in FIELDS]
    key = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    return T.StructType(fields + [T.StructField("row_key", key), T.StructField("run_id", T.StringType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def accepted_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lines accepted by runs that came to their end; those of a stopped run are never seen."""
    runs = processed_files(spark, state_dir).select("run_id").distinct()
    return _read(spark, f"{state_dir}/accepted", _accepted_schema()).join(runs, "run_id", "left_semi")


def processed_files(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read(spark, f"{state_dir}/processed", _PROCESSED)


def purchase_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The purchase table built so far."""
    return to_purchase_rows(accepted_lines(spark, state_dir))


def ingest_new_files(spark: SparkSession, files: DataFrame, lines: DataFrame, state_dir: str,
                     run_id: str | None = None) -> str:
    """One scheduled run over the files landed so far; returns the run id.

    Under the id of a run that stopped midway, the run is made anew; under that of a complete
    run, nothing happens.
    """
    run_id = run_id or new_run_id()
    processed = processed_files(spark, state_dir)
    runs = {r["run_id"] for r in processed.select("run_id").distinct().collect()}
    if run_id in runs:
        return run_id
    new_files = files.join(processed.select("file_id"), "file_id", "left_anti")
    new_lines = lines.join(new_files.select("file_id"), "file_id", "left_semi")
    typed_lines(new_lines, new_files).write.mode("overwrite").parquet(f"{state_dir}/typed/run_id={run_id}")
    typed = spark.read.parquet(f"{state_dir}/typed/run_id={run_id}")
    verdicts = ingest.file_verdicts(new_files, typed)
    candidates = with_row_key(deduplicate(ingest.passing_lines(new_files, typed, verdicts).select(*FIELDS))).persist()
    try:
        seen, place = f"{state_dir}/seen", len(runs)
        seen_rows.merge_before(spark, seen, place)
        path = f"{state_dir}/accepted/run_id={run_id}"
        seen_rows.unseen(candidates, seen, place).write.mode("overwrite").parquet(path)
        seen_rows.add(spark.read.schema(_accepted_schema()).parquet(path), seen, place)
    finally:
        candidates.unpersist()
    # A file whose lines haven't landed yet is taken up again by the next run.
    (verdicts.where("lines > 0").select("file_id", "reason", "passed")
     .write.mode("overwrite").parquet(f"{state_dir}/processed/run_id={run_id}"))
    return run_id
