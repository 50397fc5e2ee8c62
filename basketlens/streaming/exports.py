"""Continuous ingestion of landed export files with Structured Streaming.

Source: a landing folder where exports arrive as Parquet files of raw lines (the
all-text line schema), each export whole in one of them. The file source hands
whole files to micro-batches in arrival order, so every per-file gate sees all of
its export's lines at once. File metadata (header, receipt time, extract date) is read from
the landed-file table at each micro-batch.

Each micro-batch (``foreachBatch``) parses its lines, applies the same per-file
gates as the batch job and writes, under the state folder, one folder per
epoch of every output:

* ``accepted``: distinct kept lines not accepted by an earlier epoch, with the
  file, line number, receipt time and extract date of the copy seen first;
* ``seen``: the keys of these lines (see ``plans.seen_rows``), of which an epoch reads
  only those that its own lines may equal;
* ``quarantine``: failed files with their reason;
* ``scorecards``: one quality scorecard per file;
* ``extract_days``: the epoch's lines per extract date.

Revenue per day and account measures are aggregated from the accepted lines when
they are read, so a value too large to total never stops ingestion.

A replayed epoch (after a restart) overwrites its own folders with the same
content, and the stream checkpoint records progress, so a stop at any point
loses and repeats nothing. No watermark is used: files landing weeks late are
processed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators import marts, quality
from basketlens.operators.cleaning import to_purchase_rows, with_row_key
from basketlens.operators.deliveries import delay_hours
from basketlens.plans import seen_rows
from basketlens.schema import FIELDS, PURCHASE_SCHEMA, RAW_LINE_SCHEMA
from basketlens.session import listing_many_folders
from basketlens.sources.raw import typed_lines
from basketlens.sources.tables import spread

# A file is late when it lands more than this many hours after the start of its extract date.
LATE_AFTER_HOURS = 48.0


def _epoch_path(state_dir: str, name: str, epoch_id: int) -> str:
    return f"{state_dir.rstrip('/')}/{name}/epoch={int(epoch_id):012d}"


def _read_output(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{state_dir.rstrip('/')}/{name}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def process_batch(batch: DataFrame, epoch_id: int, files: DataFrame, state_dir: str) -> None:
    """Gate, deduplicate and summarise one micro-batch of landed lines (idempotent per epoch)."""
    spark = batch.sparkSession
    meta = files.select("file_id", "header", "received_at", "extract_date")
    batch_ids = batch.select("file_id").distinct()
    unknown = batch_ids.join(meta, "file_id", "left_anti").limit(1).collect()
    if unknown:
        # Lines arrived before their file record: fail the epoch so it is retried, never drop them.
        raise LookupError(f"landed lines of file {unknown[0]['file_id']} have no file record yet")
    batch_files = meta.join(batch_ids, "file_id", "left_semi")
    typed = typed_lines(spread(batch), batch_files, keep=["received_at", "extract_date"])
    # One shuffle of whole rows keyed by (file, row) feeds the gates, the scorecards, the
    # per-date line counts and the deduplication candidates of this epoch.
    carry = ("received_at", "extract_date")
    groups = quality.row_groups(typed, carry=carry).persist()
    try:
        stats = quality.file_stats_from_groups(groups, carry)
        gates = quality.file_gates(batch_files, stats.drop(*carry)).persist()

        (gates.where(~F.col("passed")).select("file_id", "lines", "reason")
         .write.mode("overwrite").parquet(_epoch_path(state_dir, "quarantine", epoch_id)))
        (gates.select("file_id", "lines", "null_cells", "out_of_range", "unexpected_labels",
                      (F.col("lines") - F.col("distinct_rows")).alias("duplicate_lines"), "passed", "reason")
         .write.mode("overwrite").parquet(_epoch_path(state_dir, "scorecards", epoch_id)))

        # Lines per extract date, re-sent copies and doubled lines included.
        late = delay_hours(F.col("received_at"), F.col("extract_date")) > F.lit(LATE_AFTER_HOURS)
        (stats.groupBy("extract_date")
         .agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"),
              F.sum(F.when(late, F.col("lines")).otherwise(0)).alias("late_lines"))
         .write.mode("overwrite").parquet(_epoch_path(state_dir, "extract_days", epoch_id)))

        # Kept lines: the copy seen first within the batch, then only rows no earlier epoch accepted.
        # Rows are told apart by their keys, which are quicker to sort than eleven fields.
        first = F.min(F.struct("received_at", "file_id", F.col("first_line").alias("line_no"), "extract_date", *FIELDS)).alias("first")
        kept = with_row_key(groups.join(gates.where("passed").select("file_id"), "file_id", "left_semi"))
        candidates = (kept.groupBy("row_key.a", "row_key.b").agg(first)
                      .select(*[f"first.{c}" for c in (*FIELDS, "received_at", "file_id", "line_no", "extract_date")],
                              F.struct("a", "b").alias("row_key")).persist())
        seen, path = f"{state_dir.rstrip('/')}/seen", _epoch_path(state_dir, "accepted", epoch_id)
        seen_rows.merge_before(spark, seen, epoch_id)
        seen_rows.unseen(candidates, seen, epoch_id).write.mode("overwrite").parquet(path)
        seen_rows.add(spark.read.schema(candidates.schema).parquet(path), seen, epoch_id)
        candidates.unpersist()
        gates.unpersist()
    finally:
        groups.unpersist()


def start(spark: SparkSession, landing_dir: str, files_path: str, state_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int = 1, available_now: bool = True,
          processing_time: str | None = None, max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingestion stream over ``landing_dir``.

    ``files_path`` is the landed-file table, read at every micro-batch. With ``max_bytes_per_trigger``
    a micro-batch takes as many files as fit that size, whatever their number, so small exports
    don't cost a micro-batch for every few of them.
    ``available_now`` processes everything landed so far and stops; otherwise
    the stream keeps running with the given ``processing_time`` trigger.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    lines = (spark.readStream.schema(RAW_LINE_SCHEMA)
             .option(limit[0], int(limit[1]))
             .option("recursiveFileLookup", True)
             .option("maxFileAge", "36500d")  # a file may land at any age and is never skipped
             .parquet(landing_dir))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        process_batch(batch, epoch_id, spark.read.parquet(files_path), state_dir)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing_dir: str, files_path: str, state_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int = 1,
                        max_bytes_per_trigger: int | None = None) -> None:
    """Process every file landed so far, then stop (resumes from the checkpoint next time)."""
    with listing_many_folders(spark):
        query = start(spark, landing_dir, files_path, state_dir, checkpoint_dir, max_files_per_trigger,
                      max_bytes_per_trigger=max_bytes_per_trigger)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Current tables, folded from the per-epoch outputs.

def _accepted(spark: SparkSession, state_dir: str) -> DataFrame:
    """The distinct lines accepted so far, with their file's extract date."""
    rows = _read_output(spark, state_dir, "accepted")
    if rows is None:
        return spark.createDataFrame([], PURCHASE_SCHEMA).withColumn("extract_date", F.lit(None).cast("date"))
    return rows


def ingested_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The purchase table built by the stream so far."""
    return to_purchase_rows(_accepted(spark, state_dir))


def daily_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily revenue mart over the kept rows, each dated from its file's extract date."""
    dated = F.date_sub(F.col("extract_date"), F.col("days_since_last_purchase"))
    return marts.daily_revenue(_accepted(spark, state_dir).withColumn("purchase_date", dated))


def customer_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per-account lifetime spend, rating, items, greatest tier and city, and segment."""
    return marts.customer_kpis(_accepted(spark, state_dir))


def file_scorecards(spark: SparkSession, state_dir: str) -> DataFrame:
    """One quality scorecard per landed file with lines."""
    return _read_output(spark, state_dir, "scorecards").drop("epoch")


def lines_per_extract_day(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files, lines and late lines per extract date."""
    parts = _read_output(spark, state_dir, "extract_days")
    return parts.groupBy("extract_date").agg(
        F.sum("files").alias("files"), F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
