"""Delivery checks of landed export files: late arrivals and exact re-deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.schema import FIELDS

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000.0


def delay_hours(received_at: Column, extract_date: Column) -> Column:
    """Hours from the start (00:00 UTC) of the extract date to the receipt, as a double."""
    start = F.unix_date(extract_date).cast("long") * F.lit(_MICROS_PER_DAY)
    return (F.unix_micros(received_at) - start).cast("double") / F.lit(_MICROS_PER_HOUR)


def late_files(files: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Files received more than ``late_after_hours`` after the start of their extract date."""
    return (files.select("file_id", "file_name", "extract_date", "received_at",
                         delay_hours(F.col("received_at"), F.col("extract_date")).alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(float(late_after_hours))))


def line_fingerprint(prefix: str = "") -> list[Column]:
    """Two independent hashes of a raw line's number, null pattern and exact field texts."""
    cols = [F.col(prefix + f) for f in FIELDS]
    mask = sum((F.col(prefix + f).isNull().cast("int") * F.lit(1 << i)) for i, f in enumerate(FIELDS))
    texts = [F.coalesce(c, F.lit("")) for c in cols]
    return [F.xxhash64(F.col(prefix + "line_no"), mask, *texts).alias("h1"),
            F.hash(F.col(prefix + "line_no"), mask, *texts).cast("long").alias("h2")]


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that exactly repeat an earlier file (same header, same lines by number, same raw
    texts, nulls equal), with the original each repeats: the earliest received, then the
    smaller id.

    Files are first grouped by a content fingerprint (header, line count and two
    order-independent hash folds of their lines), so only one candidate original
    per group is compared; every candidate is then confirmed line by line against
    its original with an exact join on (file, line number). The work is linear in
    the lines, never pairwise within a group.
    """
    fp = (lines.select("file_id", *line_fingerprint())
          .groupBy("file_id")
          .agg(F.count(F.lit(1)).alias("lines"), F.bit_xor("h1").alias("x1"),
               F.sum("h2").alias("s2")))
    sig = files.select("file_id", "header", "received_at").join(fp, "file_id", "inner")
    w = Window.partitionBy("header", "lines", "x1", "s2").orderBy("received_at", "file_id")
    candidates = (sig.withColumn("original_file_id", F.first("file_id").over(w))
                  .where(F.col("file_id") != F.col("original_file_id"))
                  .select("file_id", "original_file_id", "lines"))
    copy_lines = lines.join(candidates.select("file_id", "original_file_id"), "file_id", "inner")
    originals = candidates.select(F.col("original_file_id").alias("file_id")).distinct()
    orig_lines = (lines.join(originals, "file_id", "left_semi")
                  .select(F.col("file_id").alias("original_file_id"), "line_no",
                          *[F.col(f).alias(f"o_{f}") for f in FIELDS]))
    matched = copy_lines.join(orig_lines, ["original_file_id", "line_no"], "inner")
    same = F.lit(True)
    for f in FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"o_{f}"))
    confirmed = (matched.where(same).groupBy("file_id").agg(F.count(F.lit(1)).alias("matched")))
    return (candidates.join(confirmed, "file_id", "inner")
            .where(F.col("matched") == F.col("lines"))
            .select("file_id", "original_file_id", "lines"))
