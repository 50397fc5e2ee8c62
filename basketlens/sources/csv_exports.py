"""Reading landed CSV export files into the landed-file and raw-line tables.

Exports differ in their headers (columns reordered, added or left out), so every
file's fields are bound by the names in its own header, never by position.
Quoted fields may hold commas, quotes, backslashes and line breaks; text is kept
exactly, spaces included.

A large file is read by many tasks, one for each split. Whether a split begins
inside a quoted field follows from the quotes before it: an odd number leaves a
field open. So the quotes of each split are counted first. Then every task joins
the lines of its records, and only records that reach over a split's end are put
together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.schema import FIELD_TO_HEADER, FIELDS
from basketlens.session import listing_many_folders, new_run_id, work_path

# Extract date written in export file names, e.g. purchase_export_20260115_0000000.csv.
EXTRACT_DATE_PATTERN = r"(\d{8})"


def _names(cells: Column) -> Column:
    """Header names up to the last one that isn't blank; blank names keep their place as empty text."""
    last = F.size(cells) + 1 - F.array_position(F.reverse(F.transform(cells, lambda c: c.isNotNull())), True)
    named = F.slice(cells, 1, F.least(last, F.size(cells)).cast("int"))
    return F.transform(F.when(F.exists(cells, lambda c: c.isNotNull()), named).otherwise(F.array().cast("array<string>")),
                       lambda c: F.coalesce(c, F.lit("")))


def _open_splits(lines: DataFrame) -> set[tuple[str, int]]:
    """(file, first byte) of the splits that begin inside a quoted field: one entry per split at most."""
    odd = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = lines.groupBy("file_path", "split").agg(F.sum(odd).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    return {tuple(r) for r in splits.select("file_path", "split", (before % 2).alias("open")).where("open = 1").drop("open").collect()}


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, split, place, text): every record that isn't a blank line, and its place among those that begin in its split."""
    with listing_many_folders(spark):
        found = spark.read.text(path, lineSep="\n")
    lines = found.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"), "value")
    opened = spark.sparkContext.broadcast(_open_splits(lines))
    names = ["file_path", "split", "place", "open", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, place, inside, rows = None, None, 0, False, []
        for batch in batches:
            odd = pc.bit_wise_and(pc.count_substring(batch.column(2), '"'), 1).to_pylist()
            for file, split, text, odd_quotes in zip(*(batch.column(k).to_pylist() for k in range(3)), odd):
                if (file, split) != here:
                    if held is not None:
                        rows.append((*here, place, inside, "\n".join(held)))
                    here, place, inside = (file, split), 0, (file, split) in opened.value
                    held = [] if inside else None
                if inside:
                    held.append(text)
                else:
                    if held is not None:
                        rows.append((*here, place, False, "\n".join(held)))
                        held = None
                    if text not in ("", "\r"):
                        held, place = [text], place + 1
                inside ^= odd_quotes == 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*here, place, bool(inside), "\n".join(held))], names=names)

    stored = work_path(spark, "exports", new_run_id())
    lines.mapInArrow(run, "file_path string, split bigint, place bigint, open boolean, text string").write.parquet(stored)
    found = spark.read.parquet(stored)
    # What a split's end cuts: a record's beginning, and parts with place 0 in the splits that follow.
    parts = found.where("open or place = 0")
    begun = F.sum(F.when(F.col("place") > 0, 1).otherwise(0)).over(Window.partitionBy("file_path").orderBy("split", "place"))
    joined = (parts.withColumn("record", begun).groupBy("file_path", "record")
              .agg(F.array_sort(F.collect_list(F.struct("split", "place", "text"))).alias("parts"))
              .select("file_path", F.col("parts")[0]["split"].alias("split"), F.col("parts")[0]["place"].alias("place"), F.array_join("parts.text", "\n").alias("text")))
    return found.where("not open and place > 0").drop("open").unionByName(joined).withColumn("text", F.regexp_replace("text", "\r$", ""))


def _cells(text: Column, width: int) -> Column:
    """The fields of a record as an array; blank ones are null."""
    names = [f"c{i}" for i in range(width)]
    parsed = F.from_csv(text, ", ".join(f"{n} string" for n in names), {"quote": '"', "escape": '"', "maxCharsPerColumn": "-1", "maxColumns": str(width + 1)})
    return F.array(*[parsed[n] for n in names])


def read_exports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The landed-file table and the raw-line table of the CSV exports under ``path``.

    ``file_id`` is a 64-bit hash of the file path; ``extract_date`` comes from
    the eight-digit date in the file name; ``received_at`` is the file's
    modification time. ``line_no`` numbers a file's records, its header being 1;
    blank lines aren't records. A file of blank lines has an empty header; Spark
    passes over files of zero bytes.
    """
    records = _records(spark, path)
    place = F.struct("split", "place")
    heads = records.groupBy("file_path").agg(F.min_by("text", place).alias("text"))
    commas = F.length("text") - F.length(F.replace("text", F.lit(","), F.lit("")))
    width = (heads.agg(F.max(commas)).first()[0] or 0) + 1
    heads = heads.select("file_path", _names(_cells(F.col("text"), width)).alias("header"))
    with listing_many_folders(spark):
        listed = spark.read.format("binaryFile").load(path)
    listed = listed.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("byte_size"),
        F.col("_metadata.file_modification_time").alias("received_at"))
    files = (listed.join(heads, "file_path", "left")
             .select(F.xxhash64("file_path").alias("file_id"),
                     F.col("file_path").alias("file_name"),
                     "received_at",
                     F.to_date(F.regexp_extract(F.element_at(F.split("file_path", "/"), -1),
                                                EXTRACT_DATE_PATTERN, 1), "yyyyMMdd").alias("extract_date"),
                     F.coalesce("header", F.array().cast("array<string>")).alias("header"),
                     "byte_size"))
    # The records before each split, and its file's header: one row per split.
    earlier = F.sum("n").over(Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = records.groupBy("file_path", "split").agg(F.count("*").alias("n"))
    splits = splits.select("file_path", "split", F.coalesce(earlier, F.lit(0)).alias("earlier")).join(heads, "file_path")
    bound = (records.join(splits, ["file_path", "split"]).withColumn("line_no", F.col("earlier") + F.col("place")).where("line_no > 1")
             .select("file_path", "header", "line_no", _cells(F.col("text"), width).alias("cells")))
    fields = []
    for name in FIELDS:
        pos = F.array_position(F.col("header"), FIELD_TO_HEADER[name])
        fields.append(F.when(pos > 0, F.element_at(F.col("cells"), pos.cast("int"))).alias(name))
    return files, bound.select(F.xxhash64("file_path").alias("file_id"), F.col("line_no").cast("int").alias("line_no"), *fields)
