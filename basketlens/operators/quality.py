"""Data-quality checks of parsed purchase lines.

The checks only report; none changes the data. They are written so that a
whole check set costs as few passes as possible:

* column checks (nulls, ranges) are one global aggregate with one counter per
  column, combined map-side;
* label checks unpivot the four label columns and count (column, value) pairs,
  also combined map-side, so a hot value never crowds one task;
* duplicate checks group whole rows once; per-file scorecards reuse that same
  grouping (every per-row measure is constant within a group of identical rows,
  so it is summed as ``copies * measure``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.schema import (
    ALLOWED_VALUES,
    CRITICAL_FIELDS,
    CRITICAL_HEADERS,
    EXPECTED_HEADERS,
    FIELDS,
    LABEL_FIELDS,
    VALUE_RANGES,
)
from basketlens.sources.raw import missing_headers


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def out_of_range(c: str) -> Column:
    """True when the non-null value lies outside its inclusive allowed range."""
    lo, hi = VALUE_RANGES[c]
    return F.coalesce((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(False))


def unexpected(c: str) -> Column:
    """True when the non-null label is not in its allowed set (exact comparison)."""
    return F.coalesce(~F.col(c).isin(*ALLOWED_VALUES[c]), F.lit(False))


def row_measures() -> list[Column]:
    """Per-row counts of null cells, out-of-range numbers and unexpected labels."""
    return [
        _sum([F.col(c).isNull().cast("long") for c in FIELDS]).alias("null_cells"),
        _sum([out_of_range(c).cast("long") for c in VALUE_RANGES]).alias("out_of_range"),
        _sum([unexpected(c).cast("long") for c in LABEL_FIELDS]).alias("unexpected_labels"),
    ]


def null_profile(typed: DataFrame, fields=FIELDS) -> DataFrame:
    """(column_name, nulls) for every column with at least one null, in one pass."""
    counts = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in fields])
    return (counts.unpivot([], list(fields), "column_name", "nulls")
            .filter(F.col("nulls") > 0))


def out_of_range_counts(typed: DataFrame) -> DataFrame:
    """(column_name, out_of_range) for the five ranged columns, zeros kept, in one pass."""
    cols = list(VALUE_RANGES)
    counts = typed.agg(*[F.count_if(out_of_range(c)).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "out_of_range")


def label_cells(typed: DataFrame) -> DataFrame:
    """The four label columns unpivoted to (column_name, value) rows."""
    return typed.select(*LABEL_FIELDS).unpivot([], list(LABEL_FIELDS), "column_name", "value")


def unexpected_values(typed: DataFrame) -> DataFrame:
    """(column_name, value, lines) for each non-null label outside its allowed set."""
    allowed = F.create_map(*[x for c in LABEL_FIELDS
                             for x in (F.lit(c), F.array(*[F.lit(v) for v in ALLOWED_VALUES[c]]))])
    cells = label_cells(typed)
    return (cells
            .filter(F.col("value").isNotNull()
                    & ~F.array_contains(F.element_at(allowed, F.col("column_name")), F.col("value")))
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("lines")))


def distinct_rows(typed: DataFrame, fields=FIELDS, keys=()) -> DataFrame:
    """Distinct rows over ``keys`` plus ``fields`` with their number of copies (nulls equal)."""
    return typed.groupBy(*keys, *fields).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_row_count(typed: DataFrame, fields=FIELDS) -> DataFrame:
    """One row: lines, distinct parsed rows, and copies after the first."""
    groups = distinct_rows(typed, fields)
    return (groups.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("lines"),
                       F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("lines") - F.col("distinct_rows")))


def gate_reason(lines: Column, missing: Column, null_counts: list[Column]) -> Column:
    """Why a file (or data set) fails the ingestion gates, or null when it passes."""
    critical_missing = F.exists(missing, lambda n: n.isin(*CRITICAL_HEADERS))
    any_null = reduce(lambda a, b: a | b, [c > 0 for c in null_counts])
    return (F.when(lines == 0, F.lit("empty"))
            .when(critical_missing, F.lit("missing_critical_column"))
            .when(any_null, F.lit("critical_null")))


MEASURES = ("null_cells", "out_of_range", "unexpected_labels")


def row_groups(typed: DataFrame, keys=("file_id",), carry=()) -> DataFrame:
    """Distinct parsed rows per ``keys`` with their copies and per-row quality measures.

    One shuffle of whole rows. ``carry`` names columns that are constant for a
    key (such as a file's receipt time) and ride along in the grouping; the
    first line number of each row is kept when ``line_no`` is present.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    if "line_no" in typed.columns:
        aggs.append(F.min("line_no").alias("first_line"))
    return (typed.select(*keys, *carry, *FIELDS, *row_measures(), *(["line_no"] if "line_no" in typed.columns else []))
            .groupBy(*keys, *carry, *FIELDS, *MEASURES).agg(*aggs))


def file_stats_from_groups(groups: DataFrame, carry=()) -> DataFrame:
    """Per file: lines, distinct rows, critical nulls and quality measures, from ``row_groups``."""
    return groups.groupBy("file_id", *carry).agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("copies")).otherwise(0)).alias(f"null_{c}")
          for c in CRITICAL_FIELDS],
        *[F.sum(F.col(m) * F.col("copies")).alias(m) for m in MEASURES],
    )


def file_stats(typed: DataFrame) -> DataFrame:
    """Per file with lines: line and distinct-row counts, critical nulls and quality measures.

    One shuffle of whole rows keyed by (file_id, row); the second aggregate sees
    one row per distinct row.
    """
    return file_stats_from_groups(row_groups(typed.drop("line_no")))


def gate_counts(typed: DataFrame) -> DataFrame:
    """Per file with lines: the line count and the null count of each critical field.

    A per-file aggregate combined map-side: its shuffle carries one row per file
    and input partition, not the lines.
    """
    return typed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CRITICAL_FIELDS],
    )


def file_gates(files: DataFrame, stats: DataFrame) -> DataFrame:
    """Gate results for every landed file, files without lines included.

    ``stats`` comes from ``gate_counts`` or, with the quality measures too, from
    ``file_stats``.
    """
    j = files.select("file_id", "header").join(stats, "file_id", "left")

    def measure(m):
        return F.col(m) if m in stats.columns else F.lit(0)

    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    nulls = [F.coalesce(F.col(f"null_{c}"), F.lit(0)).cast("long") for c in CRITICAL_FIELDS]
    missing = missing_headers(F.col("header"))
    out = j.select(
        "file_id",
        lines.alias("lines"),
        missing.alias("missing_columns"),
        *[n.alias(f"null_{c}") for n, c in zip(nulls, CRITICAL_FIELDS)],
        F.coalesce(measure("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        *[F.coalesce(measure(m), F.lit(0)).cast("long").alias(m) for m in MEASURES],
    )
    return out.withColumn("reason", gate_reason(F.col("lines"), F.col("missing_columns"),
                                                [F.col(f"null_{c}") for c in CRITICAL_FIELDS])) \
              .withColumn("passed", F.col("reason").isNull())


def file_gate_results(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Per landed file: lines, missing headers, critical null counts, reason and pass flag."""
    return file_gates(files, gate_counts(typed)).select(
        "file_id", "lines", "missing_columns",
        *[f"null_{c}" for c in CRITICAL_FIELDS], "reason", "passed")


def file_quality_summary(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Per landed file: lines, null cells, out-of-range numbers, unexpected labels,
    duplicate lines within the file, and the gate result."""
    g = file_gates(files, file_stats(typed))
    return g.select(
        "file_id", "lines", "null_cells", "out_of_range", "unexpected_labels",
        (F.col("lines") - F.col("distinct_rows")).alias("duplicate_lines"),
        "passed", "reason")


def header_layouts(files: DataFrame) -> DataFrame:
    """One row per distinct header array: file count, first and last receipt, missing names,
    and whether the shared names appear in another order than declared."""
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADERS])
    g = files.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    shared_in_header = F.filter(F.col("header"), lambda h: F.array_contains(expected, h))
    shared_in_order = F.filter(expected, lambda e: F.array_contains(F.col("header"), e))
    return g.select(
        "header", "files", "first_received", "last_received",
        missing_headers(F.col("header")).alias("missing_columns"),
        (F.array_distinct(shared_in_header) != shared_in_order).alias("reordered"),
    )


def strict_validation_gate(files: DataFrame, typed: DataFrame) -> DataFrame:
    """The whole landed input validated as one data set: one row with the verdict.

    Built as one aggregate over the lines plus one over the file headers,
    combined by a union and a final one-row aggregate (no join).
    """
    crit = list(CRITICAL_FIELDS)
    line_facts = typed.agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in crit],
    ).select("lines", *crit, F.lit(None).cast("array<string>").alias("missing"))
    header_facts = (files.select(F.explode(missing_headers(F.col("header"), CRITICAL_HEADERS)).alias("m"))
                    .agg(F.collect_set("m").alias("missing"))
                    .select(F.lit(None).cast("long").alias("lines"),
                            *[F.lit(None).cast("long").alias(c) for c in crit], "missing"))
    both = line_facts.unionByName(header_facts).agg(
        F.coalesce(F.max("lines"), F.lit(0)).cast("long").alias("lines"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in crit],
        F.flatten(F.collect_list("missing")).alias("missing"),
    )
    declared = F.array(*[F.lit(h) for h in CRITICAL_HEADERS])
    missing = F.filter(declared, lambda h: F.array_contains(F.col("missing"), h))
    nulls = F.map_filter(F.create_map(*[x for c in crit for x in (F.lit(c), F.col(c))]),
                         lambda k, v: v > 0)
    out = both.select(F.col("lines"), missing.alias("missing_critical"), nulls.alias("critical_nulls"))
    reason = (F.when(F.col("lines") == 0, F.lit("empty"))
              .when(F.size("missing_critical") > 0, F.lit("missing_critical_column"))
              .when(F.size(F.map_keys("critical_nulls")) > 0, F.lit("critical_null")))
    return out.withColumn("reason", reason).withColumn("passed", F.col("reason").isNull())
