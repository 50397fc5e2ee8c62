"""The keys of all rows accepted so far, kept so that a run reads only the few it has to compare.

Runs are numbered from 0. Each adds a block with the keys of the rows it accepted. Whenever 8, 64, 512...
blocks have gathered, the next run merges them into one, so a run looks at a few blocks however many went
before. Which blocks stand for the runs before a given one follows from its number alone.

The keys of a block lie in slices, each with a membership filter of about 16 bits a key. A run first asks
the filters. They recognise new rows, all but a few in a hundred, so only slices that seem to hold one of the
run's rows are read: for newly bought goods next to none, for a re-sent export those with its rows.

Blocks are replaced whole under their own names, never changed. A run that stopped and is repeated under
its number therefore finds the same earlier keys, and leaves its own once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED_BLOCKS = 8
KEYS_PER_SLICE = 1_000_000
_KEYS_PER_WORD = 4
_KEYS = "a bigint, b bigint, slice int"
_FILTER = "word bigint, bits bigint, slice int"


def blocks_before(run: int) -> list[tuple[int, int]]:
    """(first run, next run) of the blocks that together hold the keys of all runs before ``run``."""
    found, start = [], 0
    size = MERGED_BLOCKS ** int(math.log2(max(run, 1)) / math.log2(MERGED_BLOCKS) + 1)
    while size:
        while start + size <= run:
            found.append((start, start + size))
            start += size
        size //= MERGED_BLOCKS
    return found


def _layout(keys: int) -> tuple[int, int]:
    """Slices of a block with so many keys, and 64-bit words in the filter of each."""
    slices = -(-keys // KEYS_PER_SLICE)
    return slices, -(-keys // (slices * _KEYS_PER_WORD))


def _placed(keys: DataFrame, layout: tuple[int, int]) -> DataFrame:
    """(a, b, slice, word, mask): where each key lies, and the bits it sets in its filter's word."""
    bit = lambda half, shift: F.expr(f"shiftleft(1L, cast(shiftrightunsigned({half}, {shift}) & 63 as int))")
    mask: Column = bit("a", 58).bitwiseOR(bit("a", 52)).bitwiseOR(bit("b", 58))
    return keys.select("a", "b", F.pmod("a", F.lit(layout[0])).cast("int").alias("slice"), F.pmod("b", F.lit(layout[1])).alias("word"), mask.alias("mask"))


def _path(root: str, block: tuple[int, int]) -> str:
    return f"{root.rstrip('/')}/{block[0]:09d}-{block[1]:09d}"


def _read(spark: SparkSession, root: str, block: tuple[int, int]) -> DataFrame:
    return spark.read.schema(_KEYS).parquet(f"{_path(root, block)}/keys")


def _write(keys: DataFrame, root: str, block: tuple[int, int], count: int) -> None:
    placed = _placed(keys, _layout(max(count, 1)))
    path = _path(root, block)
    placed.select("a", "b", "slice").repartition("slice").write.mode("overwrite").partitionBy("slice").parquet(f"{path}/keys")
    (placed.groupBy("slice", "word").agg(F.bit_or("mask").alias("bits"))
     .repartition("slice").write.mode("overwrite").partitionBy("slice").parquet(f"{path}/filter"))


def add(rows: DataFrame, root: str, run: int) -> None:
    """Keep the ``row_key`` of the rows that run number ``run`` accepted, in place of any that it left before."""
    _write(rows.select("row_key.*"), root, (run, run + 1), rows.count())


def merge_before(spark: SparkSession, root: str, run: int) -> None:
    """Merge the blocks that have gathered before ``run``; to be called before ``unseen``, again after a stop."""
    block = blocks_before(run)[-1:]
    if not block or block[0][1] - block[0][0] == 1:
        return
    parts = [b for b in blocks_before(run - 1) if b[0] >= block[0][0]] + [(run - 1, run)]
    keys = _read(spark, root, parts[0])
    for part in parts[1:]:
        keys = keys.union(_read(spark, root, part))
    _write(keys.select("a", "b"), root, block[0], keys.count())


def slices_to_read(keys: DataFrame, root: str, block: tuple[int, int], layout: tuple[int, int]) -> list[int]:
    """The slices of a block that may hold one of ``keys`` (a, b), by their filters."""
    bits = keys.sparkSession.read.schema(_FILTER).parquet(f"{_path(root, block)}/filter")
    hits = _placed(keys, layout).join(bits, ["slice", "word"]).filter(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
    return sorted(r["slice"] for r in hits.select("slice").distinct().collect())


def unseen(rows: DataFrame, root: str, run: int) -> DataFrame:
    """``rows`` whose ``row_key`` no run before ``run`` accepted.

    The rows are read several times, so they should be persisted or written before.
    """
    spark, keys, found = rows.sparkSession, rows.select("row_key.*"), None
    for block in blocks_before(run):
        kept = _read(spark, root, block)
        count = kept.count()  # from the files' footers
        slices = slices_to_read(keys, root, block, _layout(count)) if count else []
        if slices:
            hits = kept.filter(F.col("slice").isin(slices)).select(F.struct("a", "b").alias("row_key"))
            found = hits if found is None else found.union(hits)
    return rows if found is None else rows.join(found, "row_key", "left_anti")
