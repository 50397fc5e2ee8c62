"""Near duplicates among embeddings: vectors linked by a cosine of at least a threshold.

Spherical k-means assigns every vector to a cell. A vector can only reach another cell if it lies
within the threshold's angle of the border between the two, so each is compared within its own cell
and with the cells that it can reach, and no link is lost. Cells are cut into blocks; two blocks make
a tile, and one matrix product in double precision compares a tile. Equal vectors are compared once.

How many cells a vector reaches depends on the data: few where vectors cluster, most of them where
directions are spread evenly, as then no border separates the angle of the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import components, local_components

# Vectors that the cell centres are fitted on (on average), and vectors in a block.
SAMPLE_VECTORS = 20_000
BLOCK_VECTORS = 4_096
MOST_CELLS = 256


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a batch whose vectors all have one length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return _unit(flat / np.abs(flat).max(1, keepdims=True))


def spherical_kmeans(rows: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres of at most ``cells`` cells; runs until no vector changes its cell."""
    centres, home = rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)], None
    while True:
        now = (rows @ centres.T).argmax(1)
        if home is not None and (now == home).all():
            return centres
        home, sums = now, np.zeros_like(centres)
        np.add.at(sums, home, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
        if np.allclose(moved, centres, atol=1e-6):
            return centres
        centres = moved


def _reached(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells hold vectors that it may link with."""
    near = rows @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
    slack = near[np.arange(len(rows)), home][:, None] - near
    return home, slack <= apart * math.sqrt(1 - threshold**2) + 1e-9


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    """(id, links, peer) for the classes of ``tiles`` that link within a tile; rows arrive sorted by tile."""

    def links(side: np.ndarray, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        left = np.flatnonzero(side != 1)
        right = left if (side == 2).any() else np.flatnonzero(side == 1)
        count, a, b = np.zeros(len(ids), np.int64), [], []
        label = np.arange(len(ids))
        for first in range(0, len(left), 512):
            some = left[first:first + 512]
            i, j = np.nonzero(rows[some] @ rows[right].T >= threshold)
            i, j = some[i], right[j]
            i, j = i[i != j], j[i != j]
            np.add.at(count, i, copies[j])
            if right is not left:
                np.add.at(count, j, copies[i])
            new = label[i] != label[j]
            a, b = np.concatenate([a, i[new]]).astype(int), np.concatenate([b, j[new]]).astype(int)
            label = local_components(len(ids), a, b)
            a = np.flatnonzero(label != np.arange(len(ids)))
            b = label[a]
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        hit = np.flatnonzero(count)
        if len(hit):
            yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(count[hit]), pa.array(least[label[hit]])],
                                             names=["id", "links", "peer"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cut = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for first, last in zip(cut[:-1], cut[1:]):
                if first == last:
                    continue
                if keys[first] != tile and held:
                    yield from links(*map(np.concatenate, zip(*held)))
                    held = []
                tile, part = keys[first], batch.slice(first, last - first)
                held.append((*(part.column(k).to_numpy() for k in (1, 2, 3)), _matrix(part.column(4))))
        if held:
            yield from links(*map(np.concatenate, zip(*held)))

    return (tiles.select("tile", "side", "id", "copies", "vector").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "id bigint, links bigint, peer bigint"))


def _tiles(classes: DataFrame, size: int, threshold: float) -> DataFrame:
    """Rows of the classes whose vectors have ``size`` components, once for each tile they take part in."""
    own = classes.filter(F.size("vector") == size)
    count = own.count()
    sample = own.select("vector").filter(F.rand(1) < SAMPLE_VECTORS / count).collect() or [own.first()]
    rows = np.array([r.vector for r in sample], np.float64)
    centres = spherical_kmeans(_unit(rows / np.abs(rows).max(1, keepdims=True)), min(MOST_CELLS, math.ceil(count / BLOCK_VECTORS)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                home, reached = _reached(_matrix(batch.column(2)), centres, threshold)
                ends = np.concatenate([[0], np.cumsum(reached.sum(1))]).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(reached)[1], pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int64()), cells],
                                                 names=["id", "copies", "vector", "cell", "cells"])

    placed = own.select("id", "copies", "vector").mapInArrow(
        assign, "id bigint, copies bigint, vector array<double>, cell bigint, cells array<bigint>").checkpoint()
    parts = [1] * len(centres)
    for row in placed.groupBy("cell").count().collect():  # MOST_CELLS at most
        parts[row.cell] = math.ceil(row["count"] / BLOCK_VECTORS)
    first = np.concatenate([[0], np.cumsum(parts)]).tolist()
    blocks = F.array(*(F.array(*(F.lit(b) for b in range(first[c], first[c + 1]))) for c in range(len(parts))))
    part = F.pmod(F.xxhash64("id"), F.get(F.array(*map(F.lit, parts)), F.col("cell").cast("int")))
    mine = F.get(F.array(*map(F.lit, first[:-1])), F.col("cell").cast("int")) + part
    met = placed.withColumn("mine", mine).select(
        "id", "copies", "vector", "mine", F.explode(F.flatten(F.transform("cells", lambda c: F.get(blocks, c.cast("int"))))).alias("other"))
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    side = F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0).otherwise(1)
    return met.select(F.xxhash64(F.lit(size), low, high).alias("tile"), side.alias("side"), "id", "copies", "vector")


def link_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows at a cosine of ``threshold`` (above 0) or more, ``component_id``
    is the smallest id reachable by links, and one row of each component, that with this id, is kept.
    Vectors that are null, empty or zero, or hold a null or non-finite component, link with nothing,
    and so do vectors of different lengths. Other columns are ignored; no rows give an empty table.
    """
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("row_id"), F.when(sound, value).alias("vector"))
    classes = (rows.filter("vector is not null and row_id is not null").groupBy("vector")
               .agg(F.min("row_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    found = None
    for row in classes.select(F.size("vector").alias("n")).distinct().collect():  # lengths in use
        part = _compare(_tiles(classes, row.n, threshold), threshold)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(F.col("row_id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("row_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    joined = components(found.select("id", "peer"))
    classes = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(joined, "id", "left")
               .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    out = rows.join(classes, "vector", "left")
    component = F.coalesce("component_id", "row_id")
    return out.select(F.col("row_id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("row_id"), F.lit(True)).alias("kept"))
