"""Exact Jaccard self-join of documents on sets of word shingles.

Two documents link when their sets share at least ``percent`` hundredths of their union. The join
runs in four steps:

1. One pass hashes every whole text into its shingle set and keeps a fixed-size sketch: the set's
   size, a 128-bit digest and band keys over min-hashes. Texts with equal sets become one class.
2. Classes that share a band key are candidates. The number of bands keeps the chance that a link
   shares no key below 1e-9. Connected candidates form regions.
3. A region is cut into bands of set size, and a band into blocks of bounded weight. Only blocks
   whose sizes can satisfy the threshold meet, as one tile. Within a tile, hashed bitmap signatures
   bound the overlap from above by bit counts, and the pairs left are decided by exact intersection
   of the sorted sets. Pairs that are connected already are not compared again.
4. The links found join classes into components.

No pair is written for the copies within a class, and no group is held whole by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm import word_hashes
from basketlens.llm.components import components

MISSED_LINKS = 1e-9
# Shingles of all documents in one block of a tile; one task holds two blocks.
BLOCK_SHINGLES = 1_000_000
BITS = 512

_SKETCH = "row_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>"


def _bands(percent: int) -> tuple[int, int]:
    """(bands, min-hashes in each) so that a link at the threshold is missed with MISSED_LINKS at most."""
    same = percent / 100
    width = max(1, math.floor(math.log(0.5) / math.log(same))) if same < 1 else 8
    return math.ceil(math.log(MISSED_LINKS) / math.log(1 - same**width)) if same < 1 else 1, width


def _sets(value: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    hashes, at = word_hashes.shingles(value, first, size)
    return [np.unique(hashes[at[i]:at[i + 1]]) for i in range(len(at) - 1)]


def _sketch(sets: list[np.ndarray], seeds: np.ndarray, bands: int) -> tuple[np.ndarray, ...]:
    """Sizes, two digests and band keys (a row for each set; zeros for an empty set)."""
    size = np.array([len(s) for s in sets])
    full = np.flatnonzero(size)
    digests = np.zeros((2, len(sets)), np.uint64)
    keys = np.zeros((len(sets), bands), np.uint64)
    if len(full):
        begin = np.concatenate([[0], np.cumsum(size[full])[:-1]])
        every = np.concatenate([sets[i] for i in full])
        digests[0, full] = np.add.reduceat(word_hashes.mix(every ^ seeds[0]), begin)
        digests[1, full] = np.add.reduceat(word_hashes.mix(every ^ seeds[1]), begin)
        width = len(seeds) // bands
        for band in range(bands):
            key = np.full(len(full), band + 1, np.uint64)
            for seed in seeds[band * width:(band + 1) * width]:
                key = word_hashes.mix(key ^ np.minimum.reduceat(every * seed, begin))
            keys[full, band] = key
    return size, digests[0], digests[1], keys


def _seeds(bands: int, width: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, max(2, bands * width), np.uint64) * np.uint64(2) + np.uint64(1)


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    bands, width = _bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = _seeds(bands, width)
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in word_hashes.text_slices(batch.column(1)):
                value, _, _, at = word_hashes.words(data, offsets)
                n, a, b, keys = _sketch(_sets(value, at, size), seeds, bands)
                flat = pa.array(keys.astype(np.int64).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands), flat)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(n)), pa.array(n.astype(np.int64)), pa.array(a.astype(np.int64)),
                     pa.array(b.astype(np.int64)), lists],
                    names=["row_id", "n_shingles", "digest_a", "digest_b", "bands"])

    return docs.mapInArrow(run, _SKETCH)


def _regions(classes: DataFrame) -> DataFrame:
    """(id, component): classes connected by shared band keys."""
    keyed = classes.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    return components(keyed.join(shared, "band").filter("id <> low").select("id", "low"))


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """(id, tile, side): the tiles in which each class meets others of its region.

    Side 0 and 1 of a tile are compared with each other; side 2 marks a block that is compared
    with itself.
    """
    step = math.log(100 / percent) if percent < 100 else 1.0
    members = members.withColumn("zone", F.floor(F.log("n_shingles") / step))
    blocks = members.groupBy("component", "zone").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    near = blocks.select("component", F.explode(F.array(F.col("zone") - 1, F.col("zone"), F.col("zone") + 1)).alias("zone"),
                         F.struct("zone", "parts").alias("met"))
    near = near.groupBy("component", "zone").agg(F.collect_list("met").alias("met"))  # three at most
    own = (members.join(near, ["component", "zone"])
           .withColumn("parts", F.expr("filter(met, m -> m.zone = zone)[0].parts"))
           .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
           .select("id", "component", "zone", "part", F.explode("met").alias("met"))
           .select("id", "component", F.struct("zone", "part").alias("mine"),
                   F.explode(F.expr("transform(sequence(0L, met.parts - 1), p -> struct(met.zone as zone, p as part))")).alias("other")))
    return own.select("id", F.xxhash64("component", F.least("mine", "other"), F.greatest("mine", "other")).alias("tile"),
                      F.expr("case when mine = other then 2 when mine < other then 0 else 1 end").alias("side"))


def _links(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect a tile's documents as all its links would."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets], np.int64)
    begin = np.concatenate([[0], np.cumsum(size)])
    dense = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bits = np.zeros((len(sets), BITS), bool)
    bits[np.repeat(np.arange(len(sets)), size), np.concatenate(sets) & np.uint64(BITS - 1)] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    label, found = np.arange(len(sets)), []
    member = np.zeros(dense.max() + 1, bool)
    for i in range(len(sets) - 1):
        last = np.searchsorted(size, size[i] * 100 // percent, "right")
        meet = np.arange(i + 1, last)
        meet = meet[(label[meet] != label[i]) & ((sides[meet] != sides[i]) | (sides[i] == 2))]
        if not len(meet):
            continue
        only_mine = np.bitwise_count(bits[i] & ~bits[meet]).sum(1, dtype=np.int64)
        only_other = np.bitwise_count(~bits[i] & bits[meet]).sum(1, dtype=np.int64)
        most = np.minimum(size[i] - only_mine, size[meet] - only_other)
        meet = meet[(100 + percent) * most >= percent * (size[i] + size[meet])]
        if not len(meet):
            continue
        member[dense[begin[i]:begin[i + 1]]] = True
        pick = np.concatenate([dense[begin[j]:begin[j + 1]] for j in meet])
        common = np.add.reduceat(member[pick].astype(np.int64), np.concatenate([[0], np.cumsum(size[meet])[:-1]]))
        member[dense[begin[i]:begin[i + 1]]] = False
        for j in meet[(100 + percent) * common >= percent * (size[i] + size[meet])]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                found.append((int(ids[i]), int(ids[j])))
    return found


def _compare(tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within the tiles of ``tiles`` (tile, side, id, text), which arrive sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sides, sets = None, [], [], []

        def finish() -> Iterator[pa.RecordBatch]:
            if len(sets) > 1:
                if found := _links(np.array(ids), np.array(sides), sets, percent):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

        for batch in batches:
            keys, side, row = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            for first, data, offsets in word_hashes.text_slices(batch.column(3)):
                value, _, _, at = word_hashes.words(data, offsets)
                for k, one in enumerate(_sets(value, at, size), first):
                    if keys[k] != tile:
                        yield from finish()
                        tile, ids, sides, sets = keys[k], [], [], []
                    if len(one):
                        ids.append(row[k])
                        sides.append(side[k])
                        sets.append(one)
        yield from finish()

    return (tiles.select("tile", "side", "id", "text").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "a bigint, b bigint"))


def link_components(docs: DataFrame, size: int = 3, percent: int = 90,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``n_shingles`` is the size of the row's set of distinct ``size``-word shingles, and
    ``component_id`` the smallest id reachable by links, the row's own included. A text with fewer
    words has its whole sequence as its only shingle. A null text, or one without words, has an
    empty set and links with nothing. Rows with one id are one document: what links with any of
    them links with all. Rows without an id are counted too; their component is that of the equal
    texts that have one, else null. Other columns are ignored, and an empty table gives an empty one.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = _sketches(docs, size, percent).checkpoint()
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = (rows.filter("n_shingles > 0").groupBy(*digest)
               .agg(F.min("row_id").alias("id"), F.any_value("bands").alias("bands")).filter("id is not null"))
    # An id with several texts has a place for the size of each.
    members = _regions(classes).join(classes.select("id", "n_shingles").distinct(), "id").checkpoint()
    found = _compare(_tiles(members, percent).join(docs, "id"), size, percent)
    joined = components(found).withColumnRenamed("component", "linked")
    classes = classes.select(*digest, "id").join(joined, "id", "left").select(
        *digest, F.coalesce("linked", "id").alias("component_id"))
    return rows.select("row_id", *digest).join(classes, digest, "left").select(
        F.col("row_id").alias(id_col), "n_shingles", F.coalesce("component_id", "row_id").alias("component_id"))
