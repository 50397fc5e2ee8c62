"""Passages that repeat, word for word or nearly, in different documents.

Every text is a sequence of five-word shingles. Under a min-hash, all subsequences that share their
least shingle form one compact window, a node of the Cartesian tree over the hashes; nodes that reach
over a passage's length are found for a whole batch by running minima. Windows of two hashes are then
intersected, which leaves intervals of passages that share both minima, a few for every hundred words.
Documents with such an interval in common are candidates: a passage that repeats word for word always
gives one, and further pairs of hashes catch those with changes.

Each candidate is verified against the document with the smallest id that shares the interval. So the
copies of a passage, however many, cost one comparison each and are never paired with each other. That
first document may hold an excerpt only. The passages it doesn't explain are therefore matched with those
of the other documents that share the interval, by their rarest shingles: a passage that agrees with
another one well enough holds at least one of them, while a common excerpt brings nothing together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm import packed_texts, word_hashes
from basketlens.session import checkpointed

SHINGLE = 5
# Chance that a passage of least length and similarity never becomes a candidate.
MISSED_PASSAGES = 1e-3
# Documents compared with one and the same earlier document by a task.
TILE_DOCUMENTS = 2_000


def hash_pairs(percent: int) -> int:
    """Pairs of hashes so that a passage at the threshold is missed with MISSED_PASSAGES at most.

    Two windows with a share s of their shingles in common have a Jaccard similarity of s / (2 - s),
    which is the chance that a minimum agrees; a pair needs both.
    """
    both = (percent / (200 - percent)) ** 2
    return math.ceil(math.log(MISSED_PASSAGES) / math.log(1 - both)) if both < 1 else 1


def running_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def interval_keys(shingles: np.ndarray, at: np.ndarray, width: int, pairs: int) -> tuple[np.ndarray, ...]:
    """(document's place, key, first window, end) of each interval whose windows of ``width`` shingles share two minima.

    ``at`` holds where each document's shingles begin, and the end. Windows are counted within their document.
    """
    if len(shingles) < width:
        return (np.zeros(0, np.int64),) * 4
    size = np.diff(at)
    doc = np.repeat(np.arange(len(size)), size)[:len(shingles) - width + 1]
    found = []
    for pair in range(pairs):
        least = [running_min(word_hashes.mix(shingles ^ np.uint64(7919 * (2 * pair + k + 1))), width) for k in (0, 1)]
        new = np.ones(len(doc), bool)
        new[1:] = (least[0][1:] != least[0][:-1]) | (least[1][1:] != least[1][:-1]) | (doc[1:] != doc[:-1])
        start = np.flatnonzero(new)
        end = np.minimum(np.append(start[1:], len(doc)), at[1:][doc[start]] - width + 1)
        start, end = start[start < end], end[start < end]
        key = word_hashes.mix(least[0][start] + word_hashes.mix(least[1][start] + np.uint64(pair)))
        # 48 bits are less to move; keys that agree by accident only cost a comparison.
        found.append((doc[start], (key >> np.uint64(16)).astype(np.int64), start - at[doc[start]], end - at[doc[start]]))
    return tuple(map(np.concatenate, zip(*found)))


def dense_windows(held: np.ndarray, width: int, percent: int) -> np.ndarray:
    """For each ``width`` values in a row, whether ``percent`` hundredths of them are true."""
    total = np.concatenate([[0], np.cumsum(held)])
    return 100 * (total[width:] - total[:-width]) >= percent * width


def shared_spans(held: np.ndarray, width: int, percent: int) -> list[tuple[int, int]]:
    """Stretches of shingles in which every ``width`` in a row hold ``percent`` hundredths of true values.

    Overlapping stretches are joined; ends without a true value are cut off.
    """
    if len(held) < width:
        return []
    dense = np.flatnonzero(dense_windows(held, width, percent))
    if not len(dense):
        return []
    cut = np.flatnonzero(np.diff(dense) > width) + 1
    true = np.flatnonzero(held)
    return [(int(true[np.searchsorted(true, part[0])]), int(true[np.searchsorted(true, part[-1] + width) - 1]) + 1)
            for part in np.split(dense, cut)]


def stretches(place: np.ndarray, width: int, percent: int) -> list[tuple[int, np.ndarray]]:
    """(offset, held): the shingles that one stretch of an earlier text holds, for each stretch with enough for a passage.

    ``place`` says where each shingle stands in the earlier text: -1 if nowhere, -2 if at several places. Two
    neighbours belong to one stretch if they lie as far apart in both texts, give or take half a ``width``.
    Fewer than SHINGLE shingles of another place count as not held, so they don't tear a stretch apart.
    """
    fixed = np.flatnonzero(place >= 0)
    cuts = lambda: np.flatnonzero(np.abs(np.diff(place[fixed] - fixed)) > width // 2) + 1
    if not len(cut := cuts()):
        return [(0, place != -1)]
    size = np.diff(np.concatenate([[0], cut, [len(fixed)]]))
    few = np.repeat(size < SHINGLE, size)
    place = place.copy()
    place[fixed[few]] = -1
    fixed = fixed[~few]
    if not len(cut := cuts()):
        return [(0, place != -1)]
    found = []
    # A stretch goes on through shingles of several places, up to the next one of another stretch.
    for begin, end in zip(np.append(0, fixed[cut - 1] + 1), np.append(fixed[cut], len(place))):
        held = place[begin:end] != -1
        if 100 * np.count_nonzero(held) >= percent * width:
            low, high = max(0, begin - width), min(len(place), end + width)
            found.append((int(low), np.concatenate([np.zeros(begin - low, bool), held, np.zeros(high - end, bool)])))
    return found


def match_group(ids: list[int], parts: list[np.ndarray], opens: list[np.ndarray], width: int, percent: int) -> list[tuple[int, int]]:
    """(id, earlier): the documents whose parts explain the open windows of later ones.

    ``parts`` are stretches of shingles in the order of ``ids``, and ``opens`` tells which of their windows
    still look for an earlier document. The smallest id is preferred.
    """
    value, code, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    codes, held = np.split(code, np.cumsum([len(part) for part in parts])[:-1]), np.zeros(len(value), bool)
    spare = width - -(-percent * width // 100)  # shingles that a window may lack
    holders, found = defaultdict(list), []
    for row, (part, open_) in enumerate(zip(codes, opens)):
        left = np.flatnonzero(open_)
        if len(left):
            # Every window of this stretch holds more of the rarest shingles than it may lack.
            stretch = part[left[0]:left[-1] + width]
            rare = stretch[np.argsort(count[stretch], kind="stable")[:len(stretch) - width + spare + 1]]
            for other in sorted({r for shingle in rare.tolist() for r in holders.get(shingle, ())}):
                if ids[other] == ids[row]:
                    continue
                held[codes[other]] = True
                new = open_ & dense_windows(held[part], width, percent)
                held[codes[other]] = False
                if new.any():
                    found.append((ids[row], ids[other]))
                    open_ = open_ & ~new
                    if not open_.any():
                        break
        for shingle in set(part[count[part] > 1].tolist()):
            holders[shingle].append(row)
    return found


def _candidates(docs: DataFrame, width: int, pairs: int) -> DataFrame:
    """(id, earlier, keys): documents and the first one that shares an interval, with the intervals that others share too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in word_hashes.text_slices(batch.column(1)):
                value, _, _, at = word_hashes.words(data, offsets)
                doc, key, _, _ = interval_keys(*word_hashes.shingles(value, at, SHINGLE), width, pairs)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids[first + doc])], names=["key", "id"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the next one; with it go the first id of its key and its place among the key's ids.
        key, ids, least, place = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 0

        def rows(kept: np.ndarray, firsts: np.ndarray, many: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(firsts[kept]), pa.array(key[kept], mask=~many[kept])],
                                              names=["id", "earlier", "key"])

        for batch in batches:
            if not len(batch):
                continue
            if not len(key):
                least = batch.column(1)[0].as_py()
            key, ids = np.concatenate([key, batch.column(0).to_numpy()]), np.concatenate([ids, batch.column(1).to_numpy()])
            new = np.append(True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1]))
            key, ids = key[new], ids[new]
            same, row = key[1:] == key[:-1], np.arange(len(key))
            begin = np.maximum.accumulate(np.where(np.append(True, same), 0, row))
            firsts, places = np.where(begin > 0, ids[begin], least), row - begin + np.where(begin > 0, 0, place)
            yield rows(np.flatnonzero(places[:-1] > 0), firsts, (places > 1) | np.append(same, False))
            key, ids, least, place = key[-1:], ids[-1:], firsts[-1], places[-1]
        if place:
            yield rows(np.array([0]), np.array([least]), np.array([place > 1]))

    found = (docs.mapInArrow(run, "key bigint, id bigint").repartition("key").sortWithinPartitions("key", "id")
             .mapInArrow(shared, "id bigint, earlier bigint, key bigint"))
    return found.groupBy("id", "earlier").agg(F.collect_list("key").alias("keys"))


def _compare(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Passages that the documents of ``pairs`` (id, earlier, keys) share with the earlier one.

    Other rows, with a ``key``, tell where the intervals in ``keys`` begin that the earlier document doesn't
    have in full, and which of their windows it doesn't explain.
    """
    sizes = pairs.groupBy("earlier").agg(F.ceil(F.count("*") / TILE_DOCUMENTS).alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts")
    later = pairs.join(sizes, "earlier").select("id", "earlier", part.alias("part"), "keys")
    first = sizes.select(F.col("earlier").alias("id"), "earlier", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                         F.array().cast("array<bigint>").alias("keys"))
    tiles = later.union(first).join(packed_texts.packed(docs), "id").select("earlier", "part", "id", "text", "keys")
    names = ["id", "first_word", "end_word", "earlier_id", "key", "first", "open"]
    kinds = [*[pa.int64()] * 6, pa.list_(pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, known, places = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            earlier, part, ids = (batch.column(k).to_numpy() for k in range(3))
            asked = batch.column(4)
            for start, data, offsets in word_hashes.text_slices(packed_texts.unpacked(batch.column(3))):
                found = []
                value, _, _, at = word_hashes.words(data, offsets)
                shingles, begin = word_hashes.shingles(value, at, SHINGLE)
                wanted = asked.slice(start, len(offsets) - 1)
                if len(wanted.flatten()):
                    doc, *intervals = interval_keys(shingles, begin, width, hash_pairs(percent))
                    order = np.argsort(doc, kind="stable")
                    intervals, bound = [x[order] for x in intervals], np.searchsorted(doc[order], np.arange(len(offsets)))
                for k in range(len(offsets) - 1):
                    row, own = start + k, shingles[begin[k]:begin[k + 1]]
                    if (earlier[row], part[row]) != tile:
                        tile, known, places = (earlier[row], part[row]), np.zeros(0, np.uint64), np.zeros(0, np.int64)
                    if ids[row] == earlier[row]:  # sorted first in its tile; texts that repeat an id lie far apart
                        all_, at_ = np.concatenate([known, own]), np.concatenate([places, np.arange(len(own)) + max(0, places.max(initial=0)) + 2 * width])
                        known, one, count = np.unique(all_, return_index=True, return_counts=True)
                        places = np.where(count > 1, -2, at_[one])
                        continue
                    if not len(known) or len(own) < width:
                        continue
                    near = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    held = known[near] == own
                    parts = stretches(np.where(held, places[near], -1), width, percent)
                    found += [(ids[row], low + a, low + b + SHINGLE - 1, earlier[row], None, None, None)
                              for low, one in parts for a, b in shared_spans(one, width, percent)]
                    if not (keys := wanted[k].values) or held.all():
                        continue
                    key, left, right = (x[bound[k]:bound[k + 1]] for x in intervals)
                    dense = np.zeros(len(own) - width + 1, bool)
                    for low, one in parts:
                        if len(one) >= width:
                            dense[low:low + len(one) - width + 1] |= dense_windows(one, width, percent)
                    lacking, unlike = (np.concatenate([[0], np.cumsum(~x)]) for x in (held, dense))
                    some = (lacking[right + width - 1] > lacking[left]) | (unlike[right] > unlike[left])
                    for i in np.flatnonzero(some & np.isin(key, keys.to_numpy())):
                        found.append((ids[row], None, None, None, key[i], left[i], ~dense[left[i]:right[i]]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=names)

    return tiles.repartition("earlier", "part").sortWithinPartitions("earlier", "part", "id").mapInArrow(
        run, "id bigint, first_word bigint, end_word bigint, earlier_id bigint, key bigint, first bigint, open array<boolean>")


def _interval_shingles(rest: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(key, id, shingles, open): the intervals of ``rest`` with their shingles, read from the texts again.

    Texts that repeat an id give an interval each. Of a shingle's hash, 32 bits tell it from the others of
    an interval; documents brought together by an accident are compared by the whole hashes later.
    """
    asked = rest.groupBy("id").agg(F.collect_list(F.struct("key", "first", "open")).alias("asked"))
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_pylist(), batch.column(2)
            for start, data, offsets in word_hashes.text_slices(packed_texts.unpacked(batch.column(1))):
                value, _, _, at = word_hashes.words(data, offsets)
                shingles, begin = word_hashes.shingles(value, at, SHINGLE)
                shingles, found = shingles.astype(np.uint32).view(np.int32), []
                for k in range(len(offsets) - 1):
                    own = shingles[begin[k]:begin[k + 1]]
                    for one in wanted[start + k].as_py():
                        end = one["first"] + len(one["open"]) + width - 1
                        if end <= len(own):
                            found.append((one["key"], ids[start + k], own[one["first"]:end], one["open"]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=["key", "id", "shingles", "open"])

    return packed_texts.packed(docs).join(asked, "id").select("id", "text", "asked").mapInArrow(
        run, "key bigint, id bigint, shingles array<int>, open array<boolean>")


def _match(rest: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, earlier): further documents to compare, from the intervals that the first one didn't explain."""
    some = rest.groupBy("key").agg(F.min("id").alias("least"), F.max(F.when(F.exists("open", lambda o: o), F.col("id"))).alias("last"))
    rows = _interval_shingles(rest.join(some.filter("least < last").select("key"), "key", "left_semi"), docs, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group = None, ([], [], [])

        def finish() -> Iterator[pa.RecordBatch]:
            if len(group[0]) > 1 and (found := match_group(*group, width, percent)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["id", "earlier"])

        for batch in batches:
            for key, *row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if key != last:
                    yield from finish()
                    last, group = key, ([], [], [])
                group[0].append(row[0])
                group[1].append(row[1].values.to_numpy())
                group[2].append(row[2].values.to_numpy(zero_copy_only=False))
        yield from finish()

    return rows.repartition("key").sortWithinPartitions("key", "id").mapInArrow(run, "id bigint, earlier bigint").distinct()


def find_passages(docs: DataFrame, words: int = 50, percent: int = 80, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, first_word, end_word, earlier_id): passages of about ``words`` words or more that an earlier document has.

    At least ``percent`` hundredths of a passage's five-word shingles occur in one stretch of the document
    ``earlier_id``, which has a smaller id; pieces from distant places of it make no passage. Positions count words from 0, ends excluded; words are runs
    of other characters than ASCII white space, and A-Z equal a-z. A document without such a passage
    has no row. Null texts, those with fewer than ``words`` words, and rows without an id have none
    either. Rows that repeat an id are not compared with each other. No documents give no rows.
    """
    width = words - SHINGLE + 1
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    pairs = checkpointed(lambda: _candidates(docs, width, hash_pairs(percent)), docs.sparkSession)
    found = checkpointed(lambda: _compare(pairs, docs, width, percent), docs.sparkSession)
    more = checkpointed(lambda: _match(found.filter("key is not null"), docs, width, percent).join(pairs, ["id", "earlier"], "left_anti")
                        .withColumn("keys", F.array().cast("array<bigint>")), docs.sparkSession)
    rows = found.filter("key is null").union(_compare(more, docs, width, percent))
    return rows.select(F.col("id").alias(id_col), "first_word", "end_word", "earlier_id")
