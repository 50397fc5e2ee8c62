"""Phrases whose words stand together more often than chance has it, from a weighted de Bruijn graph.

Texts are split into pieces at punctuation and line ends. The graph's edges are the phrases of five words,
counted once each; an edge leads from the node of its first four words to that of its last four. At the end
of a piece shorter phrases take the edges' place. So a node occurs as often as its edges leave it, plus the
times that a piece ends with it, and shorter phrases are counted from that flow without reading texts again.
Where a single longer phrase carries the whole flow of a node, the two are a path without a branch. Such
paths are compacted: only the longest phrase stays.

A phrase can only be frequent if all its pairs of neighbouring words are. Words and pairs are therefore
counted first, and pieces are also cut between words that are no frequent pair. The frequent pairs are told
to all tasks as a bit table of fixed size. Pairs that share a bit with a frequent one cause no cut, which
costs time in very large corpora and changes no count.

Words are carried as 64-bit hashes that differ between languages; their texts come back at the end.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm import word_hashes
from basketlens.session import new_run_id, work_path

LONGEST = 5
NO_LANGUAGE = "und"
# Bits of the table of frequent pairs (8 MB).
PAIR_BITS = 1 << 26
# Words or phrases that a task counts before it hands on their sums.
COUNTED_AT_ONCE = 1 << 21

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_READ_AS = np.arange(256, dtype=np.uint8)
_READ_AS[_PIECE_END] = 0x20
_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return word_hashes.mix(left * np.uint64(3) + word_hashes.mix(right + np.uint64(1)))


def _hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For runs of rows of (lang, text): bytes, word hashes, start and end bytes, whether a word's piece goes on, and languages.

    Languages are a list of names and the place of each word's in it.
    """
    names = batch.column(0).fill_null(NO_LANGUAGE).dictionary_encode()
    langs, of_row = names.dictionary.to_pylist(), names.indices.to_numpy()
    salt = np.array([_hash(lang) for lang in langs], np.uint64)
    for row, data, offsets in word_hashes.text_slices(batch.column(1)):
        value, start, end, first = word_hashes.words(_READ_AS[data], offsets)
        lang = np.repeat(of_row[row:row + len(offsets) - 1], np.diff(first))
        ends = np.cumsum(_PIECE_END[data], dtype=np.int32)
        goes_on = np.zeros(len(value), bool)
        goes_on[:-1] = ends[start[1:] - 1] == ends[end[:-1] - 1]
        inner = first[1:-1]
        goes_on[inner[(inner > 0)] - 1] = False
        yield data, word_hashes.mix(value ^ salt[lang]), start, end, goes_on, (langs, lang)


def _counts(docs: DataFrame, least: int) -> DataFrame:
    """(key, n): words, pairs of neighbours in a piece, and languages (all their words), if they occur ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, total = [], 0, Counter()

        def summed() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

        for batch in batches:
            for _, word, _, _, goes_on, (langs, lang) in _texts(batch):
                at = np.flatnonzero(goes_on)
                held += [word, _pair(word[at], word[at + 1])]
                size += len(word) + len(at)
                total.update(dict(zip(langs, np.bincount(lang, minlength=len(langs)).tolist())))
                if size > COUNTED_AT_ONCE:
                    yield summed()
                    size = 0
        if held:
            yield summed()
        key = np.array([_hash(lang) for lang in total], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(list(total.values()), pa.int64())], names=["key", "n"])

    return docs.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _bit_table(counts: DataFrame) -> np.ndarray:
    """A bit for each key, as 64-bit groups; rows that come to the driver are PAIR_BITS / 64 at most."""
    place = F.col("key").bitwiseAND(PAIR_BITS - 1)
    groups = counts.groupBy(F.shiftright(place, 6).alias("i")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
    table, found = np.zeros(PAIR_BITS // 64, np.int64), groups.toArrow()
    table[found.column("i").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def _edges(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Edges and shorter phrases at the end of pieces, with their counts; and the texts of their words.

    Rows hold either the words w1 to w5, 0 where there is none, and n, or the hash w1 of a word, its language
    and its text, with the hash w2 of the language. An edge or word can have several rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    names = [*_WORDS, "n", "lang", "word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held, size, told = shared.value, [], 0, set()

        def summed() -> pa.RecordBatch:
            rows = [np.concatenate(column) for column in zip(*held)]
            key = rows[0]
            for column in rows[1:]:
                key = _pair(key, column)
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            held.clear()
            none = pa.nulls(len(n), pa.string())
            return pa.RecordBatch.from_arrays([*(pa.array(c[at].view(np.int64)) for c in rows), pa.array(n), none, none], names=names)

        for batch in batches:
            for data, word, start, end, goes_on, (langs, lang) in _texts(batch):
                at = np.flatnonzero(goes_on)
                key = _pair(word[at], word[at + 1])
                slot = key & np.uint64(PAIR_BITS - 1)
                goes_on[at] = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
                at = np.flatnonzero(goes_on)
                if not len(at):
                    continue
                longer = np.append(goes_on, np.zeros(LONGEST, bool))
                rows, more = [word[at]], np.ones(len(at), bool)
                for k in range(1, LONGEST):
                    more = more & longer[at + k - 1]
                    rows.append(np.where(more, word[np.minimum(at + k, len(word) - 1)], np.uint64(0)))
                held.append(rows)
                size += len(at)
                used = np.union1d(at, at + 1)
                value, one = np.unique(word[used], return_index=True)
                new = [(v, used[i]) for v, i in zip(value.tolist(), one.tolist()) if v not in told]
                told.update(v for v, _ in new)
                if new:
                    spoken = [langs[lang[i]] for _, i in new]
                    hashes = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in ([v for v, _ in new], [_hash(x) for x in spoken])]
                    texts = [data[start[i]:end[i]].tobytes().lower().decode() for _, i in new]
                    none = [pa.nulls(len(new), pa.int64())] * (LONGEST - 1)
                    yield pa.RecordBatch.from_arrays([*hashes, *none, pa.array(spoken), pa.array(texts)], names=names)
                if size > COUNTED_AT_ONCE:
                    yield summed()
                    size = 0
        if held:
            yield summed()

    return docs.mapInArrow(run, ", ".join(f"{w} bigint" for w in [*_WORDS, "n"]) + ", lang string, word string")


def _frequent(edges: DataFrame, least: int) -> DataFrame:
    """(path, n): all phrases of two words or more that occur ``least`` times, as arrays of word hashes.

    Edges are dealt out in the order of their words, so those that leave a node stand together, wherever a hot
    node is cut. A phrase's flow is then the sum over a stretch of rows. Only sums that may go on in another
    batch, and those that are large enough, are handed on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            words, n = [batch.column(k).to_numpy() for k in range(LONGEST)], batch.column(LONGEST).to_numpy()
            new = np.append(True, words[0][1:] != words[0][:-1])
            for size in range(2, LONGEST + 1):
                new[1:] |= words[size - 1][1:] != words[size - 1][:-1]
                at = np.flatnonzero(new)
                flow = np.add.reduceat(n, at)
                open_ = np.isin(np.arange(len(at)), (0, len(at) - 1))
                kept = (words[size - 1][at] != 0) & ((flow >= least) | open_)
                rows = np.stack([word[at[kept]] for word in words[:size]], 1)
                path = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([path, pa.array(flow[kept])], names=["path", "n"])

    flows = edges.repartitionByRange(*_WORDS).sortWithinPartitions(*_WORDS).mapInArrow(run, "path array<bigint>, n bigint")
    return flows.groupBy("path").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _compacted(paths: DataFrame) -> DataFrame:
    """The paths without those whose whole flow a longer one carries."""
    size = F.size("path")
    longer = paths.filter(size > 2)
    inner = longer.select(F.slice("path", F.lit(1), size - 1).alias("path"), "n").union(longer.select(F.slice("path", F.lit(2), size - 1), "n"))
    return paths.join(inner, ["path", "n"], "left_anti")


def _scored(paths: DataFrame, parts: DataFrame, langs: DataFrame) -> DataFrame:
    """(path, lang, a, l, r, n, score) for each path: its worst cut, the earliest of equal ones."""
    cuts = paths.select("path", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("path") - 1)).alias("cut"))
    cuts = cuts.select("path", "a", "cut", F.slice("path", F.lit(1), F.col("cut")).alias("left"), F.slice("path", F.col("cut") + 1, F.size("path")).alias("right"))
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
    cuts = cuts.join(langs, F.col("path")[0] == F.col("w1"))
    exact: dict[str, Column] = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumns({"above": exact["a"] * exact["n"], "below": exact["l"] * exact["r"]})
    worst = F.struct(F.expr("(1000 * above) div below").alias("score"), "cut", "l", "r")
    best = cuts.groupBy("path", "a", "lang", "n").agg(F.min(worst).alias("worst"))
    return best.select("path", "lang", "a", "worst.l", "worst.r", "n", "worst.score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to five words of each language.

    A phrase occurs ``a`` times, ``least`` or more, within pieces of texts; its language has ``n`` words. Cut
    in two, its parts occur ``l`` and ``r`` times, and it scores floor(1000 * a * n / (l * r)); the cut of
    the lowest score counts. A phrase that only occurs within a longer one of up to five words is left
    out. Equal scores are ranked by ``a``, then by the phrase. A-Z are read as a-z. Null and empty texts
    hold no words, and texts without a language form the language ``und``. Repeated rows count each time.
    A language without such phrases has no row.
    """
    docs = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = _counts(docs, least).checkpoint()
    path = work_path(docs.sparkSession, "phrases", new_run_id())
    _edges(docs, _bit_table(counts)).write.parquet(path)
    edges = docs.sparkSession.read.parquet(path)
    words = edges.filter("word is not null").groupBy("w1", "w2").agg(F.first("lang").alias("lang"), F.first("word").alias("word")).checkpoint()
    paths = _frequent(edges.filter("word is null").select(*_WORDS, "n"), least).checkpoint()
    parts = paths.union(words.join(counts, words["w1"] == counts["key"]).select(F.array("w1"), "n"))
    langs = words.join(counts, words["w2"] == counts["key"]).select("w1", "lang", "n")
    order = [F.desc("score"), F.desc("a")]
    ranked = _scored(_compacted(paths), parts, langs).withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
    ranked = ranked.filter(F.col("place") <= top)  # ties are all kept until their phrases are known
    spelled = ranked.select("path", F.posexplode("path").alias("k", "w1")).join(words.select("w1", "word"), "w1")
    spelled = spelled.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("k", "word"))).alias("spelled"))
    ranked = ranked.join(spelled, "path").withColumn("phrase", F.array_join("spelled.word", " "))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("bigint"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
