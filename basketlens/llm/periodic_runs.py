"""Passages that repeat themselves: runs of words with a period, found in whole texts and cut to their first turn.

A run is a stretch in which words one period apart are equal, at least three periods and a stated number of
words long, that can't be extended. Each of its words stands in it three times or more. So a word that is
rarer than that within a segment of a text belongs to no run there, and splits the segment. The parts are
split again by the words that are rare within them, until nothing changes. Ordinary prose falls apart
after a round or two, and only segments that repeat themselves are left.

These are scanned by lag for blocks of 1, 2, 4, 8... words. Within a run, a block no shorter than the
period occurs next exactly one period later. The stretches in which that distance stays the same are
therefore the runs, each found for one block length only, in time near linear in the segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketlens.llm import word_hashes

# Periods that a run holds at least.
TURNS = 3
# A segment that loses less than this share of its words to a split is scanned as it is, which bounds the rounds.
LEAST_LOSS = 1 / 16

_RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes.words``, but with small numbers for the words, which differ for capital letters too."""
    value, start, end, first = word_hashes.words(data, offsets)
    capital = (data >= 65) & (data <= 90)
    cased = word_hashes.words(np.where(capital, np.uint8(1), data), offsets)[0]
    return np.unique(word_hashes.mix(value ^ (cased >> np.uint64(1))), return_inverse=True)[1], start, end, first


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place within the segments, and its segment."""
    size = end - begin
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size), np.repeat(np.arange(len(size)), size)


def repetitive_segments(word: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end) of the segments of at least ``least`` words left after splitting at words that are rare in them."""
    begin, end, done = first[:-1], first[1:], []
    kinds = int(word.max(initial=0)) + 1
    while True:
        long = end - begin >= least
        begin, end = begin[long], end[long]
        if not len(begin):
            break
        place, segment = _spread(begin, end)
        _, which, count = np.unique(segment * kinds + word[place], return_inverse=True, return_counts=True)
        rare = count[which] < TURNS
        stable = np.bincount(segment, rare) <= LEAST_LOSS * (end - begin)
        done.append((begin[stable], end[stable]))
        rest = ~rare & ~stable[segment]
        place, segment = place[rest], segment[rest]
        edge = np.flatnonzero((np.diff(place) > 1) | (np.diff(segment) > 0))
        begin = place[np.append(0, edge + 1)] if len(place) else place
        end = place[np.append(edge, len(place) - 1)] + 1 if len(place) else place
    return tuple(map(np.concatenate, zip(*done))) if done else (np.zeros(0, np.int64),) * 2


def scan_lags(word: np.ndarray, begin: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run within the segments."""
    place, segment = _spread(begin, end)
    left, size = end[segment] - place, (end - begin)[segment]
    at, block, found = np.arange(len(place)), 1, []
    block_id = np.unique(segment * (int(word.max(initial=0)) + 1) + word[place], return_inverse=True)[1]
    while len(at):
        order = at[np.argsort(block_id[at], kind="stable")]
        again = block_id[order[1:]] == block_id[order[:-1]]
        lag = np.zeros(len(place), np.int64)
        lag[order[:-1][again]] = (order[1:] - order[:-1])[again]
        lag[(lag <= block // 2) | (lag > block)] = 0
        edge = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        start, stop = edge[:-1], edge[1:]
        period = lag[start]
        length = stop - start - 1 + block + period
        run = (period > 0) & (length >= np.maximum(least, TURNS * period))
        found.append((place[start[run]], length[run], period[run]))
        at = at[(left[at] >= 2 * block) & (size[at] >= TURNS * (block + 1))]
        joined = np.full(len(place), -1)
        joined[at] = np.unique(block_id[at] * len(place) + block_id[at + block], return_inverse=True)[1]
        block_id, block = joined, 2 * block
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def find_runs(word: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of the runs of all texts, by start and period; ``first`` holds where each text begins, and the end."""
    start, length, period = scan_lags(word, *repetitive_segments(word, first, least), least)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _without_turns(data: np.ndarray, offsets: np.ndarray, words: tuple[np.ndarray, ...], runs: tuple[np.ndarray, ...]) -> pa.Array:
    """The texts without the later turns of runs, their words joined by single spaces."""
    (begin, end, first), (start, length, period) = words, runs
    cover = np.zeros(len(begin) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
    text = np.searchsorted(first, kept, "right")
    inside = np.zeros(len(data) + 1, np.int8)
    inside[begin[kept]] = 1
    inside[end[kept]] -= 1
    shown, out = np.cumsum(inside[:-1], dtype=np.int8).astype(bool), data.copy()
    gap = end[kept[:-1]][text[1:] == text[:-1]]  # a space after each kept word but a text's last one
    shown[gap], out[gap] = True, 0x20
    at = np.concatenate([[0], np.cumsum(shown)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(out[shown])]).cast(pa.string())


def collapse(docs: DataFrame, least_words: int = 24, text_col: str = "text", runs_col: str = "runs",
             collapsed_col: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each whole text, and the text with only the first period of each.

    ``runs_col`` is an array of (start, length, period), counted in words from 0 and ordered by start, then
    period; words are runs of other characters than ASCII white space, and differ by case. A word is left
    out of ``collapsed_col`` if any run holds it after its first period; the others are joined by single
    spaces. Null, empty and blank texts have no runs and give an empty text. Rows are neither dropped nor
    joined, and existing columns of these names are replaced, the text column too if it is named.
    """
    place = docs.columns.index(text_col)
    kept = [i for i, name in enumerate(docs.columns) if name not in (runs_col, collapsed_col)]
    schema = T.StructType([*(docs.schema.fields[i] for i in kept), T.StructField(runs_col, _RUNS), T.StructField(collapsed_col, T.StringType())])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in word_hashes.text_slices(batch.column(place)):
                word, begin, end, first = word_ids(data, offsets)
                runs = start, length, period = find_runs(word, first, least_words)
                bound = np.searchsorted(start, first)
                text = np.searchsorted(first, start, "right") - 1
                fields = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - first[text], length, period)], ["start", "length", "period"])
                new = [pa.ListArray.from_arrays(pa.array(bound.astype(np.int32)), fields), _without_turns(data, offsets, (begin, end, first), runs)]
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *new], names=names)

    return docs.mapInArrow(run, schema)
