"""Byte-level BPE: encode whole texts to token ids by a public rank file, and decode ids to bytes.

A text is split by a pattern, and each piece is looked up in two tiers. A minimal perfect hash of
the vocabulary, evaluated for all new pieces of a batch at once, resolves pieces that are tokens. The
others are merged on a linked list of their bytes, with a heap that yields the pair of lowest rank,
so a piece of n bytes costs n log n at most. A worker remembers the pieces it has resolved; of a fixed
number it keeps those used most. The rank file is read by the caller's process and broadcast: its size is that of the
vocabulary, whatever the corpus.
"""

from __future__ import annotations

import base64
import gc
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.word_hashes import mix

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 1_000_000
SLICE_CHARS = 1 << 20
PLACE = (1 << 32) - 1
NO_PAIR = 1 << 62


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys: each key gets its own slot in 0..n-1.

    Keys are thrown into a bit table; those that fall alone keep their bit, the rest go on to the
    next table. A key's slot is the number of kept bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, before, left, level = [], 0, keys, 0
        while len(left):
            at = self._place(left, level, 2 * len(left) + 1)
            alone = np.bincount(at, minlength=2 * len(left) + 1) == 1
            self.levels.append((alone, before + np.cumsum(alone) - 1))
            before, left, level = before + int(alone.sum()), left[~alone[at]], level + 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, room: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(room)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys; -1, or any slot, for a key that isn't in the table."""
        out, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            at = self._place(keys[open_], level, len(alone))
            hit = alone[at]
            out[open_[hit]] = rank[at[hit]]
            open_ = open_[~hit]
        return out


def _byte_hashes(pieces: list[bytes]) -> np.ndarray:
    """64-bit hashes of byte strings, the empty one excluded."""
    data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint64)
    length = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begin = np.cumsum(length) - length
    place = (np.arange(len(data)) - np.repeat(begin, length)).astype(np.uint64)
    return np.add.reduceat(mix(data + (place << np.uint64(8)) + np.uint64(1)), begin)


class Codec:
    """Encoder and decoder of one rank file (lines of a base64 token and its id)."""

    def __init__(self, rank_file: bytes):
        self.rank = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.order = {token: rank << 32 for token, rank in self.rank.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        tokens = list(self.rank)
        keys = _byte_hashes(tokens)
        self.table = PerfectHash(keys)
        self.in_slot: list[bytes] = [b""] * len(tokens)
        self.id_in_slot = [0] * len(tokens)
        for slot, token in zip(self.table.slots(keys).tolist(), tokens):
            self.in_slot[slot], self.id_in_slot[slot] = token, self.rank[token]
        by_rank = [b""] * (max(self.rank.values()) + 1)
        for token, rank in self.rank.items():
            by_rank[rank] = token
        self.bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self.bytes_at = np.concatenate([[0], np.cumsum([len(token) for token in by_rank])])
        # Pieces met before, and where their ids lie in ``ids``; how often each was used.
        self.known: dict[str, int] = {}
        self.ids, self.begin, self.used = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def keep_used(self) -> None:
        """Forget the half of the known pieces that was used least."""
        kept = np.sort(np.argsort(-self.used, kind="stable")[:REMEMBERED_PIECES // 2])
        pieces, length = list(self.known), np.diff(self.begin)[kept]
        self.known = {pieces[i]: k for k, i in enumerate(kept.tolist())}
        begin = np.concatenate([[0], np.cumsum(length)])
        self.ids = self.ids[np.arange(begin[-1]) + np.repeat(self.begin[kept] - begin[:-1], length)]
        self.begin, self.used = begin, self.used[kept] // 2

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece: the adjacent pair of lowest rank, the leftmost first, is joined until none is left.

        A pair is a single number in the heap: its rank above, and the place of its first byte below.
        """
        n, order = len(piece), self.order.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [order(piece[i:i + 2], NO_PAIR) + i for i in range(n - 1)]
        heap = [p for p in pair if p < NO_PAIR]
        pair += (NO_PAIR, NO_PAIR)
        heapify(heap)
        while heap:
            best = heappop(heap)
            i = best & PLACE
            if pair[i] != best:
                continue
            gone = after[i]
            after[i] = end = after[gone]
            pair[gone] = NO_PAIR
            if end < n:
                before[end] = i
                pair[i] = new = order(piece[i:after[end]], NO_PAIR) + i
                if new < NO_PAIR:
                    heappush(heap, new)
            else:
                pair[i] = NO_PAIR
            if i:
                left = before[i]
                pair[left] = new = order(piece[left:end], NO_PAIR) + left
                if new < NO_PAIR:
                    heappush(heap, new)
        out, i = [], 0
        while i < n:
            out.append(self.rank[piece[i:after[i]]])
            i = after[i]
        return out

    def learn(self, pieces: list[str]) -> None:
        """Resolve new pieces and remember them."""
        raw = [p.encode() for p in pieces]
        slots = self.table.slots(_byte_hashes(raw)).tolist()
        found = [[self.id_in_slot[s]] if s >= 0 and self.in_slot[s] == b else self.merge(b) for s, b in zip(slots, raw)]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        length = np.fromiter(map(len, found), np.int64, len(found))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(length)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, length.sum())])
        self.used = np.append(self.used, np.zeros(len(pieces), np.int64))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, where each text's ids begin, and the end)."""
        split = list(map(self.split, texts))
        pieces = list(chain.from_iterable(split))
        at = list(map(self.known.get, pieces))
        if None in at:
            if len(self.known) > REMEMBERED_PIECES:
                self.keep_used()
            self.learn(list(set(pieces).difference(self.known)))
            at = list(map(self.known.__getitem__, pieces))
        at = np.array(at, np.int64)
        self.used += np.bincount(at, minlength=len(self.used))
        length = self.begin[at + 1] - self.begin[at]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.begin[at] - total[:-1], length)]
        return ids, total[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """The bytes of texts, whose ids begin at the places ``at`` (and the end)."""
        length = self.bytes_at[ids + 1] - self.bytes_at[ids]
        total = np.concatenate([[0], np.cumsum(length)])
        data = self.bytes[np.arange(total[-1]) + np.repeat(self.bytes_at[ids] - total[:-1], length)]
        offsets = pa.py_buffer(total[at].astype(np.int64))
        return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, offsets, pa.py_buffer(data)]).cast(pa.binary())


_codecs: dict[int, Codec] = {}


def _codec(rank_file: bytes) -> Codec:
    """The worker's codec for a rank file, kept between tasks."""
    key = hash(rank_file)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(rank_file)
    return _codecs[key]


def _shared(df: DataFrame, rank_path: str):
    with open(rank_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _id_lists(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids, pa.int32()))


def encode(docs: DataFrame, rank_path: str, text_col: str = "text", tokens_col: str = "tokens",
           decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text added as ``tokens_col`` (an array of ints).

    With ``decoded_col`` the bytes that the ids decode to are added too, to check them in the same pass.
    Special tokens have no meaning: their strings are ordinary text. A null or empty text gives an
    empty array. Rows are neither dropped nor joined, and an existing column ``tokens_col`` is replaced.
    """
    ranks = _shared(docs, rank_path)
    docs = docs.drop(tokens_col, *([decoded_col] if decoded_col else []))
    place = docs.columns.index(text_col)
    new = [T.StructField(tokens_col, T.ArrayType(T.IntegerType()))]
    new += [T.StructField(decoded_col, T.BinaryType())] if decoded_col else []
    schema = T.StructType([*docs.schema.fields, *new])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        gc.disable()  # the many small lists of pieces hold no cycles, and looking for some takes a tenth of the time
        try:
            yield from encoded(codec, batches)
        finally:
            gc.enable()

    def encoded(codec: Codec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(place).to_pylist()]
            first = 0
            while first < len(texts):
                last, room = first + 1, SLICE_CHARS - len(texts[first])
                while last < len(texts) and room > 0:
                    room -= len(texts[last])
                    last += 1
                part = batch.slice(first, last - first)
                ids, at = codec.encode(texts[first:last])
                added = [_id_lists(ids, at)]
                if decoded_col:
                    added.append(codec.decode(ids, at))
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=names)
                first = last

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, rank_path: str, tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids of ``tokens_col`` stand for, as ``bytes_col``.

    Null or no ids give no bytes; an id outside the vocabulary is an error.
    """
    ranks = _shared(docs, rank_path)
    docs = docs.drop(bytes_col)
    place = docs.columns.index(tokens_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                lists = [np.array(x or (), np.int64) for x in part.column(place).to_pylist()]
                texts = codec.decode(np.concatenate(lists), np.cumsum([0, *map(len, lists)]))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*batch.schema.names, bytes_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(bytes_col, T.BinaryType())]))


def joined_ids(tokens: Column) -> Column:
    """The ids as decimal numbers, joined by commas."""
    return F.array_join(tokens.cast("array<string>"), ",")
