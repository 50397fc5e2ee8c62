"""Personal data in texts: fixed patterns, and a linear-chain conditional random field that adds to them.

The patterns find e-mail and IP addresses, payment cards and international phone numbers. The field tags
names, postal addresses, further numbers of a person (phone, bank account, passport, social security) and
dates of birth. It is trained from a small labelled table and decoded by the Viterbi algorithm, in numpy,
for a batch of texts at once.

Tokens are runs of letters and digits. Their features are the shapes of a token and its neighbours, the
characters that part them, and those neighbouring words that the labelled table knows. Only tokens with a
digit or a capital letter at the beginning, and short words between two such tokens, can be personal; the
rest is outside by definition. So the chains are the runs of such tokens that stand close together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketlens.llm import chain_field, word_hashes
from basketlens.llm.personal_examples import KINDS

PATTERNS = ("email", "ip", "card", "phone")
# Sentences of the labelled table; more are an error, as the tagger is trained by the calling process.
MOST_EXAMPLES = 20_000

# A name that no address follows is passed over as a whole, so a text takes linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())]))
Span = tuple[int, int, str]

_UPPER, _LOWER, _DIGIT, _OTHER = range(4)
_CLASS = np.full(256, -1, np.int8)
_CLASS[128:] = _OTHER
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58] = _UPPER, _LOWER, _DIGIT
_TOKENS_ONLY = np.where(_CLASS < 0, 0x20, np.arange(256)).astype(np.uint8)
# Characters between tokens are told apart in these groups; 0 is for the edge of a text and all others.
_GAPS = np.zeros(256, np.int64)
for _group, _signs in enumerate(("\x20", "\n\r", "\t", ":", ".", ",", "-", "/", "()", "@", "=", "\"'", ";", "+", "!?", "#|*$%&"), 1):
    _GAPS[list(_signs.encode())] = _group
_SHAPES, _LENGTHS, _GROUPS = 16 * 2, 12, 17
_PARTICLE = 5  # letters of a lower-case word that can stand within a name or street


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find: by kind, leftmost matches that don't overlap and pass the kind's check."""
    spans = []
    if "@" in text:
        spans += [(m.start(), m.end(), "email") for m in _EMAIL.finditer(text) if m[1]]
    spans += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 12 and 13 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    if "+" in text:
        spans += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts that can be personal, in chains."""

    start: np.ndarray  # in code points of the text
    end: np.ndarray
    text: np.ndarray
    bracket: np.ndarray  # whether an opening bracket stands right before
    counts: np.ndarray  # tokens in each chain
    features: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> Tokens:
    """Candidate tokens with their features; ``known`` holds the sorted hashes of words that have features of their own."""
    word, start, end, first = word_hashes.words(_TOKENS_ONLY[data], offsets)
    n = len(word)
    if not n:
        none = np.zeros(0, np.int64)
        return Tokens(*[none] * 5, np.zeros((0, 1), np.int64))
    kind = _CLASS[data]
    upper, digits = (np.concatenate([[0], np.cumsum(kind == k, dtype=np.int32)]) for k in (_UPPER, _DIGIT))
    capital = (kind[start] == _UPPER) | (data[start] == 0xC3) & (data[np.minimum(start + 1, len(data) - 1)] < 0x9F)
    length, n_digits = end - start, digits[end] - digits[start]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    same = text[1:] == text[:-1]
    # From a token to the next one: near if at most two characters other than line ends lie between.
    lines = np.concatenate([[0], np.cumsum((data == 0x0A) | (data == 0x0D), dtype=np.int32)])
    near = np.append(same & (start[1:] - end[:-1] <= 2) & (lines[start[1:]] == lines[end[:-1]]), False)
    able = capital | (n_digits > 0)
    before = np.append(False, able[:-1] & near[:-1])
    able |= before & np.append(able[1:], False) & near & (length <= _PARTICLE)
    at = np.flatnonzero(able)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Tokens(*[none] * 5, np.zeros((0, 1), np.int64))
    joined = np.append(False, near[at[:-1]] & (np.diff(at) == 1))
    begin = np.flatnonzero(~joined)

    shape = capital + 2 * (upper[end] - upper[start] > capital) + 4 * (n_digits > 0) + 8 * (n_digits == length) + 16 * (length > 2)
    known_at = np.minimum(np.searchsorted(known, word), len(known) - 1) if len(known) else np.zeros(n, np.int64)
    name = np.where(known[known_at] == word, known_at + 1, 0) if len(known) else known_at
    back, ahead = np.append(0, same), np.append(same, 0)

    def near_by(values: np.ndarray, step: int) -> np.ndarray:
        """The value of the token ``step`` further on, if it is of the same text; else the one after the largest."""
        there = np.clip(at + step, 0, n - 1)
        return np.where((text[there] == text[at]) & (there == at + step), values[there], values.max(initial=0) + 1 if values is shape else len(known) + 1)

    gap_before = np.where(back[at] | (start[at] > offsets[text[at]]), _GAPS[data[np.maximum(start[at] - 1, 0)]], 0)
    gap_opens = np.where(back[at], _GAPS[data[end[np.maximum(at - 1, 0)]]], 0)
    gap_after = np.where(ahead[at] | (end[at] < offsets[text[at] + 1]), _GAPS[data[np.minimum(end[at], len(data) - 1)]], 0)
    like = np.append(False, same & (word[1:] == word[:-1]))
    again = like[at] + 2 * np.append(like[1:], False)[at]
    words, own = len(known) + 2, shape[at] * _LENGTHS + np.minimum(length[at], _LENGTHS) - 1
    parts = [(own, _SHAPES * _LENGTHS), (shape[at], _SHAPES), (near_by(np.minimum(shape, _SHAPES - 1), -1), _SHAPES + 1),
             (near_by(np.minimum(shape, _SHAPES - 1), 1), _SHAPES + 1), (name[at], words), (near_by(name, -1), words), (near_by(name, -2), words),
             (near_by(name, -3), words), (near_by(name, 1), words), (gap_before, _GROUPS), (gap_opens, _GROUPS), (gap_after, _GROUPS), (again, 4)]
    room = np.cumsum([0] + [size for _, size in parts])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    zero = points[offsets[text[at]]]
    return Tokens(points[start[at]] - zero, points[end[at]] - zero, text[at],
                  gap_before == _GAPS[ord("(")], np.diff(np.append(begin, len(at))),
                  np.stack([value + base for (value, _), base in zip(parts, room)], 1))


def _room(known: int) -> int:
    return _SHAPES * (_LENGTHS + 3) + 2 + 5 * (known + 2) + 3 * _GROUPS + 4


@dataclass(frozen=True)
class Tagger:
    """The trained field and the words it knows."""

    field: chain_field.Field
    known: np.ndarray

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, start, end, kind's place in KINDS) of the tagged spans of some texts."""
        tokens = _tokens(data, offsets, self.known)
        tag = chain_field.decode(self.field, tokens.counts, tokens.features)
        begin = np.flatnonzero(tag % 2 == 1)
        goes_on = np.append((tag > 0) & (tag % 2 == 0), False)
        stops = np.flatnonzero(~goes_on)
        last = stops[np.searchsorted(stops, begin + 1)] - 1
        kind = tag[begin] // 2
        bracket = tokens.bracket[begin] & (kind == KINDS.index("number"))  # as in (555) 0100
        return tokens.text[begin], tokens.start[begin] - bracket, tokens.end[last], kind


def _word_hashes_of(texts: list[str]) -> np.ndarray:
    return np.concatenate([word_hashes.words(_TOKENS_ONLY[data], offsets)[0] for _, data, offsets in word_hashes.text_slices(pa.array(texts, pa.string()))])


def fit(labelled: DataFrame, rare: int = 8) -> Tagger:
    """A tagger trained from ``labelled`` (text, spans of start, end and kind), of at most MOST_EXAMPLES rows.

    Kinds are those of KINDS. Words that occur fewer than ``rare`` times have no features of their own.
    Null texts are passed over; an empty table gives a tagger that finds nothing.
    """
    rows = [r for r in labelled.select("text", "spans").limit(MOST_EXAMPLES + 1).collect() if r.text]
    if len(rows) > MOST_EXAMPLES:
        raise ValueError(f"the labelled table has more than {MOST_EXAMPLES} rows")
    if not rows:
        none = np.zeros(0, np.int64)
        return Tagger(chain_field.fit(none, np.zeros((0, 1), np.int64), none, len(KINDS), _room(0)), np.zeros(0, np.uint64))
    texts = [r.text for r in rows]
    word, count = np.unique(_word_hashes_of(texts), return_counts=True)
    known = word[count >= rare]
    counts, features, truth = [], [], []
    for row, data, offsets in word_hashes.text_slices(pa.array(texts, pa.string())):
        tokens = _tokens(data, offsets, known)
        inside = np.zeros(len(tokens.text), np.int64)
        bound = np.searchsorted(tokens.text, np.arange(len(offsets)))
        for k in range(len(offsets) - 1):
            for start, end, kind in rows[row + k].spans or ():
                a, b = bound[k] + np.searchsorted(tokens.start[bound[k]:bound[k + 1]], [start, end])
                inside[a:b], tag = 2 * KINDS.index(kind) + 2, 2 * KINDS.index(kind) + 1
                inside[a:a + 1][:b - a] = tag
        # A chain can't open with the rest of a span.
        opens = (np.cumsum(tokens.counts) - tokens.counts)
        torn = (inside[opens] > 0) & (inside[opens] % 2 == 0)
        inside[opens[torn]] -= 1
        counts.append(tokens.counts)
        features.append(tokens.features)
        truth.append(inside)
    return Tagger(chain_field.fit(*map(np.concatenate, (counts, features, truth)), len(KINDS), _room(len(known))), known)


def find(docs: DataFrame, tagger: Tagger, text_col: str = "text", found_col: str = "personal", clean_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data of each whole text as an array of (start, end, kind).

    Positions count code points from 0, ends excluded. Spans are ordered by kind, those of PATTERNS before
    those of KINDS, then by start; tagged spans that touch one of a pattern are left out. With ``clean_col``
    the text is added with each span replaced by its kind in brackets (it may replace the text column
    itself). Null and empty texts hold nothing, and null stays null. Existing columns of these names are
    replaced; rows are neither dropped nor joined.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tagger.field.weights.astype(np.float32), tagger.field.steps.astype(np.float32), tagger.known))
    place = docs.columns.index(text_col)
    kept = [i for i, name in enumerate(docs.columns) if name not in (found_col, clean_col)]
    schema = T.StructType([docs.schema.fields[i] for i in kept] + [T.StructField(found_col, _SPANS)])
    if clean_col:
        schema = T.StructType([*schema.fields, T.StructField(clean_col, T.StringType())])
    names = [f.name for f in schema.fields]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def without(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for start, end, name in sorted(spans):
            if start >= at:
                parts += [text[at:start], f"[{name}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, steps, known = shared.value
        own = Tagger(chain_field.Field(weights, steps), known)
        for batch in batches:
            for row, data, offsets in word_hashes.text_slices(batch.column(place)):
                part = batch.slice(row, len(offsets) - 1)
                texts = part.column(place).to_pylist()
                spans = [pattern_spans(t) if t else [] for t in texts]
                fixed = [len(one) for one in spans]
                tagged = sorted(zip(*(x.tolist() for x in own.spans(data, offsets))), key=lambda s: (s[0], s[3], s[1]))
                for text, start, end, k in tagged:
                    if not any(a < end and start < b for a, b, _ in spans[text][:fixed[text]]):
                        spans[text].append((start, end, KINDS[k]))
                new = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in one] for one in spans], kind)]
                if clean_col:
                    new.append(pa.array([without(t, s) if s else t for t, s in zip(texts, spans)], pa.string()))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *new], names=names)

    return docs.mapInArrow(run, schema)
