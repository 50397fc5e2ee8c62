"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that adds to them.

The patterns find assigned passwords and tokens, cloud access keys and long hexadecimal strings. The
field tags the pieces of every run of key characters that may be a key as the beginning, inside or
outside of a secret, from their shape, the neighbouring words and features of the file; the best tags
of a run are decoded by the Viterbi algorithm. A run may be a key if it holds a digit, or has six letters
or more and mixes upper and lower case inside or follows an equals sign, a colon or a quote. Other runs
are words, outside by definition, and what separates two runs is outside too, so decoding run by run gives the best tags of the whole text.

The field is trained here: on labelled lines with keys of many names and shapes and with look-alikes that are no
secrets, and on what the patterns find in bounded stretches of a sample of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm import chain_field
from basketlens.llm.secret_examples import labelled_lines

# Sampled documents, of those that mention a keyword and of all, on which the field is trained.
SAMPLE_DOCUMENTS = 2_000
# Characters of each sampled document that the training sees; scans always see whole texts.
SAMPLE_CHARACTERS = 2_000
KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z+/_.=-]*+[0-9][A-Za-z0-9+/_.=-]*+")
# Runs without a digit: with upper and lower case mixed or a value assigned inside, and those that are a value.
_MIXED = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]{6})[A-Za-z+/_.=-]*?(?:[a-z][A-Z]|[A-Z]{2}[a-z]|=[A-Za-z])[A-Za-z+/_.=-]*+(?![0-9])")
_VALUE = re.compile(r"""(?:[:=]\s*+["']?|["'])(?<![A-Za-z0-9+/_.-])([A-Za-z+/_.=-]{6,}+)(?![0-9])""")
_ASSIGNED = re.compile(r"[^=]+(?:=+(?![A-Za-z0-9])[^=]*)*")  # name=value counts as two runs
_PIECE = re.compile(r"[A-Za-z0-9]+")
_TURN = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
_WORD = re.compile(r"\w+")

_ROOM = 1 << 14
_OUT, _BEGIN, _INSIDE = range(3)
_TRAINED_PIECES = 32  # of a run, in training only

_SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("value_start", T.LongType())]))
Span = tuple[int, int, str, int]  # start, end, kind, start of the secret itself


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find: leftmost matches of each kind that don't overlap, if long enough."""
    spans: list[Span] = []
    low = text.lower()
    if any(word in low for word in _KEYWORDS):
        spans += [(m.start(), m.end(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access", m.start()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex", m.start()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _file_features(text: str, runs: int) -> tuple[str, str]:
    return f"runs{min(runs, 8)}", f"assigns{min(text.count('='), 8)}"


def _features(text: str, start: int, end: int, run: tuple[int, int], file: tuple[str, str]) -> list[int]:
    piece = text[start:end]
    left = text[max(0, run[0] - 40):run[0]]
    before = [w.lower() for w in _WORD.findall(left)[-2:]]
    name = before[-1].rsplit("_", 1) if before else [""]
    after = _WORD.findall(text, run[1], run[1] + 20)[:1]
    digits, size = sum(c.isdigit() for c in piece), run[1] - run[0]
    turns = len(_TURN.findall(piece))
    names = (
        f"length{min(len(piece), 40) // 4}", f"run{min(size, 64) // 8}",
        f"case{piece.upper() != piece}{piece.lower() != piece}{digits > 0}", f"digits{10 * digits // len(piece)}",
        f"hex{not piece.strip('0123456789abcdef')}{len(piece) > 15}", f"kinds{min(len(set(piece)), 16)}",
        f"left{text[start - 1:start]}", f"right{text[end:end + 1]}",
        f"turns{min(turns, 9)}", f"rate{10 * turns // len(piece)}{len(piece) > 9}", f"sign{left.rstrip(chr(34) + chr(39) + ' ')[-1:]}{min(size, 12) // 6}",
        f"word{before[-1] if before else ''}", f"word2{before[0] if len(before) > 1 else ''}", f"name{name[-1]}{min(size, 12) // 6}",
        f"next{after[0].lower() if after else ''}", *file,
    )
    return [zlib.crc32(name.encode()) % _ROOM for name in names]


def _pieces(text: str) -> tuple[list[tuple[int, int]], list[int], list[list[int]]]:
    """Spans of all pieces, the number of pieces in each run, and each piece's features."""
    runs = [m.span() for m in _RUN.finditer(text)] + [m.span() for m in _MIXED.finditer(text)]
    taken = {end for _, end in runs}
    runs = sorted(runs + [m.span(1) for m in _VALUE.finditer(text) if m.end() not in taken])
    runs = [part.span() for run in runs for part in _ASSIGNED.finditer(text, *run)]
    file = _file_features(text, len(runs)) if runs else ("", "")
    spans, counts, features = [], [], []
    for run in runs:
        own = [m.span() for m in _PIECE.finditer(text, *run)]
        if not own:
            continue
        spans += own
        counts.append(len(own))
        features += [_features(text, *span, run, file) for span in own]
    return spans, counts, features


@dataclass(frozen=True)
class Tagger:
    """The trained field; its tags are outside, begin and inside."""

    field: chain_field.Field

    def _tags(self, counts: list[int], features: list[list[int]]) -> list[int]:
        return chain_field.decode(self.field, np.array(counts), np.array(features)).tolist() if features else []

    def spans(self, text: str) -> list[Span]:
        """All secrets of a text: those of the patterns, and tagged ones that these don't cover."""
        found = pattern_spans(text)
        pieces, counts, features = _pieces(text)
        tagged: list[list[int]] = []
        for (start, end), tag in zip(pieces, self._tags(counts, features)):
            if tag == _BEGIN:
                tagged.append([start, end])
            elif tag == _INSIDE:
                tagged[-1][1] = end
        new = [(a, b, "tagged", a) for a, b in tagged if not any(s < b and a < e for s, e, _, _ in found)]
        return sorted(found + new, key=lambda s: (s[0], KINDS.index(s[2])))


def train(texts: Iterable[str], labelled: Iterable[tuple[str, list[tuple[int, int]]]] = ()) -> Tagger:
    """A tagger that maximises the likelihood of the patterns' findings in ``texts``, and of the ``labelled`` secrets.

    ``labelled`` holds texts with the places of all their secrets. Without any text, the tagger finds nothing.
    """
    counts, features, truth = [], [], []
    known = [(text, [(s[3], s[1]) for s in pattern_spans(text)]) for text in texts]
    for text, values in [*known, *labelled]:
        pieces, own, feats = _pieces(text)
        place = 0
        for n in own:
            last = None
            for k in range(place, place + min(n, _TRAINED_PIECES)):
                value = next((v for v in values if v[0] <= pieces[k][0] and pieces[k][1] <= v[1]), None)
                truth.append(_OUT if value is None else _INSIDE if value == last else _BEGIN)
                features.append(feats[k])
                last = value
            counts.append(min(n, _TRAINED_PIECES))
            place += n
    return Tagger(chain_field.fit(np.array(counts, int), np.array(features), np.array(truth, int), 1, _ROOM))


def fit(docs: DataFrame, text_col: str = "text", documents: int = SAMPLE_DOCUMENTS) -> Tagger:
    """A tagger trained on the labelled lines, about ``documents`` texts that mention a keyword and as many of all texts.

    Rows are drawn independently, so the numbers hold on average. Of each drawn text SAMPLE_CHARACTERS reach the
    driver, from shortly before its first keyword or from a random place.
    """
    low = F.lower(text_col)
    places = [F.locate(word, low) for word in (*_KEYWORDS, "akia")]
    first = F.array_min(F.filter(F.array(*places), lambda at: at > 0))
    hinted = F.coalesce(first > 0, F.lit(False))
    known, total = docs.select(F.count_if(hinted), F.count(text_col)).first()
    drawn = (F.rand(1) < documents / max(total, 1)) | (F.rand(2) < documents / max(known, 1)) & hinted
    start = F.coalesce(first - SAMPLE_CHARACTERS // 4, F.rand(3) * (F.length(text_col) - SAMPLE_CHARACTERS)).cast("int")
    part = F.substring(F.col(text_col), F.greatest(start, F.lit(1)), F.lit(SAMPLE_CHARACTERS))
    return train([r[0] for r in docs.filter(drawn & F.col(text_col).isNotNull()).select(part).collect()], labelled_lines())


def find(docs: DataFrame, tagger: Tagger, text_col: str = "text", secrets_col: str = "secrets",
         clean_col: str | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets of each whole text, in order, as an array of (start, end, kind, value_start).

    Positions count code points from 0, ends excluded. With ``clean_col`` the text without its secrets,
    each replaced by ``mark``, is added too (it may replace the text column itself). A null text has no
    secrets and stays null. Existing columns of these names are replaced; rows are neither dropped nor joined.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger.field)
    place = docs.columns.index(text_col)
    kept = [i for i, name in enumerate(docs.columns) if name not in (secrets_col, clean_col)]
    schema = T.StructType([docs.schema.fields[i] for i in kept] + [T.StructField(secrets_col, _SPANS)])
    if clean_col:
        schema = T.StructType([*schema.fields, T.StructField(clean_col, T.StringType())])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value_start", pa.int64())]))
    names = [f.name for f in schema.fields]

    def without(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for start, end in sorted((s[3], s[1]) for s in spans):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tagger(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = part.column(place).to_pylist()
                spans = [own.spans(t) if t else [] for t in texts]
                new = [pa.array([[dict(zip(("start", "end", "kind", "value_start"), s)) for s in one] for one in spans], kind)]
                if clean_col:
                    new.append(pa.array([without(t, s) if s else t for t, s in zip(texts, spans)], pa.string()))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *new], names=names)

    return docs.mapInArrow(run, schema)
