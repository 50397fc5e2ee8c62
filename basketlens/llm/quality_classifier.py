"""Quality classifier trained on trusted good documents and unlabelled ones.

Positive-unlabelled learning: no document is labelled bad. A logistic model over surface measures of
the text minimises the non-negative unbiased risk: the risk on the trusted documents, weighted by
the share of good documents, plus the risk of calling unlabelled documents bad, from which the part
owed to hidden good ones is taken off, never below zero. The share of good documents (class prior)
is estimated from the scores of a first model: the smallest ratio, over score thresholds, of the
unlabelled share above the threshold to the trusted share above it.

Measures are Spark expressions over whole texts, computed once for the corpus. The model is fitted on
the driver on a bounded sample of their rows; scoring is an expression again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of measures, of each kind, that a model is fitted on (on average).
SAMPLE_ROWS = 20_000
STEPS = 1_500
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"
MEASURES = ("marks", "bars", "cries", "capitals", "digits", "repeats", "stutters", "word_length", "words", "long_words")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """Surface measures of a text that isn't null, given its array of words too."""
    n = F.greatest(F.size(words), F.lit(1))
    held = lambda sign: F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))
    return {
        "marks": sum((held(sign) for sign in "#*$%&"), F.lit(0)) / n,
        "bars": held("|") / n,
        "cries": held("!") / n,
        "capitals": F.regexp_count(text, F.lit("\\p{Lu}{2,}")) / n,
        "digits": F.regexp_count(text, F.lit("[0-9]+")) / n,
        "repeats": 1 - F.size(F.array_distinct(words)) / n,
        "stutters": F.size(F.array_remove(F.zip_with(words, F.slice(words, 2, n), lambda a, b: a == b), False)) / n,
        "word_length": F.length(text) / n / 10,
        "words": F.log1p(F.size(words)) / 10,
        "long_words": F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]{20,}")) / n,
    }


@dataclass(frozen=True)
class Model:
    """Weights of the measures, in the order of MEASURES, then of their square roots, then the constant."""

    weights: tuple[float, ...]
    prior: float

    def score(self, row: str = "measures") -> Column:
        """Probability that a text is good, from the array column ``row``."""
        n = len(MEASURES)
        terms = [w * F.col(row)[i] for i, w in enumerate(self.weights[:n])]
        terms += [w * F.sqrt(F.col(row)[i]) for i, w in enumerate(self.weights[n:2 * n])]
        return 1 / (1 + F.exp(-(sum(terms, F.lit(self.weights[-1])))))


def _design(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.sqrt(rows), np.ones((len(rows), 1))])


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk with logistic loss."""
    both = np.vstack([good, mixed])
    middle, width = both.mean(0), both.std(0) + 1e-3
    middle[-1], width[-1] = 0, 1
    good, mixed = (good - middle) / width, (mixed - middle) / width
    chance = lambda rows, w: 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
    w, speed, power = np.zeros(good.shape[1]), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, q = chance(good, w), chance(mixed, w)
        bad_risk = -np.log(1 - q + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        bad_slope = q @ mixed / len(mixed) - prior * (p @ good) / len(good)
        slope = prior * ((p - 1) @ good) / len(good) + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + 1e-4 * w
        speed, power = 0.9 * speed + 0.1 * slope, 0.999 * power + 0.001 * slope**2
        w = w - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
    w = w / width
    w[-1] -= w[:-1] @ middle[:-1]
    return w


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good rows among ``mixed``: the least ratio of shares above a score, with its error added."""
    w = _fit(good[::2], mixed[::2], 0.5)
    above, all_above = np.sort(good[1::2] @ w), np.sort(mixed[1::2] @ w)
    if not len(above) or not len(all_above):
        return 0.5
    trusted = 1 - np.arange(len(above)) / len(above)
    share = 1 - np.searchsorted(all_above, above) / len(all_above)
    slack = 1 / np.sqrt(len(above)) + 1 / np.sqrt(len(all_above))
    enough = trusted >= 0.1
    return float(np.clip(((share + slack) / trusted - slack)[enough].min(), 0.05, 0.99))


def fit(trusted: DataFrame, unlabelled: DataFrame, row: str = "measures",
        sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from rows of measures: of trusted good documents and of unlabelled ones.

    About ``sample_rows`` of each are used, drawn independently. Without trusted rows nothing speaks for
    a document, and every score is 0.5.
    """
    def taken(df: DataFrame) -> np.ndarray:
        rows = df.filter(F.rand(1) < sample_rows / max(df.count(), 1)).select(row).collect()
        return _design(np.array([r[0] for r in rows], dtype=float).reshape(-1, len(MEASURES)))

    good, mixed = taken(trusted), taken(unlabelled)
    if not len(good) or not len(mixed):
        return Model((0.0,) * (2 * len(MEASURES) + 1), 0.5)
    prior = class_prior(good, mixed)
    return Model(tuple(_fit(good, mixed, prior).tolist()), prior)


def score(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for every row of ``docs``.

    ``labels`` has ids and ``quality`` (1: trusted good); of those only documents for which
    ``learn_from`` holds are learned from. The score is the probability that a text is good, and
    ``predicted`` is 1 from 0.5 on. Nothing but the text enters a score: equal texts score alike. Null
    and empty texts are scored as texts without words. Repeated labels count once, null ones not at
    all. No documents give an empty table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(id_col, text.alias("text"), F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"))
    found = measures(F.col("text"), F.col("words"))
    rows = rows.select(id_col, F.array(*(found[m].cast("double") for m in MEASURES)).alias("measures")).checkpoint()
    pool = rows.filter(learn_from) if learn_from is not None else rows
    good = labels.filter("quality = 1").select(id_col).distinct()
    model = fit(pool.join(good, id_col, "left_semi"), pool)
    scored = rows.select(id_col, model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
