"""Periodic runs against a search over every period, on small texts made for the purpose."""

import random
from fractions import Fraction

from texts import documents, odd_texts, words

from basketlens.llm import periodic_runs, queries


def plain_runs(text, least=24):
    """Every maximal stretch of at least three periods, under its smallest period."""
    own, found = words(text), {}
    for period in range(1, len(own) // 3 + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            if end + period - start >= max(least, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(text, runs):
    later = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words(text)) if k not in later)


def looping_texts():
    """Texts of repeated, nested and overlapping phrases between other words."""
    rng, rows = random.Random(7), []
    for i in range(300):
        parts = []
        for _ in range(rng.randint(0, 5)):
            phrase = [rng.choice("abAB") + rng.choice(["", "", "é"]) for _ in range(rng.randint(1, 14))]
            turns = rng.randint(1, 90)
            parts += (phrase * turns)[:turns] + [rng.choice("uvwxyz") for _ in range(rng.randint(0, 9))]
        rows.append((1000 + i, rng.choice([" ", "\n", " \t "]).join(parts)))
    return rows


def test_runs_equal_trying_every_period(spark):
    rows = [(i, t) for i, t in odd_texts() if len(t or "") < 60_000] + looping_texts()
    found = periodic_runs.collapse(documents(spark, rows)).collect()
    want = sorted((i or 0, t or "", plain_runs(t)) for i, t in rows)
    assert sorted((r.doc_id or 0, r.text or "", [tuple(x) for x in r.runs]) for r in found) == want
    assert all(r.collapsed == plain_collapsed(r.text, r.runs) for r in found)
    assert sum(len(r.runs) > 1 for r in found) > 50


def test_the_run_of_most_turns_is_reported(spark):
    rows = [(i, t) for i, t in looping_texts()] + [(1, None), (2, "")]
    found = {r.doc_id: r for r in queries.repetition_of_documents(documents(spark, rows)).collect()}
    for i, text in rows:
        runs = plain_runs(text)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        assert (found[i].n_runs, found[i].start, found[i].length, found[i].period) == (len(runs), *best)
        assert found[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_a_long_loop_takes_little_time():
    import time

    import numpy as np

    word = np.array([*range(100_000)] * 4 + [0] * 400)
    began = time.process_time()
    found = periodic_runs.find_runs(word, np.array([0, len(word)]), 24)
    assert [tuple(map(int, r)) for r in zip(*found)] == [(0, 400_001, 100_000), (400_000, 400, 1)]
    assert time.process_time() - began < 30


def test_no_documents_give_no_runs(spark):
    assert periodic_runs.collapse(documents(spark, [])).count() == 0
