"""Phrase counts and scores against counting every phrase, on small texts made for the purpose."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F
from texts import odd_texts

from basketlens.llm import phrase_graph

SCHEMA = "doc_id bigint, text string, lang string, n bigint, w1 string"


def plain_collocations(rows, least, top):
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            count.update((lang, *own[i:i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    held = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) - 1 and a >= count[p[0], *p[i:j]]}
    found = []
    for p, a in candidates.items():
        if p not in held:
            cuts = [(1000 * a * total[p[0]] // (count[p[:k + 1]] * count[p[0], *p[k + 1:]]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), count[p[:k + 1]], count[p[0], *p[k + 1:]]))
    out, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            out.append((lang, place[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


def spoken_texts():
    rng, rows = random.Random(5), []
    phrases = ["in spite of the", "New York", "over and over and over", "a a a a a a a", "é über", "x, y"]
    for i in range(500):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice("abcdefghijk") * rng.randint(1, 2) for _ in range(rng.randint(0, 60))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", "\t", ". ", "\n", "! "]) for p in parts), rng.choice(["en", "en", "de", None, "und"])))
    return rows


def test_phrases_equal_counting_all(spark):
    rows = spoken_texts() + [(t, "en") for _, t in odd_texts() if len(t or "") < 60_000]
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(7)
    for least, top in ((20, 10_000), (5, 40)):
        found = phrase_graph.collocations(docs, least, top)
        assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, least, top)


def test_repeated_texts_count_each_time(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, "en", 1, "x")] * 100, SCHEMA)
    found = {(r.phrase, r.a, r.score) for r in phrase_graph.collocations(docs).collect()}
    assert found == {(p, 100, 7000) for p in ("one two three four five", "two three four five six", "three four five six seven")}


def test_large_counts_are_exact(spark):
    big = 9_007_199_254_740_993  # not a double
    row = spark.createDataFrame([([1, 2], big, big + 2, big - 5, big * 10 + 1)], "path array<bigint>, a bigint, l bigint, r bigint, n bigint")
    parts = row.select(F.array(F.lit(1).cast("bigint")).alias("path"), F.col("l").alias("n")).union(row.select(F.array(F.lit(2).cast("bigint")), "r"))
    langs = row.select(F.lit(1).cast("bigint").alias("w1"), F.lit("en").alias("lang"), "n")
    found = phrase_graph._scored(row.select("path", F.col("a").alias("n")), parts, langs).first()
    assert found.score == 1000 * big * (big * 10 + 1) // ((big + 2) * (big - 5))


def test_no_documents_give_no_phrases(spark):
    assert phrase_graph.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrase_graph.collocations(spark.createDataFrame([(1, None, None, 1, None), (2, "", "en", 1, None)], SCHEMA)).count() == 0
