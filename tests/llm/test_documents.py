"""Operators on documents against plain versions, on small odd tables."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from texts import DOCS, documents, odd_texts, prose, words

from basketlens.llm import (byte_bpe, packed_texts, quality_classifier, queries, repeated_passages, rule_ledger, secret_examples, secret_scan,
                            shingle_join, source_mixing)


def plain_components(rows, size, percent):
    sets = []
    for i, text in rows:
        own = ["".join(c.lower() if c.isascii() else c for c in w) for w in words(text)]
        if own and i is not None:
            sets.append((i, {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))}))
    least = {i: i for i, _ in rows if i is not None}
    links = [(a, b) for a, x in sets for b, y in sets if 100 * len(x & y) >= percent * len(x | y)]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_shingle_join_equals_comparing_all_pairs(spark, size, percent):
    rows = odd_texts()
    chain = prose(9, 200).split()
    for k in range(12):  # each links with the next ones only
        rows.append((100 - k, " ".join(chain)))
        chain[k * 15:k * 15 + 3] = ["new", str(k), "words"]
    found = shingle_join.link_components(documents(spark, rows), size, percent).collect()
    want = plain_components(rows, size, percent)
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found if r.doc_id is not None} == set(want.items())
    assert sorted(r.component_id or 0 for r in found if r.doc_id is None) == [0, 6]
    assert {r.n_shingles for r in found if r.doc_id in (1, 2, 3)} == {0}


def test_every_text_of_an_id_is_linked(spark):
    small = prose(1, 300)
    rows = [(1, small), (9, small + " more"), (9, prose(2, 5000))]
    assert {r.component_id for r in shingle_join.link_components(documents(spark, rows)).collect()} == {1}


def test_operators_take_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert shingle_join.link_components(none).count() == 0
    assert repeated_passages.find_passages(none).count() == 0
    assert quality_classifier.score(none, labels).count() == 0
    assert secret_scan.find(none, secret_scan.fit(none)).count() == 0
    assert byte_bpe.encode(none, queries.multilingual_ranks()).count() == 0
    assert rule_ledger.ledger(none).count() == 0
    assert source_mixing.mix(none.withColumn("topic", F.lit("a")), queries.MIX, F.lit(1), 0.5).count() == 0


def test_ledger_measures_and_policies(spark):
    repeated = "a b c d e f a b c d e\nline\nline\n\nline #x"
    rows = [*odd_texts(), (20, repeated), (21, "w " * 30)]
    found = rule_ledger.ledger(documents(spark, rows)).cache()
    for i, n, symbols, lines, again in [(20, 15, 1, 1, 10), (21, 30, 0, 0, 30), (1, 0, 0, 0, 0), (12, 1, 0, 0, 0)]:
        r = found.filter(F.col("doc_id") == i).first()
        assert (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, symbols, lines, again)
    assert {r.doc_id for r in found.filter(rule_ledger.passes(rule_ledger.BASE)).collect()} >= {6, 7, 8, 9, 10}
    cost = {r.rule: (r.n_failed, r.n_only) for r in rule_ledger.ablations(found, rule_ledger.BASE).collect()}
    few = sum(len(words(t)) < 10 for _, t in rows)
    assert cost == {"few_words": (few, few), "repeated_words": (2, 2)}


def test_passages_that_repeat_are_found(spark):
    passage, near = prose(5, 60), prose(6, 120).split()
    changed = [w if k % 60 else "other" for k, w in enumerate(near)]
    rows = [(1, prose(11, 80)), (2, f"{prose(12, 30)} {passage} {prose(13, 30)}"), (3, f"{passage.upper()}\n{prose(14, 90)}"),
            (4, " ".join(near)), (5, prose(15, 70) + " " + " ".join(changed)), (6, " ".join(passage.split()[:20]) + prose(16, 60)),
            (None, passage), (7, None), (8, "")]
    found = {(r.doc_id, r.earlier_id): (r.first_word, r.end_word) for r in repeated_passages.find_passages(documents(spark, rows)).collect()}
    assert set(found) == {(3, 2), (5, 4)}
    assert found[3, 2] == (0, 60)


def test_the_search_for_passages_leaves_no_shuffle_files(spark):
    passage = prose(21, 80)
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffles()
    repeated_passages.find_passages(documents(spark, [(k, f"{prose(30 + k, 50)} {passage}") for k in range(4)]))
    end = time.time() + 20
    while shuffles() - before and time.time() < end:  # Spark removes them in the background
        time.sleep(0.2)
    assert not shuffles() - before


def test_packed_texts_come_back_whole(spark):
    rows = odd_texts()
    texts = packed_texts.packed(documents(spark, rows).withColumnRenamed("doc_id", "id")).toArrow()["text"].combine_chunks()
    assert packed_texts.unpacked(texts).to_pylist() == [text for _, text in rows]


def test_scattered_pieces_are_no_passage(spark):
    long = prose(3, 4000).split()
    pieces = [" ".join(long[k * 390:k * 390 + 40]) for k in (7, 2, 9, 0, 5, 3, 8, 1, 6, 4)]
    moved = " ".join(long[2000:2060] + long[100:170])  # two passages, each of its own place
    twice = prose(21, 60)
    torn = [*long[1000:1025], *long[3000:3005], *long[1030:1060]]  # a few words from elsewhere within a passage
    rows = [(1, " ".join(long)), (2, " ".join(pieces)), (3, moved), (6, " ".join(torn)), (4, f"{twice} {prose(22, 200)} {twice}"), (5, f"{prose(23, 30)} {twice}")]
    found = sorted(tuple(r) for r in repeated_passages.find_passages(documents(spark, rows)).collect())
    assert found == [(3, 0, 60, 1), (3, 60, 130, 1), (5, 30, 90, 4), (6, 0, 60, 1)]


def test_passages_are_found_behind_earlier_excerpts(spark):
    rows, want = [], set()
    for k in range(0, 4000, 100):
        passage = prose(k, 50).split()
        for j in range(5):
            cut = passage[3 * j:3 * j + 38]
            rows.append((k + j, f"{prose(k + 10_000 + j, 40)} {' '.join(cut)} {prose(k + 20_000 + j, 40)}"))
        rows += [(k + j, f"{prose(k + 10_000 + j, 40)} {' '.join(passage)} {prose(k + 20_000 + j, 40)}") for j in (10, 11)]
        want.add((k + 11, k + 10))
    found = {(r.doc_id, r.earlier_id) for r in repeated_passages.find_passages(documents(spark, rows)).collect()}
    assert found == want


def test_changed_passages_are_found(spark):
    rows = []
    for k in range(0, 3000, 10):
        passage = prose(k, 50).split()
        changed = [*passage[:20], *prose(k + 5000, 5).split(), *passage[25:]]
        rows += [(k + j, f"{prose(k + 10_000 + j, 40)} {' '.join(part)} {prose(k + 20_000 + j, 40)}") for j, part in enumerate((passage, changed))]
    found = {(r.doc_id, r.earlier_id) for r in repeated_passages.find_passages(documents(spark, rows)).collect()}
    assert found <= {(k + 1, k) for k in range(0, 3000, 10)} and len(found) >= 297


def test_classifier_tells_held_out_junk(spark):
    good = [(i, prose(i, 60 + i)) for i in range(400)]
    bad = [(1000 + i, " ".join(w + "***" for w in prose(i, 50).split())) for i in range(80)]
    docs = documents(spark, good + bad + [(5000, None), (5001, "")])
    labels = spark.createDataFrame([(i, 1) for i, _ in good[::2]] + [(1, None), (0, 1)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality_classifier.score(docs, labels, learn_from=F.col("doc_id") % 4 < 2).collect()}
    assert len(found) == 482 and all(0 <= r.score <= 1 for r in found.values())
    held = [(found[i].predicted, i < 1000) for i, _ in good + bad if i % 4 >= 2]
    assert sum(p == want for p, want in held) >= 0.95 * len(held)
    assert found[5000].score == found[5001].score


def test_raking_meets_the_shares(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 7 > 0, "small").alias("source"),
        F.when(F.col("id") % 2 == 0, "en").otherwise("xx").alias("lang"), F.lit(1).alias("sampled"))
    targets = {"source": {"big": 0.2, source_mixing.OTHER: 0.8}, "lang": {"en": 0.5, source_mixing.OTHER: 0.5}}
    mixed = source_mixing.mix(docs, targets, F.lit(10), 0.6).cache()
    assert abs(mixed.agg(F.sum("probability")).first()[0] - 3600) < 1
    kept = mixed.filter("sampled")
    assert abs(kept.count() - 3600) < 150
    assert abs(kept.filter("source = 'big'").count() / kept.count() - 0.2) < 0.03


def test_scarce_documents_are_repeated_and_shortfalls_told(spark):
    docs = spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 20 == 0, "rare").when(F.col("id") % 1000 == 1, "rarest").otherwise("big").alias("source"),
        F.when(F.col("id") % 3 == 0, "en").alias("lang"))
    targets = {"source": {"rare": 0.2, "rarest": 0.1, "big": 0.7}, "lang": {"en": 0.5, source_mixing.OTHER: 0.5}}
    mixed = source_mixing.mix(docs, targets, F.lit(7), 0.5, most_copies=4).cache()
    assert mixed.filter("copies > 4 or copies < 0 or sampled != (copies > 0)").count() == 0
    total = mixed.agg(F.sum("copies")).first()[0]
    share = {r.source: (r.n / total, r.short) for r in mixed.groupBy("source").agg(F.sum("copies").alias("n"), F.max(F.col("shortfall")["source"]).alias("short")).collect()}
    assert share["rarest"][1] > 0.09 and mixed.filter("source = 'rarest' and copies < 4").count() == 0
    assert abs(share["rare"][0] - 0.2) < 0.04 and share["rare"][1] == 0 == share["big"][1]
    assert abs(mixed.filter("lang = 'en'").agg(F.sum("copies")).first()[0] / total - 0.5) < 0.04


def test_bounded_raking_meets_all_shares_that_can_be_met():
    rng = np.random.default_rng(5)
    for _ in range(200):
        tokens = rng.integers(1, 1000, (3, 4, 2)).astype(float)
        inside = tokens * rng.uniform(0.05, 0.95, tokens.shape)  # a mix within the bounds, so its shares can be met
        shares = [inside.sum(tuple(i for i in range(3) if i != axis)) / inside.sum() for axis in range(3)]
        fitted = source_mixing.rake(tokens, shares, inside.sum())
        assert (fitted <= tokens * (1 + 1e-9)).all()
        for axis, share in enumerate(shares):
            assert np.allclose(fitted.sum(tuple(i for i in range(3) if i != axis)) / inside.sum(), share, atol=1e-4)


def test_texts_of_any_language_can_be_sampled(spark, odd):
    unnamed = queries.document_mix(spark, odd).filter("n_words > 0 and (lang is null or lang not in ('en', 'de', 'fr', 'es'))")
    assert unnamed.count() > 0 and unnamed.filter("probability = 0").count() == 0


def test_secrets_are_found_and_masked(spark):
    # keys and passwords made up for the test
    key = "AKIA" + "Q1" * 8
    text = f"é password: 'hunter2x' and {key}, TOKEN=abc token: ab12cd34 {'0a' * 12} call +1 555 0100"
    docs = documents(spark, [(1, text), (2, None), (3, ""), (4, prose(1, 5000))])
    tagger = secret_scan.fit(docs)
    found = {r.doc_id: r for r in secret_scan.find(docs, tagger, clean_col="text").collect()}
    assert [s.kind for s in found[1].secrets if s.kind != "tagged"] == ["assign", "access", "assign", "hex"]
    assert found[1].secrets[0][:2] == (2, 21)
    assert "hunter2x" not in found[1].text and key not in found[1].text and "TOKEN=abc" in found[1].text
    assert found[2].text is None and found[2].secrets == [] and found[4].text == prose(1, 5000)


def test_tagger_learns_from_the_patterns():
    # tokens made up for the test
    rng = random.Random(3)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    texts = [f"{prose(i, 9)} token = \"{value()}\" {prose(i + 500, 9)} +1 555 {i:04d} at 10.0.0.{i}" for i in range(150)]
    tagger = secret_scan.train(texts)
    plain = secret_scan.pattern_spans("credential = \"9f8e7d6c5b4a39281706\" x")
    tagged = tagger.spans("credential = \"9f8e7d6c5b4a39281706\" x")
    assert plain == [] and [s[2] for s in tagged] == ["tagged"]
    assert tagger.spans("call +1 555 0199 or 10.0.0.7") == []


def test_tagger_finds_secrets_without_a_digit():
    # tokens and passwords made up for the test
    import string

    rng = random.Random(4)
    value = lambda: "".join(rng.choices(string.ascii_letters, k=16))
    texts = [f"{prose(i, 9)} token = \"{value()}\" {prose(i + 500, 9)} \"{prose(i + 900, 3)}\" note: {prose(i + 700, 4)}" for i in range(150)]
    tagger = secret_scan.train(texts)
    text = "pwd = \"QwErTyUiOpAsDfGh\" x"
    assert secret_scan.pattern_spans(text) == [] and [s[:3] for s in tagger.spans(text)] == [(7, 23, "tagged")]
    assert tagger.spans("note: abcdefg \"fedcba\" bcdefgh") == []


def test_secrets_outside_of_the_patterns_are_found():
    # keys and passwords made up for the test
    tagger = secret_scan.train([], secret_examples.labelled_lines(names=secret_examples.NAMES[::2]))
    for text, secret in [('client_key = "kJ8sd9fLq2ZxW0pQ7vRt"', "kJ8sd9fLq2ZxW0pQ7vRt"), ("pwd: hunter2secure99 é", "hunter2secure99"),
                         ("é push with ghp_a8Kd02mNxPq93LsTzVb71RyUcWe65HgJfQi4 now", "ghp_a8Kd02mNxPq93LsTzVb71RyUcWe65HgJfQi4"),
                         ("CLOUD_SECRET_ACCESS_KEY=wJbrXVtnGFNI/K8MDFNG/bQxSfjCYZ3kq x", "wJbrXVtnGFNI/K8MDFNG/bQxSfjCYZ3kq")]:
        assert [(text[a:b], kind) for a, b, kind, _ in tagger.spans(text)] == [(secret, "tagged")]
    for text in ("commit 4f2a91c fixed it", "order 2021-88812 was sent", "https://shop.example/item/8812/blue-shoes-44.html", "TOKEN=abc", "w" * 50_000):
        assert tagger.spans(text) == []
    right = wrong = missed = 0
    for text, secrets in secret_examples.labelled_lines(per_pattern=20, seed=5, names=secret_examples.NAMES[1::2]):
        found = [s[3:] + s[1:2] for s in tagger.spans(text)]
        hit = sum(any(a < end and start < b for a, b in found) for start, end in secrets)
        right, missed = right + hit, missed + len(secrets) - hit
        wrong += sum(not any(a < end and start < b for start, end in secrets) for a, b in found)
    assert right >= 0.85 * (right + missed) and wrong <= 0.03 * right


def test_pattern_spans_equal_a_plain_search():
    # credentials made up for the test
    parts = ["token", "API-key", "api_key", "APIKEY", "passwd", '"', "'", " ", "  ", ":", "=", "abc", "abcdef", "x1/+y.=-", "é", "AKIA", "AKIA" + "Z9" * 9,
             "0f" * 11, "0f" * 12, "0F" * 12, "\n", "secretsecret", "\u212a"]
    rng = random.Random(8)
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = [(m.start(), m.end(), "assign") for m in re.finditer(
            r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""",
            text) if len(m[2]) >= 6]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s[:3] for s in secret_scan.pattern_spans(text)] == sorted(want, key=lambda s: (s[0], secret_scan.KINDS.index(s[2])))


def test_tokens_equal_the_reference_encoder(spark):
    ranks = queries.multilingual_ranks()
    rows = [*odd_texts(), (30, "it's WE'LL <|endoftext|>  \n\n x\t"), (31, " " * 3000), (32, "a" * 3000), (33, "\x00\x1c²½Ⅷ")]
    docs = documents(spark, rows, DOCS.replace("score", "tokens"))
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select("text", "tokens", "decoded").collect()
    with open(ranks, "rb") as f:
        codec = byte_bpe.Codec(f.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.rank, special_tokens={})
    assert len(found) == len(rows)
    for r in found:
        assert r.tokens == plain.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_perfect_hash_gives_each_key_its_slot():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    assert sorted(byte_bpe.PerfectHash(keys).slots(keys)) == list(range(5000))


def test_queries_keep_every_document(spark, odd):
    ids = Counter(r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect())
    for query in (queries.document_rules, queries.document_quality, queries.document_mix, queries.document_secrets,
                  queries.document_tokens, queries.similar_documents):
        assert Counter(r.doc_id for r in query(spark, odd).select("doc_id").collect()) == ids
    empty = hashlib.sha256(b"").hexdigest()
    assert queries.document_tokens(spark, odd).filter("n_tokens = 0").select("ids_sha256").distinct().first()[0] == empty
