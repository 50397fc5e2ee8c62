"""Personal data against plain patterns and labelled sentences. All persons and numbers are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from texts import documents, odd_texts

from basketlens.llm import personal_data, queries
from basketlens.llm.personal_examples import KINDS, labelled_table, marked_lines, unmarked


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.fit(labelled_table(spark))


def plain_spans(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    return [(m.start(), m.end(), kind) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_patterns_equal_their_plain_form():
    rng = random.Random(11)
    pieces = ["a@b.c", "4111 1111-1111 1111", "10.0.0.1", "+1 (555) 010-0199", "1.2.3.4.5.6.7.8", "@", ".", "-", " ", "  ", "+", "0", "25", "256.", "é", "x", "a.b%", "_", "(", ")"]
    found = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        spans = personal_data.pattern_spans(text)
        assert spans == plain_spans(text), text
        found.update(kind for _, _, kind in spans)
    assert all(found[kind] > 500 for kind in personal_data.PATTERNS)


def test_long_texts_take_linear_time():
    import time

    began = time.process_time()
    for text in ("x" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + "(" * 300_000, "1-" * 150_000):
        personal_data.pattern_spans(text)
    assert time.process_time() - began < 10


def test_tagger_finds_what_it_was_not_shown(spark, tagger):
    held = [unmarked(line) for line in marked_lines(per_pattern=6, seed=77)]
    right, found, wanted = 0, 0, 0
    for r in personal_data.find(documents(spark, [(i, text) for i, (text, _) in enumerate(held)]), tagger).collect():
        want, got = {tuple(s) for s in held[r.doc_id][1]}, {tuple(s) for s in r.personal if s.kind in KINDS}
        right, found, wanted = right + len(want & got), found + len(got), wanted + len(want)
    assert right >= 0.93 * found and right >= 0.93 * wanted


def test_everyday_sentences(spark, tagger):
    rows = ["Please contact Mrs. Angela Brown on 020 7946 0958.", "His name is Peter Müller, geboren am 3.4.1976 in Köln.", "My SSN is 078-05-1120 é",
            "The Eiffel Tower in Paris was built in 1889.", "Apple reported revenue of 94.8 billion on July 30.", "Chapter 12: The Return of the King"]
    found = {r.doc_id: r for r in personal_data.find(documents(spark, list(enumerate(rows))), tagger, clean_col="clean").collect()}
    assert [found[i].clean for i in range(6)] == ["Please contact Mrs. [name] on [number].", "His name is [name], geboren am [birth] in Köln.", "My SSN is [number] é", *rows[3:]]


def test_odd_texts_and_names_of_columns(spark, tagger):
    rows = [*odd_texts(), (50, "mail me: jo@example.org, not jo@example")]
    docs = documents(spark, rows, "doc_id bigint, text string, lang string, personal string, n_chars bigint, kind string, start int")
    found = personal_data.find(docs, tagger, clean_col="text")
    assert found.columns == ["doc_id", "lang", "n_chars", "kind", "start", "personal", "text"]
    got = Counter((r.doc_id, r.text) for r in found.collect())
    assert got == Counter([*odd_texts(), (50, "mail me: [email], not jo@example")])
    assert personal_data.find(documents(spark, []), tagger).count() == 0


def test_an_empty_table_teaches_nothing(spark):
    tagger = personal_data.fit(labelled_table(spark).limit(0))
    assert personal_data.find(documents(spark, [(1, "Name: Anna Berg")]), tagger).first().personal == []


def test_query_keeps_every_document(spark, odd):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.document_personal_data(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows[:300]:
        assert r.spans.startswith(",".join(f"{kind}:{a}:{b}" for a, b, kind in plain_spans(docs[r.doc_id])))
