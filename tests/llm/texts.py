"""Small tables made up for the tests of the corpus operators, and plain versions to compare with."""

import random
import re

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, _0 int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n, letters="abcdefgh"):
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, rows, schema=DOCS):
    """A documents table from (id, text) pairs, with columns whose names operators use too."""
    return spark.createDataFrame([(i, t, "en", "src0", len(t or ""), "x", 7) for i, t in rows], schema)


def odd_texts():
    """Null, empty and blank texts, a very long one, copies, near copies and repeated ids."""
    base = prose(1, 300).split()
    near = base.copy()
    near[150] = "changed"
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, " ".join(base)), (7, " ".join(base)),
            (8, " ".join(near)), (9, prose(2, 300)), (9, prose(3, 40)), (None, " ".join(base)), (None, None),
            (10, prose(4, 20_000)), (11, "two words"), (12, "x" * 50_000), (13, "é 漢字 😀 a b")]
