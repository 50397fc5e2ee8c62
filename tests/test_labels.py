"""Labels brought to their allowed spelling. The labels are made up for the test."""

import unicodedata

from basketlens.jobs import raw
from basketlens.operators.labels import standardise_labels
from basketlens.schema import ALLOWED_VALUES, LABEL_FIELDS


def plain(column, text):
    flat = lambda t: " ".join(unicodedata.normalize("NFKC", t).split()).lower()
    return next((v for v in ALLOWED_VALUES[column] if text is not None and flat(v) == flat(text)), text)


def test_labels_that_match_are_spelled_alike(spark):
    cities = [" MIAMI", "new  york", "Los Angeles, CA", "", None, "Houston", "ｃｈｉｃａｇｏ", "San\tFrancisco "]
    rows = [(i, None, city, "Platinum", "Ｓａｔｉｓｆｉｅｄ") for i, city in enumerate(cities)]
    typed = spark.createDataFrame(rows, "line_no int, gender string, city string, membership_type string, satisfaction_level string")
    found = standardise_labels(typed)
    want = ["Miami", "New York", "Los Angeles, CA", "", None, "Houston", "Chicago", "San Francisco"]
    assert [tuple(r) for r in found.orderBy("line_no").collect()] == [(i, None, w, "Platinum", "Satisfied") for i, w in enumerate(want)]
    assert sorted(map(str, standardise_labels(found).collect())) == sorted(map(str, found.collect()))


def test_every_landed_label(spark, sf01):
    key = lambda r: (r["file_id"], r["line_no"])
    before = {key(r): r.asDict() for r in raw.typed_purchase_scan(spark, sf01).collect()}
    after = raw.standardise_labels(spark, sf01).collect()
    assert len(after) == len(before)
    for r in after:
        want = before[key(r)]
        assert r.asDict() == want | {c: plain(c, want[c]) for c in LABEL_FIELDS}
