"""Scores, retention and erasure of accounts, worked out by hand; all rows are made up for the test."""

from basketlens.operators.scoring import rfm_scores
from basketlens.operators.snapshots import valid_at
from basketlens.operators.timeseries import cohort_retention
from basketlens.schema import PURCHASE_SCHEMA
from basketlens.sources.csv_exports import read_exports


def _purchases(spark, rows):
    """Purchases from (customer, spend, days) triples."""
    return spark.createDataFrame([(c, None, None, None, "Gold", s, 1, None, False, d, None, "kaggle") for c, s, d in rows],
                                 PURCHASE_SCHEMA)


def test_scores_compare_with_strictly_worse_accounts(spark):
    rows = _purchases(spark, [(1, 10.0, 9), (2, 10.0, 7), (3, 20.0, 7), (4, 30.0, 1), (5, 40.0, None), (5, 0.1, None)])
    got = {r["customer_id"]: tuple(r[c] for c in ("recency_score", "frequency_score", "monetary_score"))
           for r in rfm_scores(rows).collect()}
    # Recency: four accounts are compared; worse ones 0, 1, 1 and 3. Spend: 0, 0, 2, 3 and 4 of five.
    assert got == {1: (1, 1, 1), 2: (2, 1, 1), 3: (2, 1, 3), 4: (4, 1, 4), 5: (None, 5, 5)}
    assert rfm_scores(rows.limit(0)).collect() == []


def test_retention_counts_accounts_once_a_week(spark):
    # With 2026-07-01, a Wednesday, as reference: 16 and 15 days before lie in the week of 15 June.
    rows = _purchases(spark, [(1, 1.0, 16), (1, 1.0, 15), (1, 1.0, 1), (2, 1.0, 15), (3, 1.0, 0), (3, 1.0, None)])
    got = sorted((str(r["cohort_week"]), r["weeks_later"], r["customers"], r["cohort_size"], r["retention"])
                 for r in cohort_retention(rows).collect())
    assert got == [("2026-06-15", 0, 2, 2, 1.0), ("2026-06-15", 2, 1, 2, 0.5), ("2026-06-29", 0, 1, 1, 1.0)]


def test_a_version_counts_from_its_start_up_to_its_end(spark):
    history = spark.sql("""SELECT * FROM VALUES (1, TIMESTAMP '2026-01-01', TIMESTAMP '2026-02-01'),
                           (1, TIMESTAMP '2026-02-01', NULL), (2, TIMESTAMP '2026-03-01', NULL) AS t(customer_id, valid_from, valid_to)""")
    assert [(r["customer_id"], r["valid_to"]) for r in valid_at(history, "2026-02-01 00:00:00").collect()] == [(1, None)]


def test_line_breaks_and_quotes_stay_in_their_fields(spark, tmp_path):
    (tmp_path / "purchase_export_20260105_0000001.csv").write_bytes(
        b'Customer ID,City,"note, long",Gender\n1,"New\nYork, ""NY"" \\",x,Male\n2,"a\r\nb","1\n2",Female\n')
    (tmp_path / "purchase_export_20260106_0000002.csv").write_bytes(b"\n")
    files, lines = read_exports(spark, str(tmp_path))
    assert sorted(r["header"] for r in files.collect()) == [[], ["Customer ID", "City", "note, long", "Gender"]]
    assert sorted((r["line_no"], r["customer_id"], r["city"], r["gender"]) for r in lines.collect()) == [
        (2, "1", 'New\nYork, "NY" \\', "Male"), (3, "2", "a\r\nb", "Female")]
