"""The set of keys accepted so far: what a run reads of it, and repeated runs."""

import pytest
from pyspark.sql import functions as F

from basketlens.operators.cleaning import with_row_key
from basketlens.plans import incremental, seen_rows
from basketlens.session import new_run_id, work_path


def keyed(spark, first, last):
    return with_row_key(spark.range(first, last), ["id"])


@pytest.fixture
def root(spark):
    return work_path(spark, "tests", new_run_id())


def test_blocks_hold_every_earlier_run_once():
    for run in range(600):
        blocks = seen_rows.blocks_before(run)
        assert [r for a, b in blocks for r in range(a, b)] == list(range(run))
        assert len(blocks) <= 7 * 4 and all(a % (b - a) == 0 for a, b in blocks)


def test_only_rows_of_earlier_runs_are_taken_out(spark, root, monkeypatch):
    monkeypatch.setattr(seen_rows, "KEYS_PER_SLICE", 100)
    for run in range(10):
        seen_rows.merge_before(spark, root, run)
        rows = keyed(spark, run * 70, run * 70 + 100).persist()
        fresh = seen_rows.unseen(rows, root, run).persist()
        assert fresh.agg(F.min("id"), F.count("*")).first() == (run * 70 + 30 * (run > 0), 100 - 30 * (run > 0))
        seen_rows.add(fresh, root, run)
        if run in (5, 8):  # stopped after that, and repeated
            seen_rows.merge_before(spark, root, run)
            assert seen_rows.unseen(rows, root, run).count() == 70
            seen_rows.add(fresh, root, run)


def test_a_late_batch_reads_few_slices(spark, root, monkeypatch):
    monkeypatch.setattr(seen_rows, "KEYS_PER_SLICE", 500)
    seen_rows.add(keyed(spark, 0, 50_000), root, 0)
    layout = seen_rows._layout(50_000)
    assert layout[0] == 100
    new, old = keyed(spark, 60_000, 60_100).select("row_key.*"), keyed(spark, 7, 9).select("row_key.*")
    assert len(seen_rows.slices_to_read(new, root, (0, 1), layout)) <= 10
    own = {r[0] for r in old.select(F.pmod("a", F.lit(100))).collect()}
    assert set(seen_rows.slices_to_read(old, root, (0, 1), layout)) == own


def test_a_run_repeated_under_its_id_adds_nothing(spark, sf001, root):
    from basketlens.sources.tables import landed_files, raw_lines

    files, lines = landed_files(spark, sf001), raw_lines(spark, sf001)
    incremental.ingest_new_files(spark, files, lines, root, "first")
    rows = incremental.purchase_table(spark, root).count()
    incremental.ingest_new_files(spark, files, lines, root, "first")
    assert incremental.purchase_table(spark, root).count() == rows > 0
    # A run that stopped before it recorded its files, made anew under the same id.
    other = f"{root}-stopped"
    for name in ("accepted", "seen/000000000-000000001/keys"):
        spark.read.parquet(f"{root}/{name}/").write.partitionBy("run_id" if name == "accepted" else "slice").parquet(f"{other}/{name}")
    assert incremental.purchase_table(spark, other).count() == 0
    incremental.ingest_new_files(spark, files, lines, other, "first")
    assert incremental.purchase_table(spark, other).count() == rows
