"""Segment snapshot and history tables: atomic replacement, and reruns that change nothing."""

from basketlens.jobs import analytics
from basketlens.operators.marts import customer_segmentation
from basketlens.plans.segments import publish_history, publish_snapshot
from basketlens.session import new_run_id, work_path
from basketlens.sources.tables import purchases, segment_snapshot
from oracle import assert_same_rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_snapshot_publish_and_rerun(spark, sf01):
    from basketlens.jobs.analytics_sql import UPSERT_SEGMENT_SNAPSHOT_SQL

    dest = work_path(spark, "test-snapshot", new_run_id())
    fresh = customer_segmentation(purchases(spark, sf01), sort=False)
    first = publish_snapshot(spark, segment_snapshot(spark, sf01), fresh, dest)
    assert_same_rows(first, sf01, UPSERT_SEGMENT_SNAPSHOT_SQL)
    again = publish_snapshot(spark, segment_snapshot(spark, sf01), fresh, dest)
    assert _rows(again) == _rows(first)


def test_history_publish_and_rerun(spark, sf01):
    from basketlens.jobs.analytics_sql import SEGMENT_HISTORY_SCD2_SQL

    dest = work_path(spark, "test-history", new_run_id())
    fresh = customer_segmentation(purchases(spark, sf01), sort=False)
    first = publish_history(spark, segment_snapshot(spark, sf01), fresh, dest)
    assert_same_rows(first, sf01, SEGMENT_HISTORY_SCD2_SQL)
    again = publish_history(spark, segment_snapshot(spark, sf01), fresh, dest)
    assert _rows(again) == _rows(first)
    assert first.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0
    assert _rows(analytics.segment_history_scd2(spark, sf01)) == _rows(first)
