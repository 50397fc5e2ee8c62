"""Steps that keep rows in memory deal them out to tasks of bounded size, with the same results."""

import pytest

from basketlens.jobs import analytics
from basketlens.schema import PURCHASE_SCHEMA
from basketlens.sources import tables


@pytest.fixture
def purchases(spark, tmp_path, monkeypatch):
    """A folder with 200 purchases, of which 100 are different, and tasks of two rows."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 2)
    values = {"bigint": lambda i: i, "int": lambda i: i % 30, "double": float, "boolean": lambda i: i % 2 == 0, "string": lambda i: f"text {i % 3}"}
    rows = [tuple(values[f.dataType.simpleString()](i % 100) for f in PURCHASE_SCHEMA.fields) for i in range(200)]
    spark.createDataFrame(rows, PURCHASE_SCHEMA).write.parquet(tables.table_path(str(tmp_path), tables.PURCHASES))
    return str(tmp_path)


def test_distinct_purchases_are_found_in_small_tasks(spark, purchases):
    found = analytics.deduplicate_purchases(spark, purchases)
    assert found.rdd.getNumPartitions() == 100 and found.count() == 100


def test_repeated_purchases_are_counted_in_small_tasks(spark, purchases):
    found = analytics.duplicate_row_groups(spark, purchases)
    assert found.rdd.getNumPartitions() == 100 and [r["copies"] for r in found.collect()] == [2] * 100


def test_samples_are_drawn_in_small_tasks(spark, purchases):
    found = analytics.stratified_sample_by_tier(spark, purchases, fraction=1.0)
    assert found.rdd.getNumPartitions() == 100 and found.count() == 200


def test_shuffles_have_small_tasks_for_a_while(spark, purchases):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with tables.shuffling_in_small_tasks(tables.purchases(spark, purchases)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
