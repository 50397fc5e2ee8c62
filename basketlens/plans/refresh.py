"""Marts kept current from stored sums, without reading the purchases again.

Every change adds a layer under ``<dest>/layers``. The measures of a batch's rows are kept (``details``), and
summed by the keys of the marts (``sums``): by date, by category and by account. Both are cut into
buckets of accounts. The marts are the totals over the sums of all layers.

Erasing accounts reads the details of their buckets only. These are written anew without the accounts, as
a layer that replaces those buckets in all earlier ones.

A layer counts from the moment that its record is appended to ``<dest>/changes``. The three marts are then
written, and become current together. A change repeated under its id, after a stop or by mistake, counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.derive import DEFAULT_AS_OF
from basketlens.plans import build
from basketlens.schema import MART_NAMES
from basketlens.session import new_run_id
from basketlens.sources.outputs import commit_run, run_path

ACCOUNT_BUCKETS = 64
_CHANGES = "layer int, change_id string, replaced array<int>"


def _bucket(customer_id: Column) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(ACCOUNT_BUCKETS)).cast("int")


def _changes(spark: SparkSession, dest: str) -> list:
    """The recorded changes in order; at most one of a layer counts."""
    try:
        found = spark.read.schema(_CHANGES).json(f"{dest}/changes").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise
    return sorted(found, key=lambda r: r["layer"])


def _current(spark: SparkSession, dest: str, name: str, changes: list, buckets: list[int] | None = None) -> DataFrame:
    """Table ``name`` of all layers that count; in each bucket those since it was replaced last."""
    since = {b: max([0, *(c["layer"] for c in changes if b in (c["replaced"] or ()))]) for b in range(ACCOUNT_BUCKETS)}
    rows = spark.read.parquet(f"{dest}/layers/{name}").where(F.col("layer").isin([c["layer"] for c in changes]))
    kept = [(b, first) for b, first in since.items() if buckets is None or b in buckets]
    # A condition on the folders' names only, so other folders aren't read.
    wanted = F.lit(False)
    for first in {first for _, first in kept}:
        wanted = wanted | F.col("bucket").isin([b for b, f in kept if f == first]) & (F.col("layer") >= first)
    return rows.where(wanted).drop("layer")


def _write_layer(details: DataFrame, dest: str, layer: int) -> None:
    """Write the details of a layer, whose tasks hold few buckets each, and their sums."""
    path = f"{dest}/layers/details/layer={layer}"
    details.write.mode("overwrite").partitionBy("bucket").parquet(path)
    written = details.sparkSession.read.schema(details.schema).parquet(path)
    sums = build.grouped(written, ["bucket"], build.FEW_GROUPS).unionByName(build.account_sums(written, ["bucket"]))
    sums.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{dest}/layers/sums/layer={layer}")


def _record(spark: SparkSession, dest: str, layer: int, change_id: str, replaced: list[int]) -> None:
    spark.createDataFrame([(layer, change_id, replaced)], _CHANGES).coalesce(1).write.mode("append").json(f"{dest}/changes")


def _write_marts(spark: SparkSession, dest: str, limit: int) -> dict[str, str]:
    run_id, sums = new_run_id(), _current(spark, dest, "sums", _changes(spark, dest)).drop("bucket")
    by_account = F.col("gid") == build.BY_CUSTOMER
    # The customer mart adds up an account's sums itself.
    totals = build.summed(sums.where(~by_account).groupBy("gid", *build.KEYS)).unionByName(sums.where(by_account))
    marts = build.marts_from_grouped(totals, limit)
    paths = {name: run_path(dest, run_id, name) for name in MART_NAMES}
    for name, path in paths.items():
        marts[name].write.parquet(path)
    commit_run(spark, dest, run_id)
    return paths


def add_purchases(spark: SparkSession, dest: str, purchases: DataFrame, change_id: str, as_of=DEFAULT_AS_OF, limit: int = 10) -> dict[str, str]:
    """Bring the marts of ``dest`` up to date with further purchase rows; returns the marts' paths.

    Each row counts, even if it equals an earlier one. The first batch of a new ``dest`` starts its marts.
    """
    changes = _changes(spark, dest)
    if change_id not in {c["change_id"] for c in changes}:
        layer, bucket = len(changes), _bucket(F.col("customer_id"))
        details = build.measured(purchases.select(*build.USED).repartition(bucket), as_of).withColumn("bucket", bucket)
        _write_layer(details, dest, layer)
        _record(spark, dest, layer, change_id, [])
    return _write_marts(spark, dest, limit)


def erase_accounts(spark: SparkSession, dest: str, customer_ids: list[int], change_id: str, limit: int = 10) -> dict[str, str]:
    """Take all rows of the accounts out of the marts of ``dest``; returns the marts' paths.

    Only the buckets of these accounts are read. Rows added later count again; unknown ids change nothing.
    """
    changes = _changes(spark, dest)
    if change_id not in {c["change_id"] for c in changes}:
        ids = spark.createDataFrame([(i,) for i in set(customer_ids)], "customer_id bigint")
        buckets = sorted(r[0] for r in ids.select(_bucket(F.col("customer_id"))).distinct().collect())
        rest = _current(spark, dest, "details", changes, buckets).join(ids, "customer_id", "left_anti")
        layer = len(changes)
        _write_layer(rest, dest, layer)
        _record(spark, dest, layer, change_id, buckets)
    return _write_marts(spark, dest, limit)
