"""Merging fresh customer segments into a published snapshot, and keeping their history.

Each is a single join of the fresh customer mart with the snapshot on the
account id (a shuffle on a unique key on both sides, so evenly spread).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_COLUMNS = ["customer_id", "lifetime_spend", "avg_rating", "total_items", "membership_type",
                   "city", "segment"]
_VALUES = SEGMENT_COLUMNS[1:]

# Default time of a publish run (UTC).
DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)


def _ts(value) -> Column:
    """A timestamp for a run time given as a Column, ISO text or datetime; naive times are UTC.

    Built from epoch seconds so the instant does not depend on the session time zone.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(value.timestamp()))


def upsert(snapshot: DataFrame, fresh: DataFrame, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Accounts in ``fresh`` take their new values stamped ``run_time``; accounts only in the
    snapshot keep their row unchanged. One row per account."""
    new_rows = fresh.select(*SEGMENT_COLUMNS, _ts(run_time).alias("published_at"))
    kept = snapshot.select(*SEGMENT_COLUMNS, "published_at").join(
        fresh.select("customer_id"), "customer_id", "left_anti")
    return new_rows.unionByName(kept)


def segment_changes(snapshot: DataFrame, fresh: DataFrame) -> DataFrame:
    """Accounts that are new, gone, or moved to another segment since the snapshot."""
    old = snapshot.select("customer_id", F.col("segment").alias("old_segment"),
                          F.col("lifetime_spend").alias("old_spend"), F.lit(True).alias("_old"))
    new = fresh.select("customer_id", F.col("segment").alias("new_segment"),
                       F.col("lifetime_spend").alias("new_spend"), F.lit(True).alias("_new"))
    j = old.join(new, "customer_id", "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("new"))
              .when(F.col("_new").isNull(), F.lit("gone"))
              .when(~F.col("old_segment").eqNullSafe(F.col("new_segment")), F.lit("moved")))
    return (j.select("customer_id", change.alias("change"), "old_segment", "new_segment",
                     F.col("old_spend").cast("decimal(14,2)").alias("old_spend"),
                     F.col("new_spend").cast("decimal(14,2)").alias("new_spend"))
            .where(F.col("change").isNotNull()))


def segment_history(snapshot: DataFrame, fresh: DataFrame, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Versioned segment history (type 2): a changed account's snapshot version is closed at
    ``run_time`` and a new open version starts there; new accounts get one open version;
    unchanged and snapshot-only accounts keep their open version.

    A change is a different segment, tier or city (nulls equal).
    """
    t = _ts(run_time)
    old = snapshot.select(*[F.col(c).alias(f"o_{c}") if c != "customer_id" else F.col(c)
                            for c in SEGMENT_COLUMNS], F.col("published_at").alias("o_from"),
                          F.lit(True).alias("_old"))
    new = fresh.select(*[F.col(c).alias(f"n_{c}") if c != "customer_id" else F.col(c)
                         for c in SEGMENT_COLUMNS], F.lit(True).alias("_new"))
    j = old.join(new, "customer_id", "full_outer")
    differs = (~F.col("o_segment").eqNullSafe(F.col("n_segment"))
               | ~F.col("o_membership_type").eqNullSafe(F.col("n_membership_type"))
               | ~F.col("o_city").eqNullSafe(F.col("n_city")))
    has_old, has_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    changed = has_old & has_new & differs

    def version(prefix, valid_from, valid_to, current):
        return F.struct(*[F.col(f"{prefix}_{c}").alias(c) for c in _VALUES],
                        valid_from.alias("valid_from"), valid_to.alias("valid_to"),
                        current.alias("is_current"))

    no_ts = F.lit(None).cast("timestamp")
    old_open = version("o", F.col("o_from"), no_ts, F.lit(True))
    old_closed = version("o", F.col("o_from"), t, F.lit(False))
    new_open = version("n", t, no_ts, F.lit(True))
    versions = (F.when(changed, F.array(old_closed, new_open))
                .when(has_old, F.array(old_open))
                .otherwise(F.array(new_open)))
    out = j.select("customer_id", F.explode(versions).alias("v"))
    return out.select("customer_id", *[F.col(f"v.{c}").alias(c) for c in _VALUES],
                      "v.valid_from", "v.valid_to", "v.is_current")


def valid_at(history: DataFrame, instant) -> DataFrame:
    """The versions of a segment history valid at ``instant``: from their start, up to but not at their end."""
    t = _ts(instant)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
