"""Scores of customer accounts by recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import cents, to_decimal
from basketlens.operators.joins import materialise

SCORES = 5
_MEASURES = ("recency", "frequency", "monetary")


def _lowest_of_scores(values: DataFrame) -> dict[str, list[tuple[int, int]]]:
    """Per measure, the lowest value that earns each score, from (measure, value, n) with distinct values.

    The values are sorted over the whole cluster: range partitioning puts them in order, each
    partition adds up its own counts, and only the totals per partition are added up in one place.
    The partitions are written before use, since they must be the same in both steps.
    """
    ranged = (values.repartitionByRange("measure", "value")
              .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    totals = ranged.groupBy("measure", "part").agg(F.sum("n").alias("total"))
    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("measure", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"),
                            F.sum("total").over(Window.partitionBy("measure")).alias("accounts"))
    within = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("before") + F.coalesce(F.col("lower"), F.lit(0))
    lowest = (ranged.withColumn("lower", F.sum("n").over(within)).join(offsets, ["measure", "part"])
              .groupBy("measure", (F.floor(worse * SCORES / F.col("accounts")) + 1).cast("int").alias("score"))
              .agg(F.min("value").alias("value")))
    found: dict[str, list[tuple[int, int]]] = {m: [] for m in _MEASURES}
    for r in lowest.collect():  # at most one row per measure and score
        found[r["measure"]].append((r["score"], r["value"]))
    return found


def _score(value: Column, lowest: list[tuple[int, int]]) -> Column:
    earned = [F.when(value >= F.lit(v), F.lit(s)) for s, v in lowest]
    return F.greatest(F.lit(None).cast("int"), F.lit(None).cast("int"), *earned)


def rfm_scores(purchases: DataFrame) -> DataFrame:
    """Every account with its recency, frequency and spend, each scored from 1 (worst) to 5 (best).

    A score compares an account with all accounts that have the value: 5 times the share that is
    strictly worse, rounded down, plus 1. Equal values get equal scores; an unknown value gets none.
    """
    accounts = materialise(purchases.groupBy("customer_id").agg(
        F.min("days_since_last_purchase").alias("recency_days"), F.count(F.lit(1)).alias("frequency"),
        F.sum(cents(F.col("total_spend"))).alias("cents")))
    higher_is_better = {"recency": -F.col("recency_days").cast("long"), "frequency": F.col("frequency"),
                        "monetary": F.col("cents")}
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in higher_is_better.items()])
    values = (accounts.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")))
    lowest = _lowest_of_scores(values)
    return accounts.select("customer_id", "recency_days", "frequency", to_decimal(F.col("cents"), 18).alias("monetary"),
                           *[_score(v, lowest[m]).alias(f"{m}_score") for m, v in higher_is_better.items()])
