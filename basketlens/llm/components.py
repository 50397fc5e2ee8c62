"""Connected components of a graph given as a table of links, computed by Spark at any size.

Every round replaces links by links to smaller neighbours until each node links only to the
smallest node it can reach. Links and labels stay distributed; the caller gets a table, and only a
row count and a checksum come to the driver after each round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _closer(links: DataFrame) -> DataFrame:
    """One round: larger neighbours, then all smaller ones, are linked to the smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .filter("u <> v").distinct())
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), "m")
    return small.union(least.select("u", "m")).toDF("a", "b").filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (two columns of longs): the smallest id reachable.

    Links with a null end and links of a node to itself are ignored, so a node that has no other
    link is absent. Repeated links and either direction are fine; no links give an empty table.
    """
    now = links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, seen = now.distinct().checkpoint(), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        now, seen = _closer(now).checkpoint(), mark


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``n`` nodes linked by the pairs (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label
