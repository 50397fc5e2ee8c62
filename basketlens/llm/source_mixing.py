"""Sample documents so that their tokens meet target shares by source, language and topic.

Iterative proportional fitting: token weights of the cells (source, language, topic) are scaled to
each set of shares in turn until all hold. No cell can give more than its documents hold, times the
copies allowed of each; a cell that reaches this bound stays there, and the cells beside it make up for it.
The weights become the expected number of copies of a document, and every row is drawn by it. Targets that
the corpus can't supply are told with each row.

Values without a share of their own count under ``OTHER``. The number of cells therefore follows from
the targets alone and never from the data, so the cell totals can be fitted on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"
Targets = Mapping[str, Mapping[str, float]]


SWEEPS = 2_000


def fill(weights: np.ndarray, bounds: np.ndarray, total: float) -> float:
    """The factor at which ``weights``, none above its bound, add up to ``total``; the least that reaches all bounds if none does."""
    held = weights > 0
    if not held.any():
        return 0.0
    reach = bounds[held] / weights[held]
    order = np.argsort(reach)
    reach, weights, bounds = reach[order], weights[held][order], bounds[held][order]
    full, rest = np.cumsum(bounds) - bounds, np.cumsum(weights[::-1])[::-1]
    factor = (total - full) / rest  # with the cells before each one at their bounds
    fits = np.flatnonzero(factor <= reach)
    return max(0.0, float(factor[fits[0]])) if len(fits) else float(reach[-1])


def rake(tokens: np.ndarray, shares: list[np.ndarray], total: float, most: float = 1, tolerance: float = 1e-9) -> np.ndarray:
    """``tokens`` scaled so that its totals along each axis are these ``shares`` of ``total``, no cell by more than ``most``.

    Shares of values that hold no tokens go to the others. Where no weights can meet all shares
    together, the result is where the scaling comes to rest, or stands after SWEEPS sweeps.
    """
    if not tokens.sum():
        return tokens.astype(float)
    bounds = most * tokens.astype(float)
    factors = [np.ones(n) for n in tokens.shape]

    def free(skip: int | None) -> np.ndarray:
        """The tokens times the factors of all axes but one."""
        out = tokens.astype(float)
        for axis, factor in enumerate(factors):
            if axis != skip:
                out = out * factor.reshape([-1 if i == axis else 1 for i in range(tokens.ndim)])
        return out

    fitted = bounds
    for _ in range(SWEEPS):
        before = fitted
        for axis, share in enumerate(shares):
            weights, room = (np.moveaxis(x, axis, 0).reshape(len(share), -1) for x in (free(axis), bounds))
            want = np.where(room.sum(1) > 0, share, 0.0)
            if want.sum() > 0:
                factors[axis] = np.array([fill(*row) for row in zip(weights, room, want / want.sum() * total)])
        fitted = np.minimum(free(None), bounds)
        if np.abs(fitted - before).max() <= tolerance * total:
            break
    return fitted


def shortfalls(fitted: np.ndarray, shares: list[np.ndarray]) -> list[np.ndarray]:
    """By axis, how far the share of each value in ``fitted`` stays below its target."""
    all_, found = max(fitted.sum(), 1e-300), []
    for axis, share in enumerate(shares):
        have = fitted.sum(tuple(i for i in range(fitted.ndim) if i != axis)) / all_
        found.append(np.maximum(share / max(share.sum(), 1e-300) - have, 0.0))
    return found


def mix(docs: DataFrame, targets: Targets, tokens: Column, keep: float, seed: int = 0,
        id_col: str = "doc_id", most_copies: int = 1) -> DataFrame:
    """``docs`` with ``probability`` (double), ``sampled`` (boolean), ``copies`` (long) and ``shortfall`` (map of doubles).

    The mix is to hold ``keep`` times the tokens of ``docs``. ``probability`` is the chance of a document to be
    in it, and ``copies`` how often it is, up to ``most_copies``. ``shortfall`` gives for each column of
    ``targets`` how far the expected share of the row's own value stays below its target: 0 where it is met.

    ``targets`` maps each column to the token shares of its values; ``OTHER`` stands for null and all
    values not named. A draw depends on the row's id, its number of tokens and ``seed`` only, so a run
    can be repeated, and rows that repeat an id share its draw. Documents without tokens weigh nothing
    and take their cell's probability. No documents give an empty table.
    """
    values = {c: [*(v for v in shares if v != OTHER), OTHER] for c, shares in targets.items()}
    cell = {c: F.coalesce(F.array_position(F.array(*map(F.lit, v[:-1])), F.col(c).cast("string")), F.lit(0))
            if len(v) > 1 else F.lit(0) for c, v in values.items()}
    # place 0 is OTHER, the named values follow
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than any name in use
    names, weight = [f"{free}{i}" for i in range(len(cell))], f"{free}tokens"
    keys = [k.cast("int").alias(n) for n, k in zip(names, cell.values())]
    rows = docs.select("*", F.coalesce(tokens, F.lit(0)).cast("bigint").alias(weight), *keys)
    total = np.zeros([len(v) for v in values.values()])
    for row in rows.groupBy(*names).agg(F.sum(weight).alias("n")).collect():
        total[tuple(row[n] for n in names)] = row.n
    shares = [np.array([targets[c].get(v, 0.0) for v in [OTHER, *own[:-1]]]) for c, own in values.items()]
    fitted = rake(total, shares, keep * total.sum(), most_copies)
    chance = np.divide(fitted, total, out=np.zeros_like(total), where=total > 0)
    place = F.lit(0)
    for name, size in zip(names, total.shape):
        place = place * size + F.col(name)
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col, weight), F.lit(1 << 53)) / float(1 << 53)
    listed = lambda numbers, at: F.element_at(F.array(*(F.lit(float(x)) for x in numbers)), at + 1)
    expected = f"{free}expected"
    short = [x for c, name, own in zip(values, names, shortfalls(fitted, shares)) for x in (F.lit(c), listed(np.round(own, 6), F.col(name)))]
    return (rows.withColumn(expected, listed(chance.ravel(), place))
            .withColumn("probability", F.least(expected, F.lit(1.0)))
            .withColumn("copies", (F.floor(expected) + (draw < F.col(expected) - F.floor(expected)).cast("bigint")))
            .withColumn("sampled", F.col("copies") > 0)
            .withColumn("shortfall", F.create_map(*short)).drop(weight, expected, *names))
