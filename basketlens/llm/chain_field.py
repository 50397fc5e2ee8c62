"""A linear-chain conditional random field in numpy: many short chains at once, with hashed features.

Tags are 0 for outside, and a pair for each kind of span: 2k - 1 begins one of kind k, 2k continues it. Chains
are given by their lengths; items stand one chain after the other, each with a fixed number of feature ids.
All chains are stepped through together, so a batch costs as many array operations as its longest chain has items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NEVER = -1e9
_PENALTY = 0.02
_RATE = 0.3


@dataclass(frozen=True)
class Field:
    """Weights of features by tag, and of a tag after another; the last row of ``steps`` is for a chain's first tag."""

    weights: np.ndarray
    steps: np.ndarray


def _columns(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a chain: the chains that reach it, and the item each has there."""
    begin, order, place = np.cumsum(counts) - counts, np.argsort(-counts, kind="stable"), 0
    falling = -counts[order]
    while (n := int(np.searchsorted(falling, -place, "left"))) > 0:
        yield order[:n], begin[order[:n]] + place
        place += 1


def _allowed(tags: int) -> np.ndarray:
    """Whether a tag may follow another, and begin a chain: spans continue only what has begun."""
    before, now = np.arange(tags + 1)[:, None], np.arange(tags)[None, :]
    inside = (now > 0) & (now % 2 == 0)
    return ~inside | (before < tags) & ((before == now) | (before == now - 1))


def decode(field: Field, counts: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The likeliest tags of all items, by the Viterbi algorithm in every chain."""
    tags = field.weights.shape[1]
    out = np.zeros(len(features), np.int8)
    if not len(features):
        return out
    worth = field.weights[features].sum(1)
    best, back, path = np.zeros((len(counts), tags), worth.dtype), np.zeros((len(features), tags), np.int8), []
    for place, (chains, items) in enumerate(_columns(counts)):
        if place:
            ways = best[chains][:, :, None] + field.steps[:tags]
            back[items] = ways.argmax(1)
            best[chains] = ways.max(1) + worth[items]
        else:
            best[chains] = field.steps[tags] + worth[items]
        path.append((chains, items))
    tag = best.argmax(1)
    for chains, items in reversed(path):
        out[items] = tag[chains]
        tag[chains] = back[items, tag[chains]]
    return out


def fit(counts: np.ndarray, features: np.ndarray, truth: np.ndarray, kinds: int, room: int, rounds: int = 100) -> Field:
    """The field of ``kinds`` kinds of spans that makes the tags ``truth`` likeliest, with a penalty on large weights.

    Feature ids lie below ``room``. Without any items, the field tags everything as outside.
    """
    tags = 2 * kinds + 1
    steps = np.where(_allowed(tags), 0.0, NEVER)
    weights = np.zeros((room, tags))
    if not len(features):
        weights[:, 0] = 1.0
        return Field(weights, steps)
    columns, right = list(_columns(counts)), np.eye(tags)[truth]
    order = np.argsort(features, axis=None, kind="stable")
    item = order // features.shape[1]
    used, bounds = np.unique(features.ravel()[order], return_index=True)
    seen = np.zeros_like(steps)
    begins = np.cumsum(counts) - counts
    previous = np.append(tags, truth[:-1])
    previous[begins[counts > 0]] = tags
    np.add.at(seen, (previous, truth), 1)
    power_w, power_s = np.full((len(used), tags), 1e-8), np.full_like(steps, 1e-8)
    for _ in range(rounds):
        worth = weights[features].sum(1)
        ahead, behind = np.zeros((len(counts), tags)), np.zeros((len(counts), tags))
        reach = []
        for place, (chains, items) in enumerate(columns):
            reach.append(ahead[chains])
            came = np.logaddexp.reduce(ahead[chains][:, :, None] + steps[:tags], axis=1) if place else steps[tags]
            ahead[chains] = came + worth[items]
        total = np.logaddexp.reduce(ahead, axis=1)
        slope, expected = np.empty_like(worth), np.zeros_like(steps)
        for place in range(len(columns) - 1, -1, -1):
            chains, items = columns[place]
            after = worth[items] + behind[chains] - total[chains][:, None]
            if place:
                joint = np.exp(reach[place][:, :, None] + steps[:tags] + after[:, None, :])
                expected[:tags] += joint.sum(0)
                own = joint.sum(1)
                behind[chains] = np.logaddexp.reduce(steps[:tags] + (worth[items] + behind[chains])[:, None, :], axis=2)
            else:
                own = np.exp(steps[tags] + after)
                expected[tags] += own.sum(0)
            slope[items] = right[items] - own
        grown = np.add.reduceat(slope[item], bounds) - _PENALTY * weights[used]
        turned = np.where(steps > NEVER / 2, seen - expected - _PENALTY * steps, 0)
        power_w += grown**2
        power_s += turned**2
        weights[used] += _RATE * grown / np.sqrt(power_w)
        steps = steps + _RATE * turned / np.sqrt(power_s)
    return Field(weights, steps)
