"""The chain field against trying every sequence of tags."""

import itertools

import numpy as np

from basketlens.llm import chain_field


def test_decoding_equals_trying_all_tags():
    rng = np.random.default_rng(1)
    for kinds in (1, 2):
        tags = 2 * kinds + 1
        for _ in range(40):
            steps = np.where(chain_field._allowed(tags), rng.normal(size=(tags + 1, tags)), chain_field.NEVER)
            field = chain_field.Field(rng.normal(size=(20, tags)), steps)
            counts = rng.integers(0, 5, 6)
            features = rng.integers(0, 20, (counts.sum(), 2))
            found, at = chain_field.decode(field, counts, features), 0
            for n in counts.tolist():
                worth = field.weights[features[at:at + n]].sum(1)
                ways = itertools.product(range(tags), repeat=n) if n else [()]
                value = lambda way: sum(worth[i, t] for i, t in enumerate(way)) + sum(steps[a, b] for a, b in zip((tags, *way), way))
                assert tuple(found[at:at + n]) == max(ways, key=value)
                at += n


def test_training_learns_what_features_and_order_tell():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 1500)
    features = rng.integers(0, 50, (counts.sum(), 2)) + np.array([0, 50])
    first = np.zeros(len(features), bool)
    first[np.cumsum(counts) - counts] = True
    truth = np.where(features[:, 0] < 10, 1, 0)
    for i in range(1, len(truth)):
        if not first[i] and truth[i - 1] > 0 and features[i, 1] > 75:
            truth[i] = 2
    field = chain_field.fit(counts, features, truth, 1, 100)
    assert (chain_field.decode(field, counts, features) == truth).mean() > 0.99
