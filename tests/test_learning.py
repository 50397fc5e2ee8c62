"""Learned models checked by their laws: k-means is a fixed point; the held-out classifier and
regression do at least as well as per-tier baselines from the training rows."""

import math

import numpy as np

from basketlens.jobs import analytics as jobs
from basketlens.sources.tables import purchases


def test_kmeans_is_a_fixed_point(spark, sf01):
    out = jobs.kmeans_customer_segments(spark, sf01).toPandas()
    assert set(out["cluster"]) == {0, 1, 2}
    pts = out[["spend_z", "rating_z", "items_z"]].to_numpy()
    centres = np.stack([pts[out["cluster"] == c].mean(axis=0) for c in range(3)])
    d = np.sqrt(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(pts)), out["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    assert np.allclose(own, out["distance"], rtol=1e-6, atol=1e-9)


def _train_test(spark, root):
    rows = purchases(spark, root).toPandas()
    test = rows["customer_id"] % 10 == 0
    return rows[~test], rows[test]


def test_classifier_beats_tier_shares(spark, sf01):
    labels = ["Satisfied", "Neutral", "Unsatisfied"]
    train, _ = _train_test(spark, sf01)
    train = train[train["satisfaction_level"].isin(labels)]
    out = jobs.satisfaction_classifier(spark, sf01).toPandas()
    probs = out[["p_satisfied", "p_neutral", "p_unsatisfied"]].to_numpy()
    assert np.allclose(probs.sum(axis=1), 1.0)
    idx = out["label"].map({v: i for i, v in enumerate(labels)}).to_numpy()
    model_loss = -np.log(np.clip(probs[np.arange(len(out)), idx], 1e-6, None)).mean()
    shares = train.groupby("membership_type")["satisfaction_level"].value_counts(normalize=True)
    overall = train["satisfaction_level"].value_counts(normalize=True)
    test_rows = purchases(spark, sf01).where("customer_id % 10 = 0").toPandas()
    test_rows = test_rows[test_rows["satisfaction_level"].isin(labels)]
    assert len(test_rows) == len(out)

    def base_p(r):
        key = (r["membership_type"], r["satisfaction_level"])
        if r["membership_type"] in shares.index.get_level_values(0):
            return shares.get(key, 0.0)
        return overall.get(r["satisfaction_level"], 0.0)

    base_loss = -np.log(np.clip(test_rows.apply(base_p, axis=1).to_numpy(), 1e-6, None)).mean()
    assert model_loss <= 1.01 * base_loss


def test_regression_beats_tier_means(spark, sf01):
    train, test = _train_test(spark, sf01)
    out = jobs.spend_regression(spark, sf01).toPandas()
    assert len(out) == len(test)
    rmse = math.sqrt(((out["actual"] - out["predicted"]) ** 2).mean())
    means = train.groupby("membership_type", dropna=False)["total_spend"].mean()
    base = test["membership_type"].map(means).fillna(train["total_spend"].mean())
    base_rmse = math.sqrt(((test["total_spend"] - base) ** 2).mean())
    assert rmse <= 1.01 * base_rmse


def test_repeat_purchases_are_predicted_from_the_past(spark, sf01):
    out = jobs.repeat_purchase_scores(spark, sf01).toPandas()
    rows = purchases(spark, sf01).dropna(subset=["days_since_last_purchase"]).toPandas()
    days = rows.groupby("customer_id")["days_since_last_purchase"]
    known, again = days.max() >= 14, days.min() < 14
    test = known.index % 10 == 0
    share = again[known & ~test].mean()
    assert sorted(out["customer_id"]) == sorted(known.index[known & test])
    label = again.loc[out["customer_id"]].to_numpy()
    assert (out["bought_again"].to_numpy() == label).all()
    loss = lambda p: -np.where(label, np.log(np.clip(p, 1e-6, 1 - 1e-6)), np.log(1 - np.clip(p, 1e-6, 1 - 1e-6))).mean()
    assert loss(out["p_bought_again"].to_numpy()) <= 1.02 * loss(np.full(len(out), share))


def test_later_purchases_of_scored_accounts_change_no_score(spark, sf01):
    from pyspark.sql import functions as F

    from basketlens.operators.learning import repeat_purchase_scores

    rows = purchases(spark, sf01)
    fewer = rows.where((F.col("customer_id") % 10 != 0) | (F.col("days_since_last_purchase") >= 14))
    scores = lambda df: {r["customer_id"]: round(r["p_bought_again"], 9) for r in repeat_purchase_scores(df).collect()}
    assert scores(rows) == scores(fewer)
