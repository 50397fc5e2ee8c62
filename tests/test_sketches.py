"""Approximate queries checked against exact brute-force answers within their stated bounds."""

import numpy as np
import pandas as pd

from basketlens.jobs import analytics as jobs
from basketlens.sources.tables import purchases


def _rows(spark, root):
    p = purchases(spark, root).toPandas()
    p = p[p["days_since_last_purchase"].notna()].copy()
    p["purchase_date"] = pd.Timestamp("2026-07-01") - pd.to_timedelta(p["days_since_last_purchase"], unit="D")
    p["purchase_date"] = p["purchase_date"].dt.date
    return p


def test_distinct_customers_within_five_percent(spark, sf01):
    p = _rows(spark, sf01)
    exact = p.groupby("purchase_date")["customer_id"].nunique()
    orders = p.groupby("purchase_date").size()
    out = jobs.approx_distinct_customers_per_day(spark, sf01).toPandas().set_index("purchase_date")
    assert len(out) == len(exact)
    for d, n in exact.items():
        est = out.loc[d, "customers_estimate"]
        assert out.loc[d, "orders"] == orders[d]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_spend_quantiles_rank_bounds(spark, sf01):
    p = purchases(spark, sf01).toPandas()
    out = jobs.approx_spend_quantiles_by_tier(spark, sf01).toPandas()
    for _, r in out.iterrows():
        tier = p[p["membership_type"] == r["membership_type"]] if r["membership_type"] is not None \
            else p[p["membership_type"].isna()]
        x = tier["total_spend"].dropna().to_numpy()
        n = len(tier)
        assert r["rows"] == n and r["value"] in set(x)
        assert (x < r["value"]).sum() <= r["q"] * n + 0.01 * n
        assert (x <= r["value"]).sum() >= r["q"] * n - 0.01 * n


def test_median_rank_bounds(spark, sf01):
    p = _rows(spark, sf01)
    out = jobs.approx_median_order_value_per_day(spark, sf01).toPandas()
    groups = dict(list(p.groupby("purchase_date")))
    assert len(out) == len(groups)
    for _, r in out.iterrows():
        x = groups[r["purchase_date"]]["total_spend"].to_numpy()
        n = len(x)
        assert r["orders"] == n
        assert (x < r["median_spend"]).sum() < 0.5 * n + 0.01 * n + 1
        assert (x <= r["median_spend"]).sum() >= 0.5 * n - 0.01 * n - 1
