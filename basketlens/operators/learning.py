"""Learned alternatives to the fixed rules: customer clusters, a satisfaction classifier and
an order-value regression, all with Spark ML (distributed fitting, no data on the driver).

Held-out evaluation uses a deterministic account-based split: accounts whose id
is a multiple of ten are held out.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.schema import ALLOWED_VALUES
from basketlens.sources.tables import in_small_tasks

SATISFACTION_LABELS = ALLOWED_VALUES["satisfaction_level"]
_Z = ["spend_z", "rating_z", "items_z"]


def held_out(c: Column) -> Column:
    """True for rows of held-out accounts (id a multiple of ten)."""
    return F.pmod(c, F.lit(10)) == 0


# ---------------------------------------------------------------- clustering

def standardised(customers: DataFrame) -> DataFrame:
    """Accounts with spend, rating and items standardised (population sd; a zero sd gives 0)."""
    rows = (customers.where(F.col("lifetime_spend").isNotNull() & F.col("avg_rating").isNotNull()
                            & F.col("total_items").isNotNull())
            .select("customer_id", F.col("lifetime_spend").cast("double").alias("s"),
                    F.col("avg_rating").cast("double").alias("r"), F.col("total_items").cast("double").alias("i")))
    stats = rows.agg(*[x for c in ("s", "r", "i") for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"d_{c}"))]).first()

    def z(c):
        mean, sd = stats[f"m_{c}"], stats[f"d_{c}"]
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.lit(0.0)
        return (F.col(c) - F.lit(mean)) / F.lit(sd)

    return rows.select("customer_id", z("s").alias("spend_z"), z("r").alias("rating_z"), z("i").alias("items_z"))


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (ties to the lower number) and the distance to it."""
    d2 = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(_Z, centre)) for centre in centres]
    best_i, best_d = F.lit(0), d2[0]
    for i, d in enumerate(d2[1:], start=1):
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return points.select("customer_id", *_Z, best_i.cast("int").alias("cluster"), F.sqrt(best_d).alias("distance"))


def kmeans_segments(customers: DataFrame, k: int = 3, seed: int = 42,
                    tolerance: float = 1e-9) -> DataFrame:
    """Cluster accounts into ``k`` groups on standardised spend, rating and items.

    Spark ML's k-means (k-means|| start, distributed Lloyd iterations) finds the
    clusters; further Lloyd rounds, each one distributed pass that sends only
    the k centre means to the driver, then run until the centres stop moving,
    so every centre is the mean of its members and every account sits in its
    nearest cluster. A cluster left empty restarts at the account farthest from
    its centre.
    """
    points = standardised(customers).persist()
    try:
        distinct = points.select(*_Z).distinct().limit(k).count()
        if distinct == 0:
            return _assign(points, [[0.0, 0.0, 0.0]]).limit(0)
        k_eff = min(k, distinct)
        vec = VectorAssembler(inputCols=_Z, outputCol="features").transform(points)
        model = KMeans(k=k_eff, seed=seed, maxIter=50, tol=1e-6, featuresCol="features").fit(vec)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        while len(centres) < k_eff:
            centres.append(centres[-1])
        while True:
            assigned = _assign(points, centres)
            means = {r["cluster"]: [r[c] for c in _Z]
                     for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in _Z]).collect()}
            new = []
            for i in range(k_eff):
                if i in means:
                    new.append([float(v) for v in means[i]])
                else:
                    far = assigned.orderBy(F.col("distance").desc(), F.col("customer_id")).first()
                    new.append([float(far[c]) for c in _Z])
            shift = max(math.dist(a, b) for a, b in zip(centres, new))
            centres = new
            if shift <= tolerance and len(means) == k_eff:
                break
        return _assign(points, centres)
    finally:
        points.unpersist()


# ---------------------------------------------------------------- supervised models

def _features(numeric: list[str], categorical: str = "membership_type") -> list:
    """Feature stages: tier one-hot (unseen tiers share one slot), numeric values with
    missing ones imputed by the training mean, plus a missing-value indicator per column."""
    indexer = StringIndexer(inputCol=categorical, outputCol="_tier_idx", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=["_tier_idx"], outputCols=["_tier_vec"], dropLast=False)
    cols = ["_tier_vec"] + [f"_{c}_filled" for c in numeric] + [f"_{c}_missing" for c in numeric]
    return [indexer, onehot, VectorAssembler(inputCols=cols, outputCol="features")]


def _prepare(rows: DataFrame, numeric: list[str]) -> DataFrame:
    out = rows.withColumn("membership_type", F.coalesce(F.col("membership_type"), F.lit("")))
    for c in numeric:
        out = out.withColumn(c, F.col(c).cast("double"))
        out = out.withColumn(f"_{c}_missing", F.col(c).isNull().cast("double"))
    return out


def _filled(train: DataFrame, rows: DataFrame, numeric: list[str]) -> DataFrame:
    """``rows`` with missing numbers replaced by the training mean, or by 0 where a column has none."""
    means = train.agg(*[F.avg(c).alias(c) for c in numeric]).first()
    return rows.withColumns({f"_{c}_filled": F.coalesce(F.col(c), F.lit(float(means[c] or 0.0))) for c in numeric})


_CLASSIFIER_NUMERIC = ["total_spend", "items_purchased", "average_rating", "discount_applied", "age"]


def satisfaction_classifier(purchases: DataFrame, reg: float = 0.0, max_iter: int = 60) -> DataFrame:
    """Fit a multinomial logistic regression of the satisfaction level on the training
    accounts and score the held-out rows with class probabilities."""
    labelled = purchases.where(F.col("satisfaction_level").isin(*SATISFACTION_LABELS))
    label_idx = F.element_at(F.create_map(*[x for i, v in enumerate(SATISFACTION_LABELS)
                                            for x in (F.lit(v), F.lit(float(i)))]), F.col("satisfaction_level"))
    columns = ["customer_id", "satisfaction_level", "membership_type", *_CLASSIFIER_NUMERIC]
    data = _prepare(labelled.select(*columns, label_idx.alias("label_idx")), _CLASSIFIER_NUMERIC)
    stages = _features(_CLASSIFIER_NUMERIC)
    lr = LogisticRegression(family="multinomial", labelCol="label_idx", featuresCol="features",
                            regParam=reg, maxIter=max_iter, tol=1e-6)
    train = in_small_tasks(data.where(~held_out(F.col("customer_id")))).persist()
    try:
        model = Pipeline(stages=stages + [lr]).fit(_filled(train, train, _CLASSIFIER_NUMERIC))
        tested = _filled(train, data.where(held_out(F.col("customer_id"))), _CLASSIFIER_NUMERIC)
    finally:
        train.unpersist()
    scored = model.transform(tested)
    p = vector_to_array(F.col("probability"))
    names = F.array(*[F.lit(v) for v in SATISFACTION_LABELS])
    return scored.select(
        "customer_id", F.col("satisfaction_level").alias("label"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        # a label that no training row has gets no probability
        *[F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)).alias(f"p_{v.lower()}") for i, v in enumerate(SATISFACTION_LABELS)])


_REGRESSION_NUMERIC = ["items_purchased", "discount_applied", "average_rating", "age"]


def spend_regression(purchases: DataFrame, reg: float = 1e-6) -> DataFrame:
    """Fit a linear model of order value on the training accounts and predict held-out rows."""
    purchases = purchases.select("customer_id", "total_spend", "membership_type", *_REGRESSION_NUMERIC)
    data = _prepare(purchases.where(F.col("total_spend").isNotNull()), _REGRESSION_NUMERIC)
    stages = _features(_REGRESSION_NUMERIC)
    lr = LinearRegression(labelCol="total_spend", featuresCol="features", solver="normal", regParam=reg)
    train = in_small_tasks(data.where(~held_out(F.col("customer_id")))).persist()
    try:
        model = Pipeline(stages=stages + [lr]).fit(_filled(train, train, _REGRESSION_NUMERIC))
        tested = _prepare(purchases.where(held_out(F.col("customer_id"))), _REGRESSION_NUMERIC)
        tested = _filled(train, tested, _REGRESSION_NUMERIC)
    finally:
        train.unpersist()
    scored = model.transform(tested)
    return scored.select("customer_id", F.col("total_spend").alias("actual"),
                         F.col("prediction").cast("double").alias("predicted"))


_HISTORY = ["orders", "recency", "days_known", "spend", "items"]


def repeat_purchase_scores(purchases: DataFrame, horizon: int = 14) -> DataFrame:
    """Predict which accounts buy again in the last ``horizon`` days, from what they did before.

    A logistic regression learns from the training accounts and scores the held-out ones. Purchases within
    the horizon are only used as the outcome. Without both outcomes among the training accounts, each
    held-out account gets their share. Purchases without a date are left out.
    """
    ago = F.col("days_since_last_purchase")
    before = ago >= horizon
    past = lambda c: F.when(before, c)
    history = purchases.where(ago.isNotNull()).groupBy("customer_id").agg(
        F.log1p(F.count_if(before)).alias("orders"), F.min(past(ago)).cast("double").alias("recency"), F.max(past(ago)).cast("double").alias("days_known"),
        F.log1p(F.greatest(F.avg(past(F.col("total_spend"))), F.lit(0.0))).alias("spend"), F.avg(past(F.col("items_purchased"))).alias("items"),
        (F.count_if(~before) > 0).alias("bought_again")).where("recency is not null")
    rows = history.fillna(0.0, _HISTORY).persist()
    try:
        train = rows.where(~held_out(F.col("customer_id"))).withColumn("label", F.col("bought_again").cast("double"))
        tested, share = rows.where(held_out(F.col("customer_id"))), train.agg(F.avg("label")).first()[0]
        if not share or share == 1.0:
            return tested.select("customer_id", "bought_again", F.lit(float(share or 0.0)).alias("p_bought_again"))
        assembler = VectorAssembler(inputCols=_HISTORY, outputCol="features")
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(assembler.transform(train))
        scored = model.transform(assembler.transform(tested))
        return scored.select("customer_id", "bought_again", vector_to_array("probability")[1].alias("p_bought_again"))
    finally:
        rows.unpersist()
