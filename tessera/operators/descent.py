"""Batch gradient descent for linear least squares on a cached DataFrame.

Each iteration is one aggregate of d + 1 sums over the rows; only the weight vector
(d numbers) lives on the driver, so plans never grow with the iteration count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _residual(features: Sequence[str], label: str, weights: Sequence[float]):
    pred = F.lit(0.0)
    for f, w in zip(features, weights):
        pred = pred + F.lit(float(w)) * F.col(f)
    return F.col(label) - pred


def least_squares_step(df: DataFrame, features: Sequence[str], label: str, weights: Sequence[float]) -> DataFrame:
    """One row: n, cost = sum r^2 and g_j = sum x_j * r, with r = y - w.x."""
    r = _residual(features, label, weights)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(r * r).alias("cost"),
        *[F.sum(F.col(f) * r).alias(f"g_{f}") for f in features],
    )


def fit_linear_gd(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    iterations: int = 10,
    rate: float = 1e-7,
    grow: float = 1.15,
    shrink: float = 0.5,
) -> DataFrame:
    """Fit ``label ~ features`` from zero weights by batch gradient descent.

    Iteration i computes the cost at the current weights and the gradient sums in one
    pass, adapts the rate from iteration 2 on (times ``grow`` when the cost fell, times
    ``shrink`` otherwise), and applies w += rate * (2/n) * sum(x * r). The result has one
    row per iteration with the cost, the rate used and the weights after the update.
    """
    spark: SparkSession = df.sparkSession
    data = df.select(*features, label).persist()
    try:
        w = [0.0] * len(features)
        history = []
        prev_cost = None
        a = rate
        for i in range(1, iterations + 1):
            row = least_squares_step(data, features, label, w).first()
            n, cost = row["n"], row["cost"]
            if n == 0:
                break
            if prev_cost is not None:
                a = a * grow if cost < prev_cost else a * shrink
            grads = [row[f"g_{f}"] for f in features]
            w = [wj + a * (2.0 / n) * gj for wj, gj in zip(w, grads)]
            history.append((i, float(cost), float(a), *[float(x) for x in w]))
            prev_cost = cost
    finally:
        data.unpersist()
    schema = T.StructType(
        [
            T.StructField("iteration", T.IntegerType()),
            T.StructField("cost", T.DoubleType()),
            T.StructField("rate", T.DoubleType()),
        ]
        + [T.StructField(f"w_{f}", T.DoubleType()) for f in features]
    )
    return spark.createDataFrame(history, schema)



def _weights_frame(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """The weight vector as a ``(pos, w)`` table; it has vocabulary size, so it is broadcast."""
    rows = [(int(i), float(v)) for i, v in enumerate(weights)]
    return spark.createDataFrame(rows, "pos int, w double")


def logistic_gradient(
    postings: DataFrame,
    examples: DataFrame,
    weights: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, float, int]:
    """Gradient and cost of class-weighted L2 logistic loss at ``weights``.

    ``postings``: ``(doc, pos, x)`` sparse features; ``examples``: ``(doc, y, c)`` with
    label y and class weight c; the last weight is the intercept (feature 1). Over the m
    examples: gradient_j = sum c * x_j * (p - y) / m + 2 * l2 * w_j and cost =
    sum c * loss / m + l2 * |w|^2, with the intercept penalised too. The loss uses the
    stable form max(z, 0) - y z + log(1 + exp(-|z|)). One Spark job returns the whole
    gradient: per-position sums plus one extra row for the intercept and the cost.
    """
    spark = postings.sparkSession
    intercept = float(weights[-1])
    w = F.broadcast(_weights_frame(spark, weights[:-1]))
    z = postings.join(w, "pos").groupBy("doc").agg(F.sum(F.col("x") * F.col("w")).alias("zx"))
    scored = examples.join(z, "doc", "left").withColumn("z", F.coalesce(F.col("zx"), F.lit(0.0)) + F.lit(intercept))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))
    loss = F.greatest(F.col("z"), F.lit(0.0)) - F.col("y") * F.col("z") + F.log1p(F.exp(-F.abs(F.col("z"))))
    resid = scored.select("doc", (F.col("c") * (p - F.col("y"))).alias("r"), (F.col("c") * loss).alias("l"))
    per_pos = postings.join(resid.select("doc", "r"), "doc").groupBy("pos").agg(
        F.sum(F.col("x") * F.col("r")).alias("g"), F.lit(0.0).alias("cost"), F.lit(0).cast("long").alias("m")
    )
    extra = resid.agg(
        F.lit(len(weights) - 1).alias("pos"), F.sum("r").alias("g"), F.sum("l").alias("cost"),
        F.count(F.lit(1)).alias("m"),
    )
    rows = per_pos.unionByName(extra).collect()
    grad = np.zeros(len(weights))
    cost_sum, m = 0.0, 0
    for r in rows:
        if r["m"]:
            m, cost_sum = int(r["m"]), float(r["cost"] or 0.0)
            grad[-1] = float(r["g"] or 0.0)
        else:
            grad[int(r["pos"])] = float(r["g"] or 0.0)
    if m == 0:
        return 2.0 * l2 * weights, float(l2 * weights @ weights), 0
    grad = grad / m + 2.0 * l2 * weights
    cost = cost_sum / m + l2 * float(weights @ weights)
    return grad, cost, m


def fit_logistic_gd(
    postings: DataFrame,
    examples: DataFrame,
    n_features: int,
    iterations: int = 15,
    rate: float = 0.01,
    l2: float = 0.01,
    tol: float | None = 1e-7,
    batch: int | None = None,
    init_std: float = 0.1,
    seed: int = 12345,
) -> tuple[np.ndarray, list]:
    """Gradient descent for weighted logistic regression on sparse postings.

    Weights (``n_features`` plus an intercept) start from N(0, ``init_std``) drawn with a
    seeded generator. Each step takes the gradient over all examples, or with ``batch``
    over a keyed Bernoulli sample of about ``batch`` examples (seeded 1 + step), then
    w -= rate * gradient; with ``tol`` it stops once the cost changed by less than tol.
    Returns the weights and the per-step history ``(step, cost, examples)``.
    """
    from tessera.operators.sampling import bernoulli_sample

    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, init_std, size=n_features + 1)
    post = postings.select("doc", "pos", "x").repartition("doc").persist()
    ex = examples.select("doc", "y", "c").persist()
    history = []
    try:
        total = ex.count()
        prev = None
        for step in range(1, iterations + 1):
            if batch is not None and total > 0:
                sample = bernoulli_sample(ex, "doc", batch / total, 1 + step)
                batch_post = post.join(sample.select("doc"), "doc", "left_semi")
                grad, cost, m = logistic_gradient(batch_post, sample, weights, l2)
            else:
                grad, cost, m = logistic_gradient(post, ex, weights, l2)
            weights = weights - rate * grad
            history.append((step, float(cost), int(m)))
            if tol is not None and prev is not None and abs(cost - prev) < tol:
                break
            prev = cost
    finally:
        post.unpersist()
        ex.unpersist()
    return weights, history
