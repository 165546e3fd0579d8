"""Exact neighbours, fully grown trees and principal components against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from tessera.operators.pca import fit_pca
from tessera.plans import credit

POINT = [f"f{i}" for i in range(4)]


def _points(spark, n, seed=0, copies=0):
    """Made-up points in tight groups, the first one repeated ``copies`` times."""
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 10, (12, 4))[rng.integers(0, 12, n)] + rng.normal(0, 0.4, (n, 4))
    x[:copies] = x[0]
    rows = [(i, i % 2, *map(float, p)) for i, p in enumerate(x)]
    return x, spark.createDataFrame(rows, "app_id long, label int, " + ", ".join(f"{c} double" for c in POINT))


def test_prepared_applications_lie_in_no_more_partitions_than_cores(spark, sf01):
    prepared = credit.prepare(spark, sf01)
    assert prepared.train.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "app_id long, label double, x array<double>").withColumn("features", array_to_vector("x"))


def test_forests_read_only_labels_and_features(spark, monkeypatch):
    rows = _vectors(spark, [(i, float(i % 2), [float(i % 2), float(i)]) for i in range(40)])
    seen, fit = [], credit.fit_random_forest
    monkeypatch.setattr(credit, "fit_random_forest", lambda train, *rest: seen.append(train.columns) or fit(train, *rest))
    grid = credit._forest_grid(credit.Prepared(rows, rows, ["a", "b"]), (1, 2), (1,))
    assert seen == [["label", "features"]] * 2 and len(grid.rows) == 2


def test_components_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    x = rng.poisson(0.4, (300, 12)) * np.arange(1, 13)
    postings = [(i, j, float(x[i, j])) for i in range(300) for j in range(12) if x[i, j]]
    model = fit_pca(spark.createDataFrame(postings, "doc long, pos int, x double").repartition(20), 12, 3, n_rows=300)
    values, vectors = np.linalg.eigh(np.cov(x.T))
    assert np.allclose(model.variances, values[::-1][:3])
    assert np.allclose(np.abs(model.components.T @ vectors[:, ::-1][:, :3]), np.eye(3), atol=1e-6)
