"""k-means clustering and scoring clusters against known classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.classifiers import assemble


def fit_kmeans(df: DataFrame, columns: Sequence[str], k: int = 2, seed: int = 42, init: str = "random"):
    """MLlib k-means on the given numeric columns; returns (model, assembled frame)."""
    data = assemble(df, columns, "features")
    model = KMeans(k=k, seed=seed, initMode=init, featuresCol="features", predictionCol="cluster").fit(data)
    return model, data


def kmeans_elbow(df: DataFrame, columns: Sequence[str], ks: Sequence[int] = range(1, 11), seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares per k from a random start.

    k = 1 has the closed form n * sum of population variances (MLlib rejects k = 1).
    """
    spark = df.sparkSession
    data = assemble(df, columns, "features").select("features").persist()
    try:
        rows = []
        for k in ks:
            if k == 1:
                row = df.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in columns]).first()
                wcss = float(row["n"]) * sum(float(row[c] or 0.0) for c in columns)
            else:
                model = KMeans(k=k, seed=seed, initMode="random", featuresCol="features").fit(data)
                wcss = float(model.summary.trainingCost)
            rows.append((int(k), wcss))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "k int, wcss double")


def majority_mapping(assignments: DataFrame, cluster: str = "cluster", label: str = "label") -> DataFrame:
    """Each cluster's majority label (ties go to label 1): ``(cluster, mapped)``."""
    counts = assignments.groupBy(cluster).agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros")
    )
    return counts.select(cluster, F.when(F.col("ones") >= F.col("zeros"), 1).otherwise(0).alias("mapped"))


def cluster_predictions(assignments: DataFrame, cluster: str = "cluster", label: str = "label") -> DataFrame:
    """Rows with ``prediction`` = their cluster's majority label."""
    mapping = majority_mapping(assignments, cluster, label)
    return assignments.join(F.broadcast(mapping), cluster).withColumn("prediction", F.col("mapped"))

