"""Principal components of sparse count vectors by randomized subspace iteration.

The covariance of a V-term vocabulary is V x V (200 MB at V = 5,000) and would have to
be built and decomposed in one place. Instead, each pass multiplies the covariance by a
V x l block (l = components + oversampling) inside the executors: every task projects
its documents onto the block and adds x * (x . block) into a partial V x l product, and
a second set of tasks adds up the partials, each for its own terms. The driver only orthonormalises V x l blocks and decomposes an
l x l matrix (Halko, Martinsson and Tropp, 2011).

Projection, like MLlib's PCA model, is x -> P^T x without centring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of a partial matrix that are sent at once, and tasks that add up partial matrices.
_MERGE_ROWS = 1000
_MERGE_TASKS = 64


@dataclass
class PcaModel:
    """Components as a V x k matrix (columns ordered by falling explained variance)."""

    components: np.ndarray
    variances: np.ndarray


def _per_doc(postings: DataFrame) -> DataFrame:
    """Each document's postings as two aligned arrays (bounded by its distinct terms)."""
    return postings.groupBy("doc").agg(
        F.collect_list(F.struct(F.col("pos").cast("int").alias("pos"), F.col("x").cast("double").alias("x"))).alias("p")
    ).select("doc", F.col("p.pos").alias("pos"), F.col("p.x").alias("x"))


def _gram_times(docs: DataFrame, block: np.ndarray) -> np.ndarray:
    """X^T X block, summed over all documents by Spark: returns a V x l matrix."""
    spark = docs.sparkSession
    dim, width = block.shape
    shared = spark.sparkContext.broadcast(block)

    def partial(batches):
        q = shared.value
        acc = np.zeros_like(q)
        touched = np.zeros(q.shape[0], dtype=bool)
        for pdf in batches:
            for pos, x in zip(pdf["pos"], pdf["x"]):
                idx = np.asarray(pos, dtype=np.int64)
                val = np.asarray(x, dtype=float)
                s = val @ q[idx]
                acc[idx] += np.outer(val, s)
                touched[idx] = True
        rows = np.nonzero(touched)[0]
        for at in range(0, len(rows), _MERGE_ROWS):
            some = rows[at : at + _MERGE_ROWS]
            yield pd.DataFrame({"pos": some.astype(np.int32), "v": list(acc[some])})

    def merge(batches):
        total: dict[int, np.ndarray] = {}
        for pdf in batches:
            for pos, v in zip(pdf["pos"], pdf["v"]):
                total[pos] = total[pos] + v if pos in total else v
        if total:
            yield pd.DataFrame({"pos": np.array(list(total), dtype=np.int32), "v": list(total.values())})

    # One partial matrix for each core, however many partitions the documents have. Each merging task
    # adds up the rows of its own terms.
    cores = spark.sparkContext.defaultParallelism
    partials = docs.coalesce(cores).mapInPandas(partial, "pos int, v array<double>")
    table = partials.repartition(min(cores, _MERGE_TASKS), "pos").mapInPandas(merge, "pos int, v array<double>").toArrow()
    shared.unpersist()
    out = np.zeros((dim, width))
    if table.num_rows:
        out[table["pos"].to_numpy()] = table["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return out


def fit_pca(
    postings: DataFrame,
    dim: int,
    k: int,
    n_rows: int | None = None,
    oversample: int = 10,
    power_iterations: int = 2,
    seed: int = 42,
) -> PcaModel:
    """Top ``k`` principal components of sparse rows ``(doc, pos, x)`` over ``dim`` columns.

    ``n_rows`` counts all rows, including all-zero rows that have no postings; by default
    only rows with postings are counted.
    """
    docs = _per_doc(postings).persist()
    try:
        n = docs.count() if n_rows is None else n_rows
        sums = postings.groupBy("pos").agg(F.sum("x").alias("s")).toArrow().to_pandas()
        mean = np.zeros(dim)
        mean[sums["pos"].to_numpy()] = sums["s"].to_numpy() / max(n, 1)
        width = min(dim, k + oversample)
        rng = np.random.default_rng(seed)
        q, _ = np.linalg.qr(rng.normal(size=(dim, width)))

        def cov_times(b: np.ndarray) -> np.ndarray:
            return (_gram_times(docs, b) - n * np.outer(mean, mean @ b)) / max(n - 1, 1)

        for _ in range(power_iterations):
            q, _ = np.linalg.qr(cov_times(q))
        m = cov_times(q)
        small = q.T @ m
        small = (small + small.T) / 2.0
        values, vectors = np.linalg.eigh(small)
        order = np.argsort(values)[::-1][:k]
        return PcaModel(q @ vectors[:, order], values[order])
    finally:
        docs.unpersist()


def project(postings: DataFrame, keys: DataFrame, model: PcaModel, key: str = "doc", output: str = "pca") -> DataFrame:
    """``keys`` rows with an added vector column: P^T x (documents without postings get 0)."""
    spark = postings.sparkSession
    shared = spark.sparkContext.broadcast(model.components)
    k = model.components.shape[1]
    docs = keys.join(_per_doc(postings).withColumnRenamed("doc", key), key, "left")
    cols = [c for c in keys.columns]

    def apply(batches):
        p = shared.value
        for pdf in batches:
            out = []
            for pos, x in zip(pdf["pos"], pdf["x"]):
                if pos is None or len(pos) == 0:
                    out.append(np.zeros(k))
                else:
                    out.append(np.asarray(x, dtype=float) @ p[np.asarray(pos, dtype=np.int64)])
            res = pdf[cols].copy()
            res[output] = out
            yield res

    fields = ", ".join(f"`{c}` {t}" for c, t in keys.dtypes)
    projected = docs.mapInPandas(apply, f"{fields}, {output} array<double>")
    return projected.withColumn(output, array_to_vector(output))
