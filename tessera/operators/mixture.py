"""Mixture of multinomials over sparse word counts: cluster sizes, smoothed word counts,
posteriors and a Gibbs sampler that gives each document one cluster.

Model state is k cluster weights and a k x V table of word log-probabilities, both
bounded by the number of clusters and the vocabulary size. Documents never leave the
executors: every sampling round is one Spark job that scores and samples documents in
their partitions and returns only summed counts (k arrays of V numbers).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.random import keyed_uniforms
from tessera.operators.scalars import attach_one
from tessera.session import bounded_rows, cut_lineage

# Smallest probability kept before taking logs: Dirichlet draws with small priors underflow.
PROBABILITY_FLOOR = 1e-300
# Documents of a partition, where there are more of them than cores.
PARTITION_DOCS = 100_000
# Words of a block of documents, where a single document has no more.
BLOCK_WORDS = 1 << 20
# Tasks whose counts are added up without a shuffle, which takes as long as a round's own work.
DIRECT_TASKS = 64


def cluster_sizes(assignments: DataFrame, clusters: DataFrame, alpha: float = 0.1) -> DataFrame:
    """``(cluster, size)`` = alpha + documents assigned, every cluster included."""
    counts = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return clusters.select("cluster").join(counts, "cluster", "left").select(
        "cluster", (F.lit(alpha) + F.coalesce(F.col("n"), F.lit(0))).alias("size")
    )


def cluster_word_counts(
    counts: DataFrame, assignments: DataFrame, clusters: DataFrame, vocab_size: int, beta: float = 0.1
) -> DataFrame:
    """``(cluster, pos, weight)`` = beta + occurrences of word pos in the cluster's documents.

    Every (cluster, position) pair appears, zeros included: the grid has k x V rows, the
    model's own size.
    """
    sums = (
        counts.join(assignments.select("doc", "cluster"), "doc")
        .groupBy("cluster", "pos")
        .agg(F.sum("count").alias("n"))
    )
    grid = clusters.select("cluster", F.explode(F.sequence(F.lit(0), F.lit(vocab_size - 1))).alias("pos"))
    return grid.join(sums, ["cluster", "pos"], "left").select(
        "cluster", "pos", (F.lit(beta) + F.coalesce(F.col("n"), F.lit(0))).alias("weight")
    )


def mixture_posteriors(counts: DataFrame, docs: DataFrame, log_pi: DataFrame, log_mu: DataFrame) -> DataFrame:
    """``(doc, cluster, prob)``: softmax over j of ln pi_j + sum_w count_w * ln mu_jw.

    A document without counted words gets pi. The log-probability table is k x V rows and
    is broadcast to the postings; the softmax is a window over each document's k rows.
    """
    k_rows = [r["cluster"] for r in log_pi.select("cluster").collect()]
    lp = log_pi.select("cluster", "log_pi")
    base = docs.select("doc", F.explode(F.array(*[F.lit(int(c)) for c in k_rows])).alias("cluster")).join(
        F.broadcast(lp), "cluster"
    )
    sums = (
        counts.join(F.broadcast(log_mu.select("cluster", "pos", "log_mu")), "pos")
        .groupBy("doc", "cluster")
        .agg(F.sum(F.col("count") * F.col("log_mu")).alias("ll"))
    )
    scored = base.join(sums, ["doc", "cluster"], "left").withColumn(
        "s", F.col("log_pi") + F.coalesce(F.col("ll"), F.lit(0.0))
    )
    w = Window.partitionBy("doc")
    shifted = scored.withColumn("e", F.exp(F.col("s") - F.max("s").over(w)))
    return shifted.select("doc", "cluster", (F.col("e") / F.sum("e").over(w)).alias("prob"))


@dataclass
class MixtureModel:
    """A fitted mixture: weights ``pi`` (k), word log-probabilities (k x V), assignments.

    ``history`` has for each round the log-likelihood of the model that it started with and how many
    documents were drawn into each cluster.
    """

    pi: np.ndarray
    log_mu: np.ndarray
    assignments: DataFrame
    sizes: np.ndarray
    history: list[tuple[int, float, list[int]]]


def word_distributions(model: MixtureModel, vocab: DataFrame) -> DataFrame:
    """``(cluster, word, prob)``: how likely each vocabulary word is in each cluster (k x V rows)."""
    k, size = model.log_mu.shape
    # An Arrow table is taken over by columns; rows of a pandas table would be converted one by one.
    grid = pa.table(
        {"cluster": np.repeat(np.arange(k, dtype="int32"), size), "pos": np.tile(np.arange(size), k), "prob": np.exp(model.log_mu).ravel()}
    )
    return vocab.sparkSession.createDataFrame(grid).join(vocab.select("pos", "word"), "pos").select("cluster", "word", "prob")


def _safe_log(p: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(p, PROBABILITY_FLOOR))


def fit_document_mixture(
    counts: DataFrame,
    docs: DataFrame,
    vocab_size: int,
    k: int = 20,
    rounds: int = 200,
    alpha: float = 0.1,
    beta: float = 0.1,
    seed: int = 777,
) -> MixtureModel:
    """Gibbs sampling for a mixture of multinomials with one cluster per document.

    pi ~ Dir(alpha) and mu_j ~ Dir(beta) start the chain. Each round samples every
    document's cluster from its posterior (categorical draw against a keyed uniform of
    (seed, round, doc)), then redraws pi ~ Dir(alpha + cluster sizes) and
    mu_j ~ Dir(beta + word counts of cluster j). ``counts`` is ``(doc, pos, count)``;
    ``docs`` lists every document, including those without counted words.
    """
    spark = counts.sparkSession
    rng = np.random.default_rng(seed)
    pi = rng.dirichlet(np.full(k, alpha))
    log_mu = _safe_log(rng.dirichlet(np.full(vocab_size, beta), size=k))
    packed = (
        docs.select("doc")
        .join(counts.groupBy("doc").agg(F.collect_list(F.struct("pos", "count")).alias("w")), "doc", "left")
        .select(
            "doc",
            F.coalesce(F.col("w.pos"), F.array().cast("array<int>")).alias("pos"),
            F.coalesce(F.col("w.count"), F.array().cast("array<long>")).alias("cnt"),
        )
        # Every task of a round reads the whole model, so there are no more tasks than cores need.
        .repartition(max(spark.sparkContext.defaultParallelism, docs.count() // PARTITION_DOCS))
        .mapInArrow(_pack, "doc binary, ends binary, pos binary, cnt binary")
    )
    per_doc = cut_lineage(packed)
    # A round takes a fraction of a second, so it runs on plain rows, which are kept in the form that
    # tasks read: planning a query or converting the rows takes as long.
    blocks = per_doc.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    adders = min(k, spark.sparkContext.defaultParallelism)
    history = []
    assign_schema = "doc long, cluster int"
    try:
        for r in range(1, rounds + 1):
            state = spark.sparkContext.broadcast((_safe_log(pi), log_mu))
            parts = blocks.mapPartitions(_round_parts(state, f"{seed}:{r}"))
            if blocks.getNumPartitions() > DIRECT_TASKS:
                parts = parts.partitionBy(adders, int).mapPartitions(_add_counts)
            totals = parts.collect()
            state.unpersist()
            # One row for each cluster: its documents, then the occurrences of each word in them.
            counted = np.zeros((k, vocab_size + 1), np.int64)
            for cluster, (slots, sums, _) in totals:
                counted[cluster, slots] += sums
            sizes, words = counted[:, 0].astype(float), counted[:, 1:]
            history.append((r, float(sum(part for _, (*_, part) in totals)), counted[:, 0].tolist()))
            pi = rng.dirichlet(alpha + sizes)
            log_mu = _safe_log(np.vstack([rng.dirichlet(beta + words[j]) for j in range(k)]))
        state = spark.sparkContext.broadcast((_safe_log(pi), log_mu))
        assignments = cut_lineage(per_doc.mapInArrow(_assign(state, f"{seed}:final"), assign_schema))
    finally:
        blocks.unpersist()
    return MixtureModel(pi, log_mu, assignments, sizes, history)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents as plain bytes, which every round reads without converting them."""
    for batch in batches:
        lengths = batch.column("pos").value_lengths().to_numpy()
        block = np.cumsum(lengths, dtype=np.int64) // BLOCK_WORDS
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, np.r_[starts[1:], len(lengths)]):
            rows = batch.slice(start, end - start)
            ends = np.r_[0, np.cumsum(lengths[start:end])].astype(np.int32)
            parts = [rows.column("doc").to_numpy(), ends, *(rows.column(c).flatten().to_numpy() for c in ("pos", "cnt"))]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["doc", "ends", "pos", "cnt"])


def _unpack(blocks: Iterable[Sequence[bytes]], seed: str) -> Iterator[pa.RecordBatch]:
    """One row for each document of the blocks, with its draw ``u``."""
    for block in blocks:
        doc, ends, pos, cnt = (np.frombuffer(part, kind) for part, kind in zip(block, (np.int64, np.int32, np.int32, np.int64)))
        words = [pa.ListArray.from_arrays(pa.array(ends), pa.array(part)) for part in (pos, cnt)]
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(keyed_uniforms(doc, seed)), *words], ["doc", "u", "pos", "cnt"])


# Documents whose scores are computed at a time, and words whose scores fit into a core's cache.
_SCORED, _CACHED = 4096, 4096


def _draws(batches: Iterator[pa.RecordBatch], log_pi: np.ndarray, log_mu: np.ndarray) -> Iterator[tuple]:
    """Draw the clusters of documents, many at a time.

    Yields the rows, their clusters, the words of all rows with their counts and owners, and the
    log-likelihood of the rows. The scores are a sparse product: the word counts of the documents
    times the log-probabilities of the words, a few documents after the other.
    """
    by_word = np.ascontiguousarray(log_mu.T)
    for batch in batches:
        for start in range(0, batch.num_rows, _SCORED):
            rows = batch.slice(start, _SCORED)
            pos, cnt = (rows.column(c).flatten().to_numpy() for c in ("pos", "cnt"))
            lengths = rows.column("pos").value_lengths().to_numpy()
            owner = np.repeat(np.arange(rows.num_rows), lengths)
            scores = np.tile(log_pi, (rows.num_rows, 1))
            if len(pos):
                filled, at, times = np.flatnonzero(lengths), pos.astype(np.intp), cnt.astype(float)
                first = (np.cumsum(lengths) - lengths)[filled]
                starts = np.flatnonzero(np.diff(first // _CACHED, prepend=-1))
                for a, b in zip(starts, np.r_[starts[1:], len(first)]):
                    words = slice(first[a], first[b] if b < len(first) else len(at))
                    scores[filled[a:b]] += np.add.reduceat(by_word.take(at[words], 0) * times[words, None], first[a:b] - first[a])
            highest = scores.max(1, keepdims=True)
            odds = np.cumsum(np.exp(scores - highest), 1)
            below = odds <= rows.column("u").to_numpy()[:, None] * odds[:, -1:]
            drawn = np.minimum(below.sum(1), len(log_pi) - 1)
            yield rows, drawn, pos, cnt, owner, float((highest[:, 0] + np.log(odds[:, -1])).sum())


def _round_counts(state):
    """For each cluster the counts of its drawn documents and of their words, as bytes of 64-bit integers.

    The log-likelihood of all documents stands in the row of cluster 0.
    """

    def run(batches):
        log_pi, log_mu = state.value
        # One slot for each cluster and word; the first slot of a cluster counts its documents.
        width = log_mu.shape[1] + 1
        totals, likelihood = np.zeros((len(log_pi), width)), 0.0
        for _, drawn, pos, cnt, owner, part in _draws(batches, log_pi, log_mu):
            totals[:, 0] += np.bincount(drawn, minlength=len(log_pi))
            totals += np.bincount(drawn[owner] * width + 1 + pos, cnt, totals.size).reshape(totals.shape)
            likelihood += part
        counts = totals.astype(np.int64)
        columns = [pa.array(range(len(counts)), pa.int32()), pa.array([row.tobytes() for row in counts], pa.binary())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([likelihood] + [0.0] * (len(counts) - 1))], ["cluster", "counts", "log_likelihood"])

    return run


def _round_parts(state, seed: str):
    """For each cluster (slots, counts, log-likelihood) without zeros, as most words are missing from most clusters."""

    def run(blocks):
        for part in _round_counts(state)(_unpack(blocks, seed)):
            for cluster, row, likelihood in zip(*(column.to_pylist() for column in part.columns)):
                counts = np.frombuffer(row, np.int64)
                slots = np.flatnonzero(counts).astype(np.int32)
                yield cluster, (slots, counts[slots], likelihood)

    return run


def _add_counts(parts: Iterator[tuple]) -> Iterator[tuple]:
    """The sums of each cluster, in the form of its parts."""
    totals: dict[int, tuple] = {}
    for cluster, (slots, counts, likelihood) in parts:
        total, before = totals.get(cluster, (np.zeros(0, np.int64), 0.0))
        if len(slots) and slots[-1] >= len(total):
            total = np.r_[total, np.zeros(slots[-1] + 1 - len(total), np.int64)]
        total[slots] += counts
        totals[cluster] = total, before + likelihood
    for cluster, (total, likelihood) in totals.items():
        slots = np.flatnonzero(total).astype(np.int32)
        yield cluster, (slots, total[slots], likelihood)


def _assign(state, seed: str):
    def run(batches):
        blocks = (block for batch in batches for block in zip(*(column.to_pylist() for column in batch.columns)))
        for rows, drawn, *_ in _draws(_unpack(blocks, seed), *state.value):
            yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(drawn.astype("int32"))], ["doc", "cluster"])

    return run


def group_clusters(groups: DataFrame, column: str = "group") -> DataFrame:
    """Distinct non-null group names numbered 0.. in ascending order: ``(cluster, group)``."""
    distinct = groups.select(column).where(F.col(column).isNotNull()).distinct()
    w = Window.orderBy(column)
    return distinct.select((F.row_number().over(w) - 1).cast("int").alias("cluster"), F.col(column).alias("group"))


def normalise_rows(table: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Divide ``value`` by its sum within ``keys``."""
    w = Window.partitionBy(*keys)
    return table.withColumn(out, F.col(value) / F.sum(value).over(w))


def validate_mixture(log_pi: DataFrame, log_mu: DataFrame, vocab_size: int, low: float = 0.999, high: float = 1.001) -> DataFrame:
    """Checks of a mixture model: one row per cluster with its word count and probability sum.

    ``ok`` is true when the cluster has ``vocab_size`` words, its word probabilities sum to
    within [low, high], and the cluster weights (``pi_sum`` on every row) do too.
    """
    pi_sum = log_pi.agg(F.sum(F.exp("log_pi")).alias("pi_sum"))
    per_cluster = log_mu.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("words"), F.sum(F.exp("log_mu")).alias("mu_sum")
    )
    checked = attach_one(per_cluster, pi_sum)
    ok = (
        (F.col("words") == vocab_size)
        & F.col("mu_sum").between(low, high)
        & F.col("pi_sum").between(low, high)
    )
    return checked.withColumn("ok", ok)


def smoothed_posteriors(
    counts: DataFrame, docs: DataFrame, sizes: DataFrame, word_sums: DataFrame, vocab_size: int, beta: float = 0.1
) -> DataFrame:
    """Posteriors under pi_j proportional to size_j and mu_jw = (beta + n_jw) / (V beta + N_j).

    With smoothing the document score splits into a per-cluster constant and a sum over
    the words a document shares with the cluster:
    ln pi_j + L_d (ln beta - ln(V beta + N_j)) + sum_w c_dw ln(1 + n_jw / beta),
    so only the sparse counts ``word_sums`` ``(cluster, pos, n)`` are joined to the
    documents' postings; no k x V table is built. ``sizes`` is ``(cluster, size)``.
    """
    totals = word_sums.groupBy("cluster").agg(F.sum("n").alias("_N"))
    size_total = sizes.agg(F.sum("size").alias("_S"))
    clusters = attach_one(sizes.join(totals, "cluster", "left"), size_total).select(
        "cluster",
        F.log(F.col("size") / F.col("_S")).alias("_log_pi"),
        (F.lit(np.log(beta)) - F.log(F.lit(vocab_size * beta) + F.coalesce(F.col("_N"), F.lit(0)))).alias("_per_word"),
    )
    lengths = counts.groupBy("doc").agg(F.sum("count").alias("_L"))
    cluster_list = [int(r["cluster"]) for r in clusters.select("cluster").collect()]
    per_doc = docs.select("doc").join(lengths, "doc", "left").select(
        "doc", F.coalesce(F.col("_L"), F.lit(0)).alias("_L"), F.explode(F.array(*[F.lit(c) for c in cluster_list])).alias("cluster")
    )
    scored_base = per_doc.join(F.broadcast(clusters), "cluster").withColumn(
        "_s0", F.col("_log_pi") + F.col("_L") * F.col("_per_word")
    )
    per_word = word_sums.select("cluster", "pos", "n")
    # A common word holds a large share of the postings: where the word table is small enough,
    # they are scored where they lie instead of meeting in one task.
    shared = (
        counts.join(F.broadcast(per_word) if bounded_rows(per_word) else per_word, "pos")
        .groupBy("doc", "cluster")
        .agg(F.sum(F.col("count") * F.log1p(F.col("n") / F.lit(beta))).alias("_extra"))
    )
    scored = scored_base.join(shared, ["doc", "cluster"], "left").withColumn(
        "s", F.col("_s0") + F.coalesce(F.col("_extra"), F.lit(0.0))
    )
    w = Window.partitionBy("doc")
    shifted = scored.withColumn("e", F.exp(F.col("s") - F.max("s").over(w)))
    return shifted.select("doc", "cluster", (F.col("e") / F.sum("e").over(w)).alias("prob"))
