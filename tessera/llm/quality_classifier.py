"""Text quality scores from gradient-boosted trees over document statistics.

Trees are grown on histograms of the statistics by MLlib. For scoring they are flattened into
arrays, which NumPy walks for all rows and trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality_rules import SIGNALS, quality_signals
from tessera.llm.staging import map_batches, stage_table
from tessera.session import read_table

# Labelled rows to learn from; of more, a sample by hash is taken.
TRAINING_ROWS = 50_000
TREES, DEPTH, BINS, STEP = 20, 4, 64, 0.2
SEED = 7
GOOD_FROM = 0.3


def _features() -> dict[str, Column]:
    """Statistics that do not depend on a text's length, and the length itself on a log scale."""
    s = {name: F.col("_signals")[name].cast("double") for name in SIGNALS}

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1.0))

    return {
        "length": F.log1p(s["n_words"]),
        "word_length": share(s["word_chars"], s["n_words"]),
        "symbols": share(s["n_symbols"], s["n_words"]),
        "repeated_lines": share(s["n_dup_lines"], s["n_lines"]),
        "repeated_words": share(s["n_repeat_words"], s["n_words"]),
        "capitals": share(s["n_upper"], s["n_upper"] + s["n_lower"]),
        "marked_words": share(s["n_marked_words"], s["n_words"]),
        "line_length": share(s["n_words"], s["n_lines"]),
    }


class Forest(NamedTuple):
    """Boosted trees as parallel arrays over all nodes; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = np.repeat(self.roots[None, :], len(rows), 0)
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(1)))


def flatten_trees(model: GBTClassificationModel) -> Forest:
    """Arrays of all nodes of a fitted model, leaf values weighted by their tree."""
    nodes: list[list[float]] = []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, node.prediction() * weight])
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes[at][:2] = [split.featureIndex(), split.threshold()]
            nodes[at][2], nodes[at][3] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at

    roots = [add(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    return Forest(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), max(t.depth for t in model.trees))


def fit_forest(examples: DataFrame, names: list[str], seed: int = SEED) -> Forest:
    """Boosted trees for a 0/1 ``label``. With fewer than two different labels all rows score alike."""
    found = {row["label"] for row in examples.select("label").distinct().collect()}
    if len(found) < 2:
        zero, value = np.zeros(1, int), {0: -2.0, 1: 2.0}.get(next(iter(found), None), 0.0)
        return Forest(zero, np.zeros(1), zero, zero, np.array([value]), zero, 0)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(examples)
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=STEP, seed=seed)
    return flatten_trees(trees.fit(vectors.select("features", F.col("label").cast("double"))))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality score of every document: ``doc_id, score``, one row for each input row.

    ``labels`` has ``doc_id`` and a 0/1 ``label``; of repeated labels of a document the majority
    counts, and null ids or labels teach nothing. At most about ``training_rows`` of them are used.
    Only statistics of the text enter a score: equal texts score alike, and a null text scores as
    an empty one.
    """
    features = _features()
    names = list(features)
    table = stage_table(quality_signals(docs, ["doc_id"]).select("doc_id", *(c.alias(n) for n, c in features.items())), "statistics")
    known = labels.where("label is not null").groupBy("doc_id").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    examples = table.join(known, "doc_id")
    share = training_rows / max(known.count(), 1)
    if share < 1:
        examples = examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    forest = fit_forest(stage_table(examples, "examples"), names)

    def run(batches):
        for batch in batches:
            rows = np.stack([batch.column(n).to_numpy() for n in names], 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(forest.score(rows))], ["doc_id", "score"])

    return map_batches(table, run, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from four fifths of ``labels``.

    The fifth whose doc_id has a CRC-32 divisible by 5 is held out, to measure accuracy on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read_table(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
