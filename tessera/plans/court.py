"""Court-case text classification: label documents by id prefix, build train-only
vocabularies and features, and train logistic and SVM classifiers scored on test.

Two feature families exist. The hand-written trainers use letter tokens, a 10,000-word
train vocabulary and term frequencies plus an intercept, as sparse postings. The MLlib
pipelines use whitespace tokens without English stop words, a 5,000-term train
vocabulary and smoothed IDF, as sparse vectors. Vocabulary and IDF are always fitted on
train documents and applied unchanged to test documents.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizerModel, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import letter_tokens
from tessera.operators.scalars import attach_one
from tessera.operators.descent import fit_logistic_gd, logistic_gradient
from tessera.operators.features import class_weights
from tessera.operators.metrics import accuracy_f1, confusion_counts, precision_recall
from tessera.operators.pca import fit_pca, project
from tessera.operators.ranking import top_k
from tessera.operators.text_features import build_vocabulary, term_counts, word_counts
from tessera.session import cut_lineage, table_path
from tessera.sources.tagged import parse_tagged_docs, read_line_table, log_skipped_lines, with_row_key

log = logging.getLogger(__name__)

TF_VOCABULARY = 10_000
PIPELINE_VOCABULARY = 5_000
# Words whose vocabulary positions are reported as a spot check of the vocabulary.
PROBE_WORDS = ["applicant", "and", "attack", "protein", "car", "in"]


def case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = "split string, line string"
    return with_row_key(read_line_table(spark, table_path(data_dir, "case_lines"), schema))


def labelled_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_key, doc_id, split, label, text)``; label 1 when the id starts with 'AU'."""
    docs = parse_tagged_docs(case_lines(spark, data_dir), keep=["row_key", "split"])
    return docs.withColumn("label", F.col("doc_id").startswith("AU").cast("int"))


def court_parse_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents of both splits; logs how many lines are skipped."""
    log_skipped_lines(case_lines(spark, data_dir))
    return labelled_docs(spark, data_dir).select("doc_id", "split", "label", "text")


def court_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per (split, label) and their share of the split."""
    counts = labelled_docs(spark, data_dir).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), "split").select(
        "split", "label", "n", (F.col("n") / F.col("_total")).alias("share")
    )


@dataclass
class TfFeatures:
    """Letter-token features: train vocabulary, postings ``(doc, pos, x)`` and examples."""

    vocab: DataFrame
    train_postings: DataFrame
    train_examples: DataFrame
    test_postings: DataFrame
    test_examples: DataFrame
    size: int


def tf_features(spark: SparkSession, data_dir: str, size: int = TF_VOCABULARY) -> TfFeatures:
    """Train vocabulary of letter tokens and term-frequency postings for both splits.

    Train documents without vocabulary words drop out of the train examples; test
    documents all stay (one without vocabulary words is scored by the intercept alone).
    """
    docs = labelled_docs(spark, data_dir).withColumn("tokens", letter_tokens("text"))
    train = docs.where(F.col("split") == "train")
    test = docs.where(F.col("split") == "test")
    vocab = build_vocabulary(word_counts(train), size)
    n_vocab = int(vocab.count())

    def postings(part: DataFrame) -> DataFrame:
        counts = term_counts(part, ["row_key"], vocab)
        return counts.select(F.col("row_key").alias("doc"), "pos", (F.col("count") / F.col("doc_len")).alias("x"))

    train_post = postings(train)
    train_ex = train.join(train_post.select("doc").distinct().withColumnRenamed("doc", "row_key"), "row_key", "left_semi")
    test_ex = test
    return TfFeatures(
        vocab,
        train_post,
        train_ex.select(F.col("row_key").alias("doc"), F.col("label").cast("double").alias("y")),
        postings(test),
        test_ex.select(F.col("row_key").alias("doc"), F.col("label").cast("double").alias("y")),
        n_vocab,
    )


def court_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10,000 most frequent letter tokens of train documents, numbered from 0."""
    docs = labelled_docs(spark, data_dir).where(F.col("split") == "train").withColumn("tokens", letter_tokens("text"))
    return build_vocabulary(word_counts(docs), TF_VOCABULARY).select("word", "pos", "freq")


def court_probe_word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary positions of the probe words (null when a word is not in the vocabulary)."""
    vocab = court_vocabulary(spark, data_dir)
    probes = spark.createDataFrame([(w,) for w in PROBE_WORDS], "word string")
    return probes.join(F.broadcast(vocab.select("word", "pos")), "word", "left").select("word", "pos")


def court_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights under the 'scaled' scheme (train documents with features) and the
    'opposite' scheme (all train documents)."""
    f = tf_features(spark, data_dir)
    all_train = labelled_docs(spark, data_dir).where(F.col("split") == "train")
    scaled = class_weights(f.train_examples.withColumnRenamed("y", "label"), "label", "scaled")
    opposite = class_weights(all_train, "label", "opposite")
    rows = [("scaled", k, v) for k, v in scaled.items()] + [("opposite", k, v) for k, v in opposite.items()]
    return spark.createDataFrame(rows, "scheme string, label int, weight double")


def _weighted_examples(examples: DataFrame, weights: dict) -> DataFrame:
    c = F.when(F.col("y") == 1, F.lit(weights[1])).otherwise(F.lit(weights[0]))
    return examples.withColumn("c", c)


def court_logistic_step(spark: SparkSession, data_dir: str, l2: float = 0.01) -> DataFrame:
    """Gradient and cost of the scaled class-weighted logistic loss at zero weights."""
    f = tf_features(spark, data_dir)
    weights = class_weights(f.train_examples.withColumnRenamed("y", "label"), "label", "scaled")
    ex = _weighted_examples(f.train_examples, weights)
    grad, cost, _ = logistic_gradient(f.train_postings, ex, np.zeros(f.size + 1), l2)
    rows = [(int(i), float(g), float(cost)) for i, g in enumerate(grad)]
    table = spark.createDataFrame(rows, "pos int, gradient double, cost double")
    return table.join(F.broadcast(f.vocab.select("pos", "word")), "pos", "left").select("pos", "word", "gradient", "cost")


def _score_linear(postings: DataFrame, examples: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc, label, prediction)`` with prediction 1 when w . x > 0 strictly."""
    spark = postings.sparkSession
    w = spark.createDataFrame([(int(i), float(v)) for i, v in enumerate(weights[:-1])], "pos int, w double")
    z = postings.join(F.broadcast(w), "pos").groupBy("doc").agg(F.sum(F.col("x") * F.col("w")).alias("zx"))
    scored = examples.join(z, "doc", "left").withColumn(
        "z", F.coalesce(F.col("zx"), F.lit(0.0)) + F.lit(float(weights[-1]))
    )
    return scored.select("doc", F.col("y").cast("int").alias("label"), (F.col("z") > 0).cast("int").alias("prediction"))


def _train_weighted(spark: SparkSession, data_dir: str):
    f = tf_features(spark, data_dir)
    weights = class_weights(f.train_examples.withColumnRenamed("y", "label"), "label", "scaled")
    ex = _weighted_examples(f.train_examples, weights)
    w, history = fit_logistic_gd(f.train_postings, ex, f.size, iterations=15, rate=0.01, l2=0.01, tol=1e-7)
    for step, cost, _ in history:
        log.info("weighted logistic step %d cost %.9f", step, cost)
    return f, w


def _coefficients(spark: SparkSession, f: TfFeatures, w: np.ndarray, k: int = 5) -> DataFrame:
    table = spark.createDataFrame([(int(i), float(v)) for i, v in enumerate(w[:-1])], "pos int, weight double")
    named = table.join(F.broadcast(f.vocab.select("pos", "word")), "pos")
    return top_k(named, k, [F.col("weight").desc(), F.col("word").asc()]).select(
        "word", "pos", "weight", F.col("rank").cast("int")
    )


def court_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: class-weighted logistic regression on term frequencies, test metrics.

    The cost of each step and the five words of highest weight are logged.
    """
    f, w = _train_weighted(spark, data_dir)
    log.info("top-weighted words: %s", ", ".join(f"{r['word']} {r['weight']:.4f}" for r in _coefficients(spark, f, w).orderBy("rank").collect()))
    pred = _score_linear(f.test_postings, f.test_examples, w)
    return accuracy_f1(confusion_counts(pred))


def court_top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words with the largest signed weight in the trained classifier."""
    f, w = _train_weighted(spark, data_dir)
    return _coefficients(spark, f, w)


def court_logistic_minibatch(spark: SparkSession, data_dir: str, batch: int = 512) -> DataFrame:
    """Unweighted logistic regression by 5 mini-batch steps of about ``batch`` documents."""
    f = tf_features(spark, data_dir)
    ex = f.train_examples.withColumn("c", F.lit(1.0))
    w, _ = fit_logistic_gd(f.train_postings, ex, f.size, iterations=5, rate=1e-4, l2=0.001, tol=None, batch=batch)
    pred = _score_linear(f.test_postings, f.test_examples, w)
    return accuracy_f1(confusion_counts(pred))


# ---- MLlib text pipelines ---------------------------------------------------------------


def _pipeline_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = labelled_docs(spark, data_dir)
    tokens = Tokenizer(inputCol="text", outputCol="words").transform(docs)
    return StopWordsRemover(inputCol="words", outputCol="terms").transform(tokens)


def pipeline_vocabulary(docs: DataFrame, size: int = PIPELINE_VOCABULARY) -> DataFrame:
    """The ``size`` most frequent stop-word-filtered terms of train documents, ties by term."""
    train = docs.where(F.col("split") == "train")
    return build_vocabulary(word_counts(train, "terms"), size)


def court_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and smoothed TF-IDF values per (document, vocabulary term), fitted on train."""
    docs = _pipeline_docs(spark, data_dir)
    vocab = pipeline_vocabulary(docs)
    counts = term_counts(docs, ["row_key", "doc_id", "split", "label"], vocab, tokens="terms")
    train_counts = counts.where(F.col("split") == "train")
    n_train = docs.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("_n"))
    dfreq = train_counts.groupBy("pos").agg(F.count(F.lit(1)).alias("_df"))
    idf = attach_one(dfreq, n_train).select(
        "pos", F.log((F.col("_n") + 1.0) / (F.col("_df") + 1.0)).alias("_idf")
    )
    return counts.join(F.broadcast(idf), "pos").select(
        "doc_id", "split", "label", "pos", F.col("count").cast("long"), (F.col("count") * F.col("_idf")).alias("value")
    )


def _fitted_text_model(spark: SparkSession, data_dir: str, classifier: str, max_iter: int = 20):
    docs = _pipeline_docs(spark, data_dir).withColumn("label", F.col("label").cast("double"))
    vocab = [r["word"] for r in pipeline_vocabulary(docs).orderBy("pos").collect()]
    train = docs.where(F.col("split") == "train")
    test = docs.where(F.col("split") == "test")
    weights = class_weights(train, "label", "opposite")
    train = train.withColumn("weight", F.when(F.col("label") == 1, weights[1]).otherwise(weights[0]))
    counts = CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="counts")
    idf = IDF(inputCol="counts", outputCol="features")
    if classifier == "logistic":
        est = LogisticRegression(maxIter=max_iter, weightCol="weight")
    else:
        est = LinearSVC(maxIter=max_iter, weightCol="weight")
    model = Pipeline(stages=[counts, idf, est]).fit(train)
    return model, test


def _text_classifier(spark: SparkSession, data_dir: str, classifier: str) -> DataFrame:
    t0 = time.perf_counter()
    model, test = _fitted_text_model(spark, data_dir, classifier)
    log.info("%s fitted in %.2f s", classifier, time.perf_counter() - t0)
    pred = model.transform(test).select(
        F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )
    metrics = cut_lineage(precision_recall(confusion_counts(pred)))
    log.info("%s fitted and scored in %.2f s", classifier, time.perf_counter() - t0)
    return metrics


def court_text_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: class-weighted logistic regression (20 iterations) on smoothed TF-IDF."""
    return _text_classifier(spark, data_dir, "logistic")


def court_text_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted linear SVM (20 iterations) on the same smoothed TF-IDF features."""
    return _text_classifier(spark, data_dir, "linear_svm")



# ---- counts reduced by principal components --------------------------------------------

PCA_COMPONENTS = 200


def pca_features(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Counts over the train vocabulary, projected on k principal components of the train
    counts, then IDF-weighted with document frequencies counted over positive coordinates
    of train documents. Returns ``(doc, doc_id, split, label, features)``.
    """
    docs = _pipeline_docs(spark, data_dir)
    vocab = pipeline_vocabulary(docs)
    size = int(vocab.count())
    counts = term_counts(docs, ["row_key"], vocab, tokens="terms").select(
        F.col("row_key").alias("doc"), "pos", F.col("count").cast("double").alias("x")
    )
    train_keys = docs.where(F.col("split") == "train").select(F.col("row_key").alias("doc"))
    n_train = train_keys.count()
    model = fit_pca(counts.join(train_keys, "doc", "left_semi"), size, min(k, size), n_rows=n_train)
    keys = docs.select(F.col("row_key").alias("doc"), "doc_id", "split", F.col("label").cast("double").alias("label"))
    projected = cut_lineage(project(counts, keys, model, "doc", "pca"))
    idf = IDF(inputCol="pca", outputCol="features").fit(projected.where(F.col("split") == "train"))
    return idf.transform(projected).drop("pca")


def court_text_pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: 200 principal-component coordinates of its counts, IDF-weighted."""
    feats = pca_features(spark, data_dir)
    return feats.select("doc_id", "split", F.col("label").cast("int"), vector_to_array("features").alias("features"))


def court_text_pca_classifiers(spark: SparkSession, data_dir: str, max_iter: int = 20) -> DataFrame:
    """Class-weighted logistic regression and linear SVM on the PCA features, test metrics."""
    feats = pca_features(spark, data_dir)
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    weights = class_weights(train, "label", "opposite")
    train = train.withColumn("weight", F.when(F.col("label") == 1, weights[1]).otherwise(weights[0]))
    models = {
        "logistic": LogisticRegression(maxIter=max_iter, weightCol="weight").fit(train),
        "linear_svm": LinearSVC(maxIter=max_iter, weightCol="weight").fit(train),
    }
    rows = []
    for name, model in models.items():
        pred = model.transform(test).select(
            F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
        )
        m = precision_recall(confusion_counts(pred)).first()
        rows.append((name, *[m[c] for c in ("n_test", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy")]))
    schema = (
        "model string, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
        "precision double, recall double, f1 double, accuracy double"
    )
    return spark.createDataFrame(rows, schema)


# DuckDB statements over a view named ``case_lines`` that state what the jobs above return.

_CASES_SQL = """
WITH raw AS (
  SELECT row_number() OVER () AS rk, split, line, strpos(line, 'id="') AS i, strpos(line, '">') AS b FROM case_lines),
docs AS (
  SELECT rk, split, substr(line, i + 4, strpos(substr(line, i + 4), '" url=') - 1) AS doc_id,
         substr(substr(line, b + 2), 1, greatest(length(substr(line, b + 2)) - 6, 0)) AS text
  FROM raw WHERE i > 0 AND b > 0 AND strpos(substr(line, i + 4), '" url=') > 0),
lab AS (SELECT *, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label FROM docs),
toks AS (
  SELECT rk, split, label, unnest(list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda x: lower(x))) AS word
  FROM lab),
wc AS (SELECT word, count(*) AS freq FROM toks WHERE split = 'train' GROUP BY word),
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY freq DESC, word) - 1 AS INTEGER) AS pos, freq
  FROM wc ORDER BY freq DESC, word LIMIT 10000),
post AS (
  SELECT rk, label, pos, count(*) AS cnt FROM toks JOIN vocab USING (word) WHERE split = 'train' GROUP BY ALL),
tf AS (SELECT rk, label, pos, cnt / sum(cnt) OVER (PARTITION BY rk) AS x FROM post),
ex AS (SELECT DISTINCT rk, label FROM tf),
sizes AS (
  SELECT count(*) AS m, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM ex),
exw AS (SELECT rk, label, CASE WHEN label = 1 THEN 20.0 * n1 / m ELSE n0 / (2.0 * m) END AS c FROM ex, sizes)
"""

PARSE_LABELLED_SQL = _CASES_SQL + "SELECT doc_id, split, label, text FROM lab"

CLASS_DISTRIBUTION_SQL = _CASES_SQL + """
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM lab GROUP BY split, label
"""

VOCABULARY_SQL = _CASES_SQL + "SELECT word, pos, freq FROM vocab"

PROBE_WORD_POSITIONS_SQL = _CASES_SQL + (
    "SELECT p.word, v.pos FROM (VALUES " + ", ".join(f"('{w}')" for w in PROBE_WORDS) + ") p(word) "
    "LEFT JOIN vocab v USING (word)"
)

CLASS_WEIGHTS_SQL = _CASES_SQL + """,
alltrain AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM lab WHERE split = 'train')
SELECT 'scaled' AS scheme, 0 AS label, n0 / (2.0 * m) AS weight FROM sizes
UNION ALL SELECT 'scaled', 1, 20.0 * n1 / m FROM sizes
UNION ALL SELECT 'opposite', 0, n1 / n FROM alltrain
UNION ALL SELECT 'opposite', 1, n0 / n FROM alltrain
"""

LOGISTIC_STEP_SQL = _CASES_SQL + """,
g AS (
  SELECT pos, sum(c * x * (0.5 - label)) / (SELECT m FROM sizes) AS gradient
  FROM tf JOIN exw USING (rk, label) GROUP BY pos),
cost AS (SELECT sum(c * ln(2)) / (SELECT m FROM sizes) AS cost FROM exw)
SELECT v.pos, v.word, coalesce(g.gradient, 0.0) AS gradient, (SELECT cost FROM cost) AS cost
FROM vocab v LEFT JOIN g USING (pos)
UNION ALL
SELECT (SELECT count(*) FROM vocab), NULL, sum(c * (0.5 - label)) / (SELECT m FROM sizes), (SELECT cost FROM cost)
FROM exw
"""
