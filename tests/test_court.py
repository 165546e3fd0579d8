"""Court-case text jobs: SQL-checked parsing, vocabulary and gradients; laws of the models."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sql_checks import check_against_sql
from tessera.plans import court as K

CASES = [
    ("court_parse_labelled", K.court_parse_labelled, K.PARSE_LABELLED_SQL),
    ("court_class_distribution", K.court_class_distribution, K.CLASS_DISTRIBUTION_SQL),
    ("court_vocabulary", K.court_vocabulary, K.VOCABULARY_SQL),
    ("court_probe_word_positions", K.court_probe_word_positions, K.PROBE_WORD_POSITIONS_SQL),
    ("court_class_weights", K.court_class_weights, K.CLASS_WEIGHTS_SQL),
    ("court_logistic_step", K.court_logistic_step, K.LOGISTIC_STEP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_court_jobs_match_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, ["case_lines"], rel=1e-9, abs_tol=1e-12)


def test_logistic_step_golden(spark):
    from tessera.operators.descent import logistic_gradient

    post = spark.createDataFrame([(1, 0, 1.0), (2, 0, -1.0)], "doc long, pos int, x double")
    ex = spark.createDataFrame([(1, 1.0, 1.0), (2, 0.0, 1.0)], "doc long, y double, c double")
    grad, cost, m = logistic_gradient(post, ex, np.zeros(2), 0.0)
    assert m == 2 and math.isclose(cost, math.log(2))
    assert math.isclose(grad[0], -0.5) and math.isclose(grad[1], 0.0, abs_tol=1e-15)


def _n_test(spark, data_dir):
    return K.court_parse_labelled(spark, data_dir).where("split = 'test'").count()


@pytest.mark.parametrize("job", [K.court_weighted_logistic, K.court_logistic_minibatch])
def test_tf_classifier_laws(spark, sf01, job):
    row = job(spark, sf01).first()
    assert row["n_test"] == _n_test(spark, sf01)
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_test"]
    assert row["f1"] is None or 0 <= row["f1"] <= 1


def test_top_coefficients_laws(spark, sf01):
    out = K.court_top_coefficients(spark, sf01).orderBy("rank").toPandas()
    assert list(out["rank"]) == [1, 2, 3, 4, 5]
    assert (np.diff(out.weight.to_numpy()) <= 0).all()


@pytest.mark.parametrize("job", [K.court_text_logistic, K.court_text_linear_svm])
def test_pipeline_classifier_laws(spark, sf01, job):
    row = job(spark, sf01).first()
    assert row["n_test"] == _n_test(spark, sf01)
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_test"]
    assert row["f1"] is None or 0 <= row["f1"] <= 1


def test_text_features_brute_force(spark, sf01):
    from pyspark.ml.feature import StopWordsRemover

    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    docs = K.court_parse_labelled(spark, sf01).toPandas()
    import re
    from collections import Counter

    def terms(t):
        parts = re.split(r"\s", t.lower())
        while parts and parts[-1] == "":
            parts.pop()
        return [p for p in parts if p not in stop]

    docs["terms"] = docs.text.map(terms)
    train = docs[docs.split == "train"]
    freq = Counter(w for ts in train.terms for w in ts)
    vocab = [w for w, _ in sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:5000]]
    pos = {w: i for i, w in enumerate(vocab)}
    dfreq = Counter(w for ts in train.terms for w in set(ts) if w in pos)
    n = len(train)
    expected = []
    for r in docs.itertuples():
        c = Counter(w for w in r.terms if w in pos)
        for w, k in c.items():
            expected.append((r.doc_id, r.split, r.label, pos[w], k, k * math.log((n + 1) / (dfreq[w] + 1))))
    got = K.court_text_features(spark, sf01).toPandas()
    assert len(got) == len(expected)
    key = lambda t: (t[0], t[1], t[3], t[4])
    exp_sorted = sorted(expected, key=key)
    got_sorted = sorted(got.itertuples(index=False, name=None), key=key)
    for a, b in zip(got_sorted, exp_sorted):
        assert a[:5] == b[:5] and math.isclose(a[5], b[5], rel_tol=1e-9, abs_tol=1e-12)


def test_pca_matches_numpy(spark):
    from tessera.operators.pca import fit_pca

    rng = np.random.default_rng(5)
    # made-up sparse counts: 60 rows over 12 columns with two dominant directions
    dense = rng.poisson(0.3, size=(60, 12)).astype(float)
    dense[:, 0] += rng.normal(0, 5, 60).round().clip(0)
    dense[:, 3] += rng.normal(0, 3, 60).round().clip(0)
    rows = [(i, j, float(dense[i, j])) for i in range(60) for j in range(12) if dense[i, j] != 0]
    post = spark.createDataFrame(rows, "doc long, pos int, x double")
    model = fit_pca(post, 12, 3, n_rows=60, oversample=9, power_iterations=3)
    cov = np.cov(dense, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    top = vectors[:, np.argsort(values)[::-1][:3]]
    for j in range(3):
        assert abs(abs(top[:, j] @ model.components[:, j]) - 1) < 1e-6


def test_pca_classifiers_laws(spark, sf01):
    out = K.court_text_pca_classifiers(spark, sf01).toPandas()
    assert list(out.model) == ["logistic", "linear_svm"]
    n = _n_test(spark, sf01)
    assert ((out.tp + out.fp + out.fn + out.tn) == n).all() and (out.n_test == n).all()
    feats = K.court_text_pca_features(spark, sf01).toPandas()
    assert len(feats) == K.court_parse_labelled(spark, sf01).count()
    assert feats.features.map(len).eq(200).all()
