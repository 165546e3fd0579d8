"""Credit jobs: SQL-checked preparation steps and laws of the learned results."""

from __future__ import annotations

import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from sql_checks import check_against_sql, duck
from tessera.operators.features import upsert
from tessera.plans import credit as C
from tessera.sources.keyed_table import KeyedTable

CASES = [
    ("credit_upsert_apps", C.credit_upsert_apps, C.UPSERT_APPS_SQL),
    ("credit_clean_apps", C.credit_clean_apps, C.CLEAN_APPS_SQL),
    ("credit_missing_profile", C.credit_missing_profile, C.MISSING_PROFILE_SQL),
    ("credit_numeric_profile", C.credit_numeric_profile, C.NUMERIC_PROFILE_SQL),
    ("credit_class_distribution", C.credit_class_distribution, C.CLASS_DISTRIBUTION_SQL),
    ("credit_crosstab", C.credit_crosstab, C.CROSSTAB_SQL),
    ("credit_histograms", C.credit_histograms, C.HISTOGRAMS_SQL),
    ("credit_kernel_density", C.credit_kernel_density, C.KERNEL_DENSITY_SQL),
    ("credit_correlation_matrix", C.credit_correlation_matrix, C.CORRELATION_MATRIX_SQL),
    ("credit_drop_missing", C.credit_drop_missing, C.DROP_MISSING_SQL),
    ("credit_encode_alphabetical", C.credit_encode_alphabetical, C.ENCODE_ALPHABETICAL_SQL),
    ("credit_encode_by_frequency", C.credit_encode_by_frequency, C.ENCODE_BY_FREQUENCY_SQL),
    ("credit_impute", C.credit_impute, C.IMPUTE_SQL),
    ("credit_standardize", C.credit_standardize, C.STANDARDIZE_SQL),
    ("credit_gaussian_nb_model", C.credit_gaussian_nb_model, C.GAUSSIAN_NB_SQL),
    ("credit_random_split", C.credit_random_split, C.RANDOM_SPLIT_SQL),
    ("credit_stratified_split", C.credit_stratified_split, C.STRATIFIED_SPLIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_credit_jobs_match_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, ["credit_apps"], rel=1e-9, abs_tol=1e-9)


def test_upsert_is_idempotent_and_order_free(spark, sf01):
    rows = C.submissions(spark, sf01)
    early = rows.where(F.col("received_at") < F.lit("2026-02-15").cast("timestamp"))
    late = rows.where(~(F.col("received_at") < F.lit("2026-02-15").cast("timestamp")))
    once = upsert(None, rows, "app_id", "received_at")
    batched = upsert(upsert(None, late, "app_id", "received_at"), early, "app_id", "received_at")
    again = upsert(batched, early, "app_id", "received_at")
    assert once.exceptAll(batched).count() == 0 and batched.exceptAll(once).count() == 0
    assert again.exceptAll(once).count() == 0 and once.count() == again.count()


def test_stored_applications_survive_repeated_and_failed_batches(spark, sf001, tmp_path):
    folder = str(tmp_path / "applications")
    once = C.credit_upsert_apps(spark, sf001, table_folder=folder)
    table = KeyedTable(spark, folder, "app_id", "received_at")
    table.apply(C.submissions(spark, sf001).where(F.col("received_at") < F.lit("2026-02-15").cast("timestamp")))
    (tmp_path / "applications" / "version-4").mkdir()  # as a write that was cut off leaves it
    assert table.read().exceptAll(once).count() == 0 and table.read().count() == once.count()
    newer = once.orderBy("app_id").limit(1).withColumns({"received_at": F.lit("2099-01-01").cast("timestamp"), "age": F.lit("99")})
    table.apply(newer)
    assert (tmp_path / "applications" / "version-5").exists()
    changed = table.read().exceptAll(once).collect()
    assert [r["age"] for r in changed] == ["99"] and table.read().count() == once.count()


def _test_count(spark, data_dir):
    return C.credit_stratified_split(spark, data_dir).where("split = 'test'").count()


@pytest.mark.parametrize(
    "job", [C.credit_decision_tree, C.credit_boosted_trees, C.credit_logistic, C.credit_rbf_svm_approx]
)
def test_holdout_metrics_laws(spark, sf01, job):
    row = job(spark, sf01).first()
    n = _test_count(spark, sf01)
    assert row["tp"] + row["fp"] + row["tn"] + row["fn"] == n
    assert 0 <= row["accuracy"] <= 100


def test_knn_sweep_laws(spark, sf01):
    out = C.credit_knn_sweep(spark, sf01).orderBy("k").toPandas()
    assert list(out["k"]) == [3, 5, 7, 9, 11]
    n = _test_count(spark, sf01)
    assert ((out.tp + out.fp + out.tn + out.fn) == n).all()
    assert out["best"].sum() == 1
    best = out[out.best].iloc[0]
    assert best["accuracy"] == out["accuracy"].max()


def test_forest_grid_and_importances(spark, sf01):
    grid = C.credit_random_forest_grid(spark, sf01).toPandas()
    assert len(grid) == 50 and grid["chosen"].sum() == 1
    assert ((grid.accuracy + grid.error - 1).abs() < 1e-12).all()
    imp = C.credit_feature_importances(spark, sf01).toPandas()
    assert len(imp) == 15 and (imp.importance >= 0).all()
    assert abs(imp.importance.sum() - 1) < 1e-9 or imp.importance.sum() == 0


def test_kmeans_laws(spark, sf01):
    elbow = C.credit_kmeans_elbow(spark, sf01).orderBy("k").toPandas()
    z = C.credit_standardize(spark, sf01).toPandas()
    expected = len(z) * sum(z[c].var(ddof=0) for c in C.NUMERIC_COLUMNS)
    assert math.isclose(elbow.loc[0, "wcss"], expected, rel_tol=1e-6)
    assert (elbow.wcss >= 0).all()
    clusters = C.credit_kmeans(spark, sf01).toPandas()
    assert set(clusters.cluster) == {0, 1}
    agreement = C.credit_cluster_agreement(spark, sf01).first()
    labelled = duck(C.CLEAN_APPS_SQL, sf01, ["credit_apps"]).dropna(subset=["label"])
    assert agreement["tp"] + agreement["fp"] + agreement["tn"] + agreement["fn"] == len(labelled)
    share = labelled.label.value_counts(normalize=True).max()
    # accuracy is reported rounded to 4 places, so it may sit up to 5e-5 below the exact share
    assert agreement["accuracy"] >= 100 * share


def test_model_comparison_and_frequency_models(spark, sf01):
    table = C.credit_model_comparison(spark, sf01).toPandas()
    assert list(table.model) == C.MODEL_NAMES
    n = _test_count(spark, sf01)
    assert ((table.tp + table.fp + table.tn + table.fn) == n).all()
    freq = C.credit_frequency_models(spark, sf01).toPandas()
    assert list(freq.model) == ["logistic", "linear_svm", "boosted_trees"]
    assert freq.f1.dropna().between(0, 1).all()


def test_knn_approx_predicts_every_holdout_row(spark, sf01):
    out = C.credit_knn_approx(spark, sf01).toPandas()
    assert len(out) == _test_count(spark, sf01)
    assert out.prediction.isin([0, 1]).all()
    assert (out.prediction == out.label).mean() > 0.5
