"""Scores of later applications from a saved model."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sql_checks import duck
from tessera.plans.credit import applications, clean_applications
from tessera.plans.credit_scoring import credit_score_later_apps, fit_approval_model, score_applications

LATER_SQL = """
SELECT app_id, CASE trim(class) WHEN '+' THEN 1 WHEN '-' THEN 0 END AS label FROM credit_apps
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at DESC) = 1 AND received_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_later_application_gets_a_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = credit_score_later_apps(spark, data_dir).collect()
    expected = duck(LATER_SQL, data_dir, ["credit_apps"])
    assert sorted((r["app_id"], str(r["label"])) for r in rows) == sorted(
        (int(a), "None" if pd.isna(label) else str(int(label))) for a, label in expected.itertuples(index=False)
    )
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == (r["probability"] > 0.5) for r in rows)
    if folder == "sf01":
        known = [r for r in rows if r["label"] is not None]
        assert sum(r["label"] == r["prediction"] for r in known) / len(known) > 0.7


def test_scores_do_not_depend_on_labels_or_other_rows(spark, sf001, tmp_path):
    apps = applications(spark, sf001).cache()
    fit_approval_model(apps.where("label is not null")).write().save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    whole = {r["app_id"]: r["probability"] for r in score_applications(model, apps).collect()}
    one = apps.orderBy("app_id").limit(1).withColumn("label", F.lit(None).cast("int"))
    (row,) = score_applications(model, one).collect()
    assert row["probability"] == whole[row["app_id"]]


def test_missing_and_unseen_values(spark, sf001):
    fields = ["gender", "age", "debt", "marital_status", "bank_customer", "education", "ethnicity", "years_employed"]
    fields += ["prior_default", "employed", "credit_score", "drivers_license", "citizen", "zip_code", "income", "class"]
    draw = [("it's", "a\\b", "x")[i % 3] for i in range(30)]  # made-up codes with quotes and backslashes
    rows = [(i, *(str(i) if f in ("age", "debt", "income") else code for f in fields[:-1]), "+-"[i % 2]) for i, code in enumerate(draw)]
    schema = "app_id long, " + ", ".join(f"`{f}` string" for f in fields)
    model = fit_approval_model(clean_applications(spark.createDataFrame(rows, schema)))
    later = clean_applications(spark.createDataFrame([(1, *[None] * 16), (2, *["never seen"] * 16), (3, *["?"] * 16)], schema))
    scores = score_applications(model, later).orderBy("app_id").collect()
    assert [r["app_id"] for r in scores] == [1, 2, 3]
    assert scores[0]["probability"] == scores[2]["probability"]
