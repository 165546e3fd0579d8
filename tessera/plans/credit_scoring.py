"""Approval scores for new credit applications from a saved model.

Everything that is learned from earlier applications is one pipeline: the values that replace
missing ones, the codes of categories, the scales and the weights. It is saved as a whole, so
whoever loads it scores new applications exactly as they would have been scored at training time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import Imputer
from tessera.plans.credit import clean_applications, latest_applications
from tessera.session import cut_lineage, scratch_path
from tessera.sources.credit import CODE_COLUMNS, NUMERIC_COLUMNS

TRAINED_BEFORE = "2026-03-01T00:00:00Z"


def _literal(value: str | float | None, default: str) -> str:
    """A value as a SQL literal; ``default`` if no row had a value to learn from."""
    if value is None:
        return default
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{value!r}')"


def fit_approval_model(earlier: DataFrame, iterations: int = 10) -> PipelineModel:
    """Fit preparation and logistic regression on labelled applications, as one pipeline.

    Missing numbers become the mean and missing codes the most frequent value. Codes are numbered in
    sorted order, with one more number for codes that were never seen.
    """
    filled = Imputer.fit(earlier, NUMERIC_COLUMNS, CODE_COLUMNS)
    codes = [f"coalesce({c}, {_literal(filled.modes.get(c), repr(''))}) AS {c}_filled" for c in CODE_COLUMNS]
    numbers = [f"coalesce({c}, {_literal(filled.means[c], 'double(0)')}) AS {c}_filled" for c in NUMERIC_COLUMNS]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(codes + numbers)} FROM __THIS__"),
        StringIndexer(
            inputCols=[f"{c}_filled" for c in CODE_COLUMNS], outputCols=[f"{c}_code" for c in CODE_COLUMNS],
            stringOrderType="alphabetAsc", handleInvalid="keep",
        ),
        VectorAssembler(inputCols=[*(f"{c}_code" for c in CODE_COLUMNS), *(f"{c}_filled" for c in NUMERIC_COLUMNS)], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=iterations, probabilityCol="odds", predictionCol="chosen"),
    ]
    return Pipeline(stages=stages).fit(earlier)


def score_applications(model: PipelineModel, apps: DataFrame) -> DataFrame:
    """Probability of approval for every application: ``app_id, label, probability, prediction``.

    Each row is scored on its own. Missing values and unseen codes are no reason to leave one out.
    """
    probability = vector_to_array("odds")[1].alias("probability")
    scored = model.transform(apps).select("app_id", "label", probability)
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def credit_score_later_apps(spark: SparkSession, data_dir: str, before: str = TRAINED_BEFORE, model_path: str | None = None) -> DataFrame:
    """Train on the applications received before a moment, save the model and score all later ones.

    Scores come from the model as loaded from ``model_path``, or else from a fresh folder under the
    checkpoint folder.
    """
    apps = cut_lineage(clean_applications(latest_applications(spark, data_dir), keep=["received_at"]))
    is_earlier = F.col("received_at") < F.lit(before).cast("timestamp")
    path = model_path or scratch_path(spark, "approval-model")
    fit_approval_model(apps.where(is_earlier & F.col("label").isNotNull())).write().save(path)
    return score_applications(PipelineModel.load(path), apps.where(~is_earlier))
