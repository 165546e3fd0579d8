"""Credit application analytics: merge submissions, clean and profile applications,
prepare features (fitted on train only) and compare approval classifiers.

Submissions are merged into one row per application (the latest by receive time) with a
map-side combinable ``max_by`` aggregate. Model jobs share one preparation: a stratified
split, then imputation, alphabetical codes and scaling fitted on the train part and
applied to both parts, checkpointed so that each model fit rereads prepared rows
instead of recomputing the whole preparation.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.scalars import attach_one
from tessera.operators.classifiers import (
    assemble,
    fit_boosted_trees,
    fit_gaussian_nb,
    fit_linear_svm,
    fit_logistic,
    fit_random_forest,
    fourier_features,
    predictions,
)
from tessera.operators.clustering import cluster_predictions, fit_kmeans, kmeans_elbow
from tessera.operators.features import (
    Imputer,
    Scaler,
    alphabetical_codebook,
    apply_codebook,
    frequency_codebook,
    latest_per_key,
    sentinel_to_null,
    typed_numeric,
)
from tessera.operators.full_tree import fit_full_tree
from tessera.operators.knn import approximate_knn_candidates, knn_candidates, knn_vote
from tessera.operators.metrics import classification_rates, confusion_counts, precision_recall
from tessera.operators.profile import correlation_matrix, describe_numeric, kernel_density, missing_profile, range_histograms
from tessera.operators.sampling import random_split, stratified_split
from tessera.session import cut_lineage, read_table, scratch_path, table_path
from tessera.sources.keyed_table import KeyedTable
from tessera.sources.sinks import write_text
from tessera.sources.credit import APPLICATION_FIELDS, CODE_COLUMNS, NUMERIC_COLUMNS, read_submission_table

# Features in file order (every field but the class): ten codes and five numbers.
FEATURES = [c for c in APPLICATION_FIELDS if c != "class"]
# Columns coded by frequency in the complete-application models, the class last.
FREQUENCY_COLUMNS = [
    "gender",
    "marital_status",
    "bank_customer",
    "education",
    "ethnicity",
    "prior_default",
    "employed",
    "drivers_license",
    "citizen",
    "class",
]
FREQUENCY_NUMBERS = ["age", "credit_score", "debt", "income"]
CLEAN_COLUMNS = ["app_id", *CODE_COLUMNS, *NUMERIC_COLUMNS, "label"]
KNN_KS = (3, 5, 7, 9, 11)


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_submission_table(spark, table_path(data_dir, "credit_apps"))


def latest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per application: its latest submission."""
    return latest_per_key(submissions(spark, data_dir), "app_id", "received_at")


def clean_applications(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed applications: trimmed codes (null when missing), numbers, 0/1 label.

    ``keep`` names columns to carry along as they are.
    """
    codes = [sentinel_to_null(F.col(c)).alias(c) for c in CODE_COLUMNS]
    numbers = [typed_numeric(F.col(c)).alias(c) for c in NUMERIC_COLUMNS]
    cls = F.trim(F.col("class"))
    label = F.when(cls == "+", 1).when(cls == "-", 0).cast("int").alias("label")
    return latest.select("app_id", *keep, *codes, *numbers, label)


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_applications(latest_applications(spark, data_dir))


def credit_upsert_apps(
    spark: SparkSession, data_dir: str, later_from: str = "2026-03-01T00:00:00Z", table_folder: str | None = None
) -> DataFrame:
    """The submissions merged into a stored table keyed by app_id, a later receive time winning.

    Submissions received before ``later_from`` are merged first and all others as a second batch. The table
    lies in ``table_folder``, where earlier batches stay merged, or in a fresh folder under the checkpoint folder.
    """
    table = KeyedTable(spark, table_folder or scratch_path(spark, "applications"), "app_id", "received_at")
    rows = submissions(spark, data_dir)
    is_later = F.coalesce(F.col("received_at") >= F.lit(later_from).cast("timestamp"), F.lit(False))
    for batch in (rows.where(~is_later), rows.where(is_later)):
        table.apply(batch)
    return table.read()


def credit_clean_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per application with missing markers as null and typed columns."""
    return applications(spark, data_dir)


def credit_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing counts of every cleaned column."""
    types = {c: "string" for c in CODE_COLUMNS} | {c: "double" for c in NUMERIC_COLUMNS} | {"label": "int"}
    return missing_profile(applications(spark, data_dir), types)


def credit_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric fields."""
    return describe_numeric(applications(spark, data_dir), NUMERIC_COLUMNS, name="column")


def credit_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per label (approved, denied, unknown) and their share."""
    counts = applications(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    name = F.when(F.col("label") == 1, "approved").when(F.col("label") == 0, "denied").otherwise("unknown")
    return attach_one(counts, total).select("label", name.alias("name"), "n", (F.col("n") / F.col("_total")).alias("share"))


def credit_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per (code column, value, label), nulls counted as values."""
    apps = applications(spark, data_dir)
    long = apps.select("label", *CODE_COLUMNS).unpivot(["label"], CODE_COLUMNS, "column", "value")
    return long.groupBy("column", "value", "label").agg(F.count(F.lit(1)).alias("n"))


def credit_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of each numeric field between its minimum and maximum."""
    return range_histograms(applications(spark, data_dir), NUMERIC_COLUMNS, 10)


def credit_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each numeric field on 50 grid points."""
    return kernel_density(applications(spark, data_dir), NUMERIC_COLUMNS, 50)


def credit_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric fields and the label."""
    return correlation_matrix(applications(spark, data_dir), [*NUMERIC_COLUMNS, "label"])


def drop_missing(latest: DataFrame) -> DataFrame:
    """Complete applications: no age marked '?', then no null anywhere; other '?' stay values."""
    return latest.where(~F.coalesce(F.col("age") == "?", F.lit(False))).na.drop("any")


def credit_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest applications that are complete, all columns as stored."""
    return drop_missing(latest_applications(spark, data_dir))


def credit_encode_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0.. for each code column's present values in sorted order."""
    return alphabetical_codebook(applications(spark, data_dir), CODE_COLUMNS).select("column", "value", "code")


def credit_encode_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0.. by falling frequency (ties by value) over complete applications."""
    complete = drop_missing(latest_applications(spark, data_dir))
    return frequency_codebook(complete, FREQUENCY_COLUMNS).select("column", "value", "n", "code")


def imputed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = applications(spark, data_dir)
    return Imputer.fit(apps, NUMERIC_COLUMNS, CODE_COLUMNS).apply(apps).select(*CLEAN_COLUMNS)


def credit_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numbers replaced by column means, missing codes by column modes."""
    return imputed_applications(spark, data_dir)


def standardized_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = imputed_applications(spark, data_dir)
    return Scaler.fit(imputed, NUMERIC_COLUMNS).apply(imputed).select("app_id", *NUMERIC_COLUMNS, "label")


def credit_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed numbers standardized to zero mean and unit population deviation."""
    return standardized_applications(spark, data_dir).select("app_id", *NUMERIC_COLUMNS)


def credit_random_split(spark: SparkSession, data_dir: str, seed: int = 2) -> DataFrame:
    """Each application independently in test with probability 0.2 (keyed, layout-free)."""
    return random_split(applications(spark, data_dir), "app_id", 0.2, seed).select("app_id", "split")


def labelled_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    labelled = applications(spark, data_dir).where(F.col("label").isNotNull())
    return stratified_split(labelled, "app_id", "label", 0.3, seed)


def credit_stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled applications split 70/30 with the same label shares in both parts."""
    return labelled_split(spark, data_dir, seed).select("app_id", "label", "split")


def credit_gaussian_nb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-feature mean and population variance within each label."""
    labelled = imputed_applications(spark, data_dir).where(F.col("label").isNotNull())
    long = labelled.select("label", *NUMERIC_COLUMNS).unpivot(["label"], NUMERIC_COLUMNS, "feature", "value")
    stats = long.groupBy("label", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance")
    )
    totals = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("m"))
    all_rows = labelled.agg(F.count(F.lit(1)).alias("total"))
    with_prior = attach_one(stats.join(F.broadcast(totals), "label"), all_rows)
    return with_prior.select(
        F.col("label").cast("int"), "feature", (F.col("m") / F.col("total")).alias("prior"), "mean", "variance"
    )


def _kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized_applications(spark, data_dir)


def credit_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Two-cluster k-means (random start) on the standardized numbers: (app_id, cluster)."""
    model, data = fit_kmeans(_kmeans_points(spark, data_dir), NUMERIC_COLUMNS, k, seed)
    return model.transform(data).select("app_id", F.col("cluster").cast("int"))


def credit_kmeans_elbow(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 on the standardized numbers."""
    return kmeans_elbow(_kmeans_points(spark, data_dir), NUMERIC_COLUMNS, range(1, 11), seed)


def credit_cluster_agreement(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """k-means clusters scored against the label after mapping clusters to majority labels."""
    points = _kmeans_points(spark, data_dir)
    model, data = fit_kmeans(points, NUMERIC_COLUMNS, 2, seed)
    assigned = model.transform(data).select("app_id", "label", "cluster").where(F.col("label").isNotNull())
    return classification_rates(confusion_counts(cluster_predictions(assigned)), round_accuracy=False)


# Prepared applications of a partition, where there are more of them than cores.
PARTITION_ROWS = 200_000


@dataclass
class Prepared:
    """Train and test rows with raw ``features`` and standardized ``scaled`` vectors."""

    train: DataFrame
    test: DataFrame
    feature_names: list


def prepare(spark: SparkSession, data_dir: str, seed: int = 42) -> Prepared:
    """Stratified split, then imputation, codes and scaling fitted on train, applied to both."""
    # Trainers pass over these rows hundreds of times, with one task for each partition every time.
    n_rows = read_table(spark, data_dir, "credit_apps").count()
    partitions = max(spark.sparkContext.defaultParallelism, n_rows // PARTITION_ROWS)
    split = cut_lineage(labelled_split(spark, data_dir, seed).repartition(partitions, "app_id"))
    train_raw = split.where(F.col("split") == "train").drop("split")
    test_raw = split.where(F.col("split") == "test").drop("split")
    imputer = Imputer.fit(train_raw, NUMERIC_COLUMNS, CODE_COLUMNS)
    train_imp, test_imp = imputer.apply(train_raw), imputer.apply(test_raw)
    book = cut_lineage(alphabetical_codebook(train_imp, CODE_COLUMNS))
    train_enc = apply_codebook(train_imp, book, CODE_COLUMNS)
    test_enc = apply_codebook(test_imp, book, CODE_COLUMNS)
    scaler = Scaler.fit(train_enc, FEATURES)

    def finish(df: DataFrame) -> DataFrame:
        scaled = scaler.apply(df.select("app_id", "label", *FEATURES), suffix="_z")
        out = assemble(scaled, FEATURES, "features")
        return assemble(out, [f"{c}_z" for c in FEATURES], "scaled").select(
            "app_id", F.col("label").cast("double").alias("label"), *FEATURES, *[f"{c}_z" for c in FEATURES],
            "features", "scaled",
        )

    both = finish(train_enc).withColumn("_part", F.lit("train")).unionByName(finish(test_enc).withColumn("_part", F.lit("test")))
    both = cut_lineage(both.repartition(partitions, "app_id"))
    train = both.where(F.col("_part") == "train").drop("_part")
    test = both.where(F.col("_part") == "test").drop("_part")
    return Prepared(train, test, list(FEATURES))


def _rates(pred: DataFrame) -> DataFrame:
    return classification_rates(confusion_counts(pred))


def _model_predictions(name: str, p: Prepared, spark: SparkSession, knn_k: int | None = None, forest=None) -> DataFrame:
    train, test = p.train, p.test
    if name == "boosted_trees":
        return predictions(fit_boosted_trees(train, "features", 10, 10), test, "app_id")
    if name == "boosted_trees_logistic":
        return predictions(fit_boosted_trees(train, "features", 10, 6, step=0.3), test, "app_id")
    if name == "logistic":
        return predictions(fit_logistic(train, "scaled", 10), test, "app_id")
    if name == "gaussian_nb":
        return predictions(fit_gaussian_nb(train, "features"), test, "app_id")
    if name == "decision_tree":
        return predictions(fit_full_tree(train, "features"), test, "app_id")
    if name == "random_forest":
        return predictions(forest, test, "app_id")
    if name == "rbf_svm":
        return _rbf_predictions(p)
    if name == "knn":
        return _knn_predictions(p, [knn_k]).drop("k")
    raise ValueError(name)


def _rbf_predictions(p: Prepared, n_features: int = 200, seed: int = 42) -> DataFrame:
    """Gaussian-kernel SVM approximated by random Fourier features and a linear SVM.

    gamma follows the common 'scale' default, 1 / (d * var) with var the variance of the
    standardized features (1 unless a feature is constant).
    """
    zcols = [f"{c}_z" for c in p.feature_names]
    var = p.train.select(F.explode(F.array(*[F.col(c) for c in zcols])).alias("v")).agg(F.var_pop("v")).first()[0]
    gamma = 1.0 / (len(zcols) * (var if var else 1.0))

    def lift(df: DataFrame) -> DataFrame:
        return fourier_features(df, zcols, n_features, gamma, seed, ["app_id", "label"])

    lifted = lift(p.train).persist()
    try:
        n = lifted.count()
        model = fit_linear_svm(lifted, "rff", max_iter=50, reg=1.0 / max(n, 1))
    finally:
        lifted.unpersist()
    return predictions(model, lift(p.test), "app_id")


def _knn_predictions(p: Prepared, ks) -> DataFrame:
    zcols = [f"{c}_z" for c in p.feature_names]
    neighbours = knn_candidates(p.train, p.test, "app_id", zcols, max(ks))
    votes = knn_vote(neighbours, ks)
    return votes.join(p.test.select(F.col("app_id").alias("test_key"), "label"), "test_key").select(
        "k", F.col("test_key").alias("app_id"), "label", "prediction"
    )


def credit_knn_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of exact k-nearest-neighbour prediction for k = 3..11, and the best k."""
    p = prepare(spark, data_dir)
    return _knn_sweep(p)


def _knn_sweep(p: Prepared) -> DataFrame:
    pred = _knn_predictions(p, KNN_KS)
    y, yhat = F.col("label") == 1, F.col("prediction") == 1
    counts = pred.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & yhat).alias("tp"),
        F.count_if(~y & yhat).alias("fp"),
        F.count_if(y & ~yhat).alias("fn"),
        F.count_if(~y & ~yhat).alias("tn"),
    )
    rates = counts.select(
        "k", "tp", "fp", "tn", "fn",
        F.round((F.col("tp") + F.col("tn")) / F.col("n") * 100.0, 4).alias("accuracy"),
        F.round(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), 4).alias("tpr"),
        F.round(F.try_divide(F.col("tn"), F.col("tn") + F.col("fp")), 4).alias("tnr"),
        ((F.col("tp") + F.col("tn")) / F.col("n")).alias("_acc"),
    )
    best = rates.orderBy(F.col("_acc").desc(), F.col("k").asc()).limit(1).select(F.col("k").alias("_best"))
    return (
        rates.join(F.broadcast(best), F.col("k") == F.col("_best"), "left")
        .withColumn("best", F.col("_best").isNotNull())
        .drop("_best", "_acc")
    )


def _best_k(p: Prepared) -> int:
    return int(_knn_sweep(p).where("best").first()["k"])


def credit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy tree grown until its leaves are pure or can't be split, holdout metrics."""
    return _rates(_model_predictions("decision_tree", prepare(spark, data_dir), spark))


def credit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (10 rounds, depth 10), holdout metrics."""
    return _rates(_model_predictions("boosted_trees", prepare(spark, data_dir), spark))


def credit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (10 iterations) on standardized features, holdout metrics."""
    return _rates(_model_predictions("logistic", prepare(spark, data_dir), spark))


def credit_rbf_svm_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-kernel classifier through random Fourier features, holdout metrics."""
    return _rates(_model_predictions("rbf_svm", prepare(spark, data_dir), spark))


# Forests that are fitted at the same time; each fit alone leaves most of a cluster idle.
FITS_AT_ONCE = 4


@dataclass
class ForestGrid:
    """Holdout accuracy of every forest setting, and the most accurate forest itself."""

    rows: list
    best: tuple
    model: object


def _forest_grid(p: Prepared, trees=range(1, 11), depths=range(1, 6), seed: int = 42) -> ForestGrid:
    """Fit and score one Gini forest for each setting, several at a time.

    Of equally accurate settings the one with fewer trees, then less depth, is best.
    """

    # Every fit reads the rows several times, but only these two of their many columns.
    train, test = (rows.select("label", "features").persist() for rows in (p.train, p.test))

    def fit(setting):
        model = fit_random_forest(train, *setting, "features", seed)
        hit = (F.col("prediction") == F.col("label")).cast("double")
        return setting, float(model.transform(test).agg(F.avg(hit)).first()[0] or 0.0), model

    try:
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            fitted = list(pool.map(fit, [(t, d) for d in depths for t in trees]))
    finally:
        train.unpersist()
        test.unpersist()
    best, _, model = min(fitted, key=lambda f: (-f[1], f[0]))
    return ForestGrid([(*setting, accuracy) for setting, accuracy, _ in fitted], best, model)


def credit_random_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy and error of forests with 1-10 trees and depth 1-5, and the chosen setting."""
    grid = _forest_grid(prepare(spark, data_dir))
    rows = [(t, d, a, 1.0 - a, (t, d) == grid.best) for t, d, a in grid.rows]
    return spark.createDataFrame(rows, "trees int, depth int, accuracy double, error double, chosen boolean")


def credit_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the chosen forest ranked by importance, names from the assembler order."""
    p = prepare(spark, data_dir)
    imp = _forest_grid(p).model.featureImportances.toArray().tolist()
    rows = list(zip(p.feature_names, [float(x) for x in imp]))
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    out = [(name, value, i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(out, "feature string, importance double, rank int")


MODEL_NAMES = [
    "boosted_trees",
    "knn",
    "rbf_svm",
    "logistic",
    "gaussian_nb",
    "boosted_trees_logistic",
    "decision_tree",
    "random_forest",
]


def credit_model_comparison(spark: SparkSession, data_dir: str, report=None) -> DataFrame:
    """Whole job: profile, prepare, fit eight classifiers and return one metrics row each.

    The missing-value profile, the class balance and the scorecard are written as text next to
    each other in a fresh folder under the checkpoint folder; ``report``, when given, receives
    the first two as tables.
    """
    folder = scratch_path(spark, "model-comparison")
    profiles = {"missing": credit_missing_profile(spark, data_dir), "classes": credit_class_distribution(spark, data_dir)}
    for name, profile in profiles.items():
        write_text(profile, f"{folder}/{name}")
        if report is not None:
            report(profile)
    p = prepare(spark, data_dir)
    k = _best_k(p)
    forest = _forest_grid(p).model
    rows = []
    for name in MODEL_NAMES:
        rates = _rates(_model_predictions(name, p, spark, knn_k=k, forest=forest)).first()
        rows.append((name, *[rates[c] for c in ("tp", "fp", "tn", "fn", "accuracy", "tpr", "tnr")]))
    schema = "model string, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, tpr double, tnr double"
    scorecard = spark.createDataFrame(rows, schema)
    write_text(scorecard, f"{folder}/scorecard")
    return scorecard


def credit_frequency_models(spark: SparkSession, data_dir: str, seed: int = 2) -> DataFrame:
    """Complete applications, frequency codes, random 80/20 split; three models' precision, recall, F1.

    The nine codes and four numbers are assembled into 13 features. A number field that holds
    no number gets the mean of the train rows, so every complete application takes part.
    """
    complete = drop_missing(latest_applications(spark, data_dir))
    book = frequency_codebook(complete, FREQUENCY_COLUMNS)
    coded = apply_codebook(complete, book, FREQUENCY_COLUMNS, suffix="_code")
    numbers = [typed_numeric(F.col(c)).alias(f"{c}_num") for c in FREQUENCY_NUMBERS]
    codes = [f"{c}_code" for c in FREQUENCY_COLUMNS if c != "class"]
    rows = coded.select("app_id", F.col("class_code").cast("double").alias("label"), *codes, *numbers)
    feats = codes + [f"{c}_num" for c in FREQUENCY_NUMBERS]
    parts = random_split(rows, "app_id", 0.2, seed)
    means = parts.where(F.col("split") == "train").agg(*(F.avg(f"{c}_num").alias(f"{c}_num") for c in FREQUENCY_NUMBERS)).first()
    filled = parts.fillna({c: mean or 0.0 for c, mean in means.asDict().items()})
    data = cut_lineage(assemble(filled, feats, "features"))
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    out = []
    models = {
        "logistic": fit_logistic(train, "features", 10),
        "linear_svm": fit_linear_svm(train, "features", 10),
        "boosted_trees": fit_boosted_trees(train, "features", 10, 10),
    }
    for name, model in models.items():
        m = precision_recall(confusion_counts(predictions(model, test, "app_id"))).first()
        out.append((name, m["precision"], m["recall"], m["f1"]))
    return spark.createDataFrame(out, "model string, precision double, recall double, f1 double")


def credit_knn_approx(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """Approximate k-nearest-neighbour approval prediction for holdout applications.

    Each standardized test row is compared with the train rows around the pivots that are closest to
    it, and the closest ``k`` vote. Without train rows the prediction is the majority label.
    """
    p = prepare(spark, data_dir)
    zcols = [f"{c}_z" for c in p.feature_names]
    near = approximate_knn_candidates(p.train, p.test, "app_id", zcols, k)
    votes = knn_vote(near, [k]).select(F.col("test_key").alias("app_id"), "prediction")
    majority = p.train.agg(F.when(F.avg("label") >= 0.5, 1).otherwise(0).alias("_m"))
    return (
        p.test.select("app_id", F.col("label").cast("int").alias("label"))
        .join(votes, "app_id", "left")
        .transform(lambda df: attach_one(df, majority))
        .select("app_id", "label", F.coalesce(F.col("prediction"), F.col("_m")).cast("int").alias("prediction"))
    )


# DuckDB statements over a view named ``credit_apps`` that state what the jobs above return.


def _num(field: str) -> str:
    pattern = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match(trim({field}), '{pattern}') THEN CAST(trim({field}) AS DOUBLE) END"


def _code(field: str) -> str:
    return f"CASE WHEN trim({field}) IN ('?', '') THEN NULL ELSE trim({field}) END"


def _uniform(key: str, seed) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0"


_LATEST_SQL = """
WITH latest AS (
  SELECT * FROM credit_apps QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at DESC) = 1)
"""

_CLEAN_CTE = _LATEST_SQL + f""",
clean AS (
  SELECT app_id, {", ".join(f"{_code(c)} AS {c}" for c in CODE_COLUMNS)},
         {", ".join(f"{_num(c)} AS {c}" for c in NUMERIC_COLUMNS)},
         CAST(CASE trim(class) WHEN '+' THEN 1 WHEN '-' THEN 0 END AS INTEGER) AS label
  FROM latest)
"""

UPSERT_APPS_SQL = _LATEST_SQL + "SELECT * FROM latest"
CLEAN_APPS_SQL = _CLEAN_CTE + "SELECT * FROM clean"

MISSING_PROFILE_SQL = _CLEAN_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count({c}) AS present, count(*) - count({c}) AS missing FROM clean"
    for c, t in [*[(c, "string") for c in CODE_COLUMNS], *[(c, "double") for c in NUMERIC_COLUMNS], ("label", "int")]
)

NUMERIC_PROFILE_SQL = _CLEAN_CTE + "\nUNION ALL\n".join(
    f"SELECT '{v}' AS \"column\", count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
    f"min({v}) AS min, quantile_disc({v}, 0.25) AS q25, quantile_disc({v}, 0.5) AS q50, "
    f"quantile_disc({v}, 0.75) AS q75, max({v}) AS max FROM clean"
    for v in NUMERIC_COLUMNS
)

CLASS_DISTRIBUTION_SQL = _CLEAN_CTE + """
SELECT label, CASE label WHEN 1 THEN 'approved' WHEN 0 THEN 'denied' ELSE 'unknown' END AS name,
       count(*) AS n, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY label
"""

CROSSTAB_SQL = _CLEAN_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, label, count(*) AS n FROM clean GROUP BY {c}, label"
    for c in CODE_COLUMNS
)

HISTOGRAMS_SQL = _CLEAN_CTE + ",\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS x FROM clean WHERE {c} IS NOT NULL" for c in NUMERIC_COLUMNS
) + """),
r AS (SELECT "column", min(x) AS lo, (max(x) - min(x)) / 10 AS w FROM long GROUP BY "column"),
b AS (
  SELECT "column", CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 9) END AS INTEGER) AS bin, count(*) AS n
  FROM long JOIN r USING ("column") GROUP BY ALL)
SELECT r."column", CAST(g.bin AS INTEGER) AS bin, r.lo + r.w * g.bin AS low, coalesce(b.n, 0) AS n
FROM r CROSS JOIN range(10) g(bin) LEFT JOIN b ON b."column" = r."column" AND b.bin = g.bin
"""

KERNEL_DENSITY_SQL = _CLEAN_CTE + ",\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS x FROM clean WHERE {c} IS NOT NULL" for c in NUMERIC_COLUMNS
) + """),
s AS (
  SELECT "column", count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
  FROM long GROUP BY "column" HAVING max(x) > min(x)),
g AS (SELECT s.*, CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 49 AS g FROM s CROSS JOIN range(50) t(i))
SELECT g."column", g.i, g.g, sum(exp(-pow((g.g - l.x) / g.h, 2) / 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN long l USING ("column") GROUP BY g."column", g.i, g.g, g.n, g.h
"""

_CORR_VARS = [*NUMERIC_COLUMNS, "label"]
CORRELATION_MATRIX_SQL = _CLEAN_CTE + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr "
    f"FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in _CORR_VARS
    for b in _CORR_VARS
)

DROP_MISSING_SQL = _LATEST_SQL + (
    "SELECT * FROM latest WHERE NOT coalesce(age = '?', false) AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in ["app_id", "received_at", *APPLICATION_FIELDS])
)

ENCODE_ALPHABETICAL_SQL = _CLEAN_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM clean WHERE {c} IS NOT NULL)"
    for c in CODE_COLUMNS
)

ENCODE_BY_FREQUENCY_SQL = DROP_MISSING_SQL.replace("SELECT * FROM latest WHERE", ", complete AS (SELECT * FROM latest WHERE", 1) + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", value, n, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT {c} AS value, count(*) AS n FROM complete GROUP BY 1)"
    for c in FREQUENCY_COLUMNS
)

_IMPUTED_CTE = _CLEAN_CTE + """,
imputed AS (
  SELECT app_id, """ + ", ".join(
    f"coalesce({c}, (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM clean WHERE {c} IS NOT NULL GROUP BY 1) "
    f"ORDER BY n DESC, v LIMIT 1)) AS {c}"
    for c in CODE_COLUMNS
) + ", " + ", ".join(f"coalesce({c}, (SELECT avg({c}) FROM clean)) AS {c}" for c in NUMERIC_COLUMNS) + """, label
  FROM clean)
"""

IMPUTE_SQL = _IMPUTED_CTE + "SELECT * FROM imputed"

STANDARDIZE_SQL = _IMPUTED_CTE + "SELECT app_id, " + ", ".join(
    f"CASE WHEN (SELECT stddev_pop({c}) FROM imputed) = 0 THEN 0.0 "
    f"ELSE ({c} - (SELECT avg({c}) FROM imputed)) / (SELECT stddev_pop({c}) FROM imputed) END AS {c}"
    for c in NUMERIC_COLUMNS
) + " FROM imputed"

GAUSSIAN_NB_SQL = _IMPUTED_CTE + ",\nlab AS (SELECT * FROM imputed WHERE label IS NOT NULL)\n" + "\nUNION ALL\n".join(
    f"SELECT label, '{c}' AS feature, count(*) / (SELECT count(*) FROM lab) AS prior, avg({c}) AS mean, "
    f"var_pop({c}) AS variance FROM lab GROUP BY label"
    for c in NUMERIC_COLUMNS
)

RANDOM_SPLIT_SQL = _CLEAN_CTE + (
    f"SELECT app_id, CASE WHEN {_uniform('app_id', 2)} < 0.2 THEN 'test' ELSE 'train' END AS split FROM clean"
)

STRATIFIED_SPLIT_SQL = _CLEAN_CTE + f"""
SELECT app_id, label,
       CASE WHEN row_number() OVER (PARTITION BY label ORDER BY {_uniform('app_id', 42)}, app_id)
                 <= floor(0.3 * count(*) OVER (PARTITION BY label) + 0.5) THEN 'test' ELSE 'train' END AS split
FROM clean WHERE label IS NOT NULL
"""
