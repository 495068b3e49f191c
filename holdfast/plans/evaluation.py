"""Model evaluation on held-out customers and on logged predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from holdfast.functions.numeric import round_half_up
from holdfast.models.classifiers import PROBABILITY_COL
from holdfast.models.registry import CHAMPION, ModelRegistry
from holdfast.models.validation import compare_models
from holdfast.operators import evaluation
from holdfast.operators.keys import union_all
from holdfast.operators.observations import WINDOW, window_start
from holdfast.operators.sketches import sketch_auc
from holdfast.plans.features import current_features, current_training_set, split_inputs
from holdfast.plans.settings import MODEL_NAME
from holdfast.session import run_concurrently, materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Warehouse

_MODEL = ["model_id"]
_SCALAR_METRICS = (
    "example_count",
    *evaluation.CONFUSION_CELLS,
    "accuracy_score",
    "precision_score",
    "recall_score",
    "f1_score",
    "roc_auc",
    "log_loss",
)


def validation_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the labelled rows of the validation split, including those without features."""
    training_set_df = current_training_set(spark, data_dir, output_dir).rows
    return training_set_df.filter("split = 'val' AND label IS NOT NULL")


def store_evaluation(
    warehouse: Warehouse, model_id: str, scored: DataFrame
) -> DataFrame:
    """Write a model's metrics, confusion matrix and ROC, PR and lift curves; return the metrics.

    All five tables are computed from the same scores. Other models' partitions are preserved.
    """
    scores = materialize(scored.select("label", PROBABILITY_COL))
    threshold_sweep = materialize(
        evaluation.sweep_thresholds(scores, [], "label", PROBABILITY_COL)
    )
    metrics = evaluation.summary_metrics(threshold_sweep, [])
    tables = {
        "evaluation_metrics": metrics.select(*_SCALAR_METRICS),
        "evaluation_confusion": evaluation.confusion_table(metrics, []),
        "evaluation_roc": evaluation.roc_points(threshold_sweep, []),
        "evaluation_precision_recall": evaluation.precision_recall_points(
            threshold_sweep, []
        ),
        "evaluation_lift": evaluation.lift_points(threshold_sweep, []),
    }

    def write_table(name: str) -> None:
        df = tables[name].select(lit(model_id).alias("model_id"), "*")
        warehouse.table(name).replace_partitions(df, "model_id")

    run_concurrently(warehouse.spark, [partial(write_table, name) for name in tables])
    return warehouse.read("evaluation_metrics").filter(col("model_id") == model_id)


def champion_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute and store the Champion's validation metrics, confusion matrix and curves.

    Returns one metrics row. Labelled customers without features are also scored, as in serving.
    """
    champion = ModelRegistry.open(spark, registry_dir or data_dir).load(
        MODEL_NAME, CHAMPION
    )
    scored = champion.model.with_probability(
        validation_rows(spark, data_dir, output_dir)
    )
    return store_evaluation(Warehouse(spark, output_dir), champion.model_id, scored)


def champion_comparison(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute test F1 and AUC for each registered model's Champion, or null if it has none.

    All models score the same holdout set (known, labelled customers in the test split) so that
    their metrics are comparable. Both metrics are rounded to 4 decimal places.
    """
    registry = ModelRegistry.open(spark, registry_dir or data_dir)
    labels = read_table(spark, data_dir, "churn_labels").filter("churn IS NOT NULL")
    holdout = split_inputs(labels, current_features(spark, data_dir), "test")
    holdout = materialize(holdout.withColumnRenamed("churn_label", "label"))
    champion_metrics = _version_metrics(holdout, registry, registry.holders(CHAMPION))
    return (
        registry.read("model_versions")
        .select("model_name")
        .distinct()
        .join(champion_metrics, "model_name", "left")
        .select(
            "model_name",
            "model_version",
            holdout.agg(count("*")).scalar().alias("holdout_rows"),
            round_half_up("f1_score", 4).alias("f1_score"),
            round_half_up("roc_auc", 4).alias("roc_auc"),
        )
    )


def model_version_leaderboard(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Rank all registered model versions by F1 on the current validation set.

    Versions without an alias are included. Ties are broken by ``model_id``.
    """
    registry = ModelRegistry.open(spark, registry_dir or data_dir)
    validation_df = materialize(validation_rows(spark, data_dir))
    return _version_metrics(
        validation_df, registry, registry.read("model_versions")
    ).select(
        "model_id",
        "example_count",
        expr("tp + fp AS predicted_churners"),
        "f1_score",
        "roc_auc",
        row_number()
        .over(Window.orderBy(desc("f1_score"), "model_id"))
        .alias("model_rank"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each deployed model's logged predictions by actual and predicted class.

    Returns four rows per model, using log records whose label and prediction are both 0 or 1.
    """
    return evaluation.confusion_table(_logged_confusion_counts(spark, data_dir), _MODEL)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's precision, recall and F1 for the churn class.

    Uses the predictions as they were served. A metric is 0 when its denominator is 0.
    """
    counts = _logged_confusion_counts(spark, data_dir)
    return counts.select(*_MODEL, "labelled_rows", *evaluation.positive_class_metrics())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's exact area under the ROC curve.

    Like the ROC, PR and lift curves, this uses every log record with a 0/1 label and a probability
    in [0, 1], without binning the scores.
    """
    metrics = evaluation.summary_metrics(
        _logged_threshold_sweep(spark, data_dir), _MODEL
    )
    return metrics.select(*_MODEL, "positives", "negatives", "roc_auc")


def daily_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployed model's daily ROC AUC from sketches in a single scan."""
    inference_log = read_table(spark, data_dir, "inference_log")
    windowed_log = inference_log.withColumn(WINDOW, window_start("inference_timestamp"))
    return sketch_auc(windowed_log, [*_MODEL, WINDOW], "churn_label", PROBABILITY_COL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's true and false positive rates at every logged score."""
    return evaluation.roc_points(_logged_threshold_sweep(spark, data_dir), _MODEL)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per deployed model and logged score, flagging the best F1."""
    return evaluation.precision_recall_points(
        _logged_threshold_sweep(spark, data_dir), _MODEL
    )


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's cumulative lift over its overall churn rate, by score decile.

    Returns ten rows per model. Tied scores are not split, so a decile may exceed its nominal size.
    """
    return evaluation.lift_points(_logged_threshold_sweep(spark, data_dir), _MODEL)


def _logged_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "inference_log")
        .groupBy(*_MODEL)
        .agg(*evaluation.confusion_counts("churn_label", "prediction"))
        .withColumn("labelled_rows", expr(evaluation.LABELLED_COUNT_SQL))
        .filter("labelled_rows > 0")
    )


def _logged_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    inference_log = read_table(spark, data_dir, "inference_log")
    return evaluation.sweep_thresholds(
        inference_log, _MODEL, "churn_label", PROBABILITY_COL
    )


def _version_metrics(
    eval_df: DataFrame, registry: ModelRegistry, versions: DataFrame
) -> DataFrame:
    """Compute ``summary_metrics`` for each version on the same materialized data, even if empty.

    The data is scored once per group of versions that can be loaded together.
    """
    model_groups = (
        {v.model_id: v.model for v in group}
        for group in registry.load_in_groups(versions)
    )
    group_metrics = [
        compare_models(eval_df, models, "model_id") for models in model_groups
    ]
    metrics = union_all(group_metrics or [compare_models(eval_df, {}, "model_id")])
    version_keys = versions.select("model_id", "model_name", "model_version")
    return version_keys.join(metrics, _MODEL, "left").fillna(
        0, ["example_count", "tp", "fp", "f1_score"]
    )


JOBS = (
    champion_evaluation,
    champion_comparison,
    model_version_leaderboard,
    confusion_matrix,
    binary_metrics,
    roc_auc,
    daily_auc_approx,
    roc_curve,
    pr_curve,
    lift_curve,
)
