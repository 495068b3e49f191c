"""Model explainability: Shapley attributions, feature importance and top churn reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.models import explain
from holdfast.models.artifacts import save_model
from holdfast.models.classifiers import PROBABILITY_COL, TreeEnsemble
from holdfast.models.registry import CHAMPION, ModelRegistry
from holdfast.plans.features import current_features, current_training_set
from holdfast.plans.scoring import predictions
from holdfast.plans.settings import KEY, MODEL_NAME
from holdfast.plans.training import prepare_churn_examples, fit_boosted_trees
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Warehouse


def shapley_attributions(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Decompose the Champion's log-odds for each validation customer into feature attributions.

    Returns one row per customer and feature, including zeros. A feature is a numeric input or one
    level of a categorical input. A customer's attributions plus ``base_value`` equal their log-odds.
    """
    model = _load_champion_ensemble(spark, registry_dir or data_dir)
    return explain.feature_attributions(
        _load_validation_split(spark, data_dir), model
    ).select(
        KEY, "feature_name", "attribution", lit(model.base_value).alias("base_value")
    )


def feature_importance(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute the importance and direction of the Champion's features on the validation split.

    Importance is the mean absolute Shapley value. A positive ``value_covariance`` means that higher
    feature values increase churn risk.
    """
    model = _load_champion_ensemble(spark, registry_dir or data_dir)
    return explain.feature_importances(_load_validation_split(spark, data_dir), model)


def top_churn_reasons(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None, count: int = 3
) -> DataFrame:
    """Return the inputs that most increase risk for each test customer predicted to churn.

    Returns up to ``count`` rows per customer, ranked by contribution. Negative ones are excluded.
    """
    model = _load_champion_ensemble(spark, registry_dir or data_dir)
    labels = read_table(spark, data_dir, "churn_labels")
    predicted_churners = predictions(
        labels, current_features(spark, data_dir), model
    ).filter("prediction = 1")
    reasons = explain.top_reasons(predicted_churners, model, count)
    return reasons.select(
        KEY, "reason_rank", "input_name", "contribution", PROBABILITY_COL
    )


def trained_model_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save boosted trees, then attribute validation scores to ``feature_matrix`` slots."""
    examples = prepare_churn_examples(spark, data_dir)
    model = fit_boosted_trees(examples)
    slots = examples.encoder.slots
    save_model(model, Warehouse(spark, output_dir).model_folder, examples.val)
    slot_metadata = {"slot_names": examples.encoder.slot_names}
    return model.with_probability(examples.val).select(
        KEY,
        "label",
        lit(len(slots)).alias("slot_count"),
        PROBABILITY_COL,
        lit(model.base_value).alias("base_value"),
        model.attributions(slots).alias("attributions", metadata=slot_metadata),
    )


def _load_champion_ensemble(spark: SparkSession, registry_dir: str) -> TreeEnsemble:
    champion = ModelRegistry.open(spark, registry_dir).load(MODEL_NAME, CHAMPION)
    if not isinstance(champion.model, TreeEnsemble):
        raise TypeError(
            f"Only boosted trees can be explained, and {champion.model_id} is not"
        )
    return champion.model


def _load_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_training_set(spark, data_dir).rows.filter("split = 'val'")


JOBS = (
    shapley_attributions,
    feature_importance,
    top_churn_reasons,
    trained_model_attributions,
)
