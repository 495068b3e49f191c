"""Save and load a fitted model with its preprocessing and input signature."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.models.classifiers import (
    Classifier,
    SparkMlClassifier,
    TreeEnsemble,
    with_probabilities,
)
from holdfast.models.encoder import FeatureEncoder
from holdfast.models.trees import Node
from holdfast.session import unique_folder_path
from holdfast.sources.files import Folder

_MODEL_FILENAME = "model.json"


def save_model(model: Classifier, parent_path: str, test_df: DataFrame) -> str:
    """Save a model in a new folder under ``parent_path`` and return its full path.

    Raises ``RuntimeError`` unless the reloaded model predicts the same valid probabilities for
    ``test_df``.
    """
    spark = test_df.sparkSession
    folder = unique_folder_path(Folder(spark, parent_path).qualified_path, "model")
    model_data = {"signature": model.signature, "encoder": None}
    if model.encoder:
        model_data |= {
            "encoder": asdict(model.encoder),
            "slot_names": model.encoder.slot_names,
        }
    if isinstance(model, TreeEnsemble):
        model_data |= {"base_margin": model.base_margin, "trees": model.trees}
    else:
        model.model.save(f"{folder}/spark_ml")
    Folder(spark, folder).create_json(_MODEL_FILENAME, model_data)

    scored_df = with_probabilities(
        test_df, {"_fitted": model, "_reloaded": load_model(spark, folder)}
    )
    scores_match = expr(
        "_reloaded BETWEEN 0 AND 1 AND abs(_reloaded - _fitted) < 1e-12"
    )
    mismatch_count = scored_df.filter(~scores_match.eqNullSafe(True)).count()
    if mismatch_count:
        raise RuntimeError(
            f"The model stored in {folder} scores {mismatch_count} rows differently"
        )
    return folder


def load_model(spark: SparkSession, folder: str) -> Classifier:
    model_data = Folder(spark, folder).read_json(_MODEL_FILENAME)
    encoder = model_data["encoder"] and FeatureEncoder(**model_data["encoder"])
    if "trees" not in model_data:
        return SparkMlClassifier(encoder, PipelineModel.load(f"{folder}/spark_ml"))
    trees = [[Node(*node) for node in tree] for tree in model_data["trees"]]
    return TreeEnsemble(
        model_data["base_margin"], trees, model_data["signature"], encoder
    )
