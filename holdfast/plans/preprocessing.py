"""Training set preprocessing: scaling, one-hot encoding and feature vector assembly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.encoder import FeatureEncoder
from holdfast.plans.features import current_training_set
from holdfast.plans.settings import KEY
from holdfast.session import materialize
from holdfast.sources.inputs import create_literal_df
from holdfast.sources.schemas import MODEL_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS
from holdfast.sources.tables import Warehouse

SLOT_TABLE = "feature_slots"

_SLOT_SCHEMA = {
    "slot_no": "int",
    "slot_name": "string",
    "input_name": "string",
    "level": "string",
    "mean": "double",
    "deviation": "double",
}


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise numeric inputs using the train split's mean and population standard deviation.

    Missing values become 0, and constant inputs are only centred. The fitted statistics are
    stored in ``feature_slots``.
    """
    df, encoder = _fit_and_save_encoder(spark, data_dir, output_dir, NUMERIC_INPUTS)
    return df.select(KEY, "split", *encoder.scaled())


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode text inputs as indicator arrays, using the levels seen in the train split.

    Levels are sorted by code point. Null and unseen values encode as all zeros. The fitted levels
    are stored in ``feature_slots``.
    """
    df, encoder = _fit_and_save_encoder(spark, data_dir, output_dir, TEXT_INPUTS)
    return df.select(KEY, "split", *encoder.indicators())


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the scaled and one-hot encoded inputs into one feature vector per row.

    The ``standard_scale`` slots precede the ``one_hot_encode`` slots. Slot names are stored in
    ``feature_slots``.
    """
    df, encoder = _fit_and_save_encoder(spark, data_dir, output_dir, list(MODEL_INPUTS))
    return df.select(KEY, "split", "label", encoder.features())


def load_encoder(warehouse: Warehouse) -> FeatureEncoder:
    """Load the encoder fitted by a preprocessing job, to transform new data consistently."""
    return FeatureEncoder(**warehouse.table(SLOT_TABLE).properties["encoder"])


def _fit_and_save_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None, inputs: Sequence[str]
) -> tuple[DataFrame, FeatureEncoder]:
    training_set = current_training_set(spark, data_dir, output_dir)
    df = materialize(training_set.rows.select(KEY, "split", "label", *inputs))
    encoder = FeatureEncoder.fit(df.filter("split = 'train'"), inputs)
    slots = (
        (
            index,
            slot_name,
            name,
            level,
            encoder.means.get(name),
            encoder.deviations.get(name),
        )
        for index, (slot_name, (name, level)) in enumerate(
            zip(encoder.slot_names, encoder.slots)
        )
    )
    slots_df = create_literal_df(
        spark, (dict(zip(_SLOT_SCHEMA, slot)) for slot in slots), _SLOT_SCHEMA
    )
    Warehouse(spark, output_dir).table(SLOT_TABLE).replace(
        slots_df, encoder=asdict(encoder)
    )
    return df, encoder


JOBS = (standard_scale, one_hot_encode, feature_matrix)
