"""Fitted binary classifiers and scoring functions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from holdfast.functions.labels import predicted_class
from holdfast.functions.numeric import sigmoid
from holdfast.models.encoder import FeatureEncoder
from holdfast.models.shapley import attribute, expected_value
from holdfast.models.trees import InputBatch, FlatTrees, PackedTrees, Tree, rebatch
from holdfast.sources.schemas import Schema

PROBABILITY_COL = "churn_probability"

# Input and output vector columns of a ``SparkMlClassifier`` pipeline.
SLOTS_COL = "_slots"
CLASS_PROBABILITIES_COL = "_classes"

# Each leaf's Shapley value table is computed once per batch. Batch size is capped by both the row
# count and the number of cells in the attribution matrix.
_EXPLAIN_BATCH_ROWS = 2**15
_EXPLAIN_BATCH_CELLS = 2**23


class SignatureError(ValueError):
    """An input column is missing, or is a string where a number is expected or vice versa."""


class Classifier(ABC):
    """A model that predicts a probability for every row, even with missing or unseen values."""

    signature: Schema

    @abstractmethod
    def with_probability(
        self, df: DataFrame, output_col: str = PROBABILITY_COL
    ) -> DataFrame:
        """Add the probability of class 1. Also supports streaming DataFrames."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` and ``churn_probability`` columns."""
        prediction = predicted_class(PROBABILITY_COL).alias("prediction")
        return self.with_probability(df).select(
            *df.columns, prediction, PROBABILITY_COL
        )

    def check_signature(self, df: DataFrame) -> None:
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
            for name, dtype in self.signature.items()
            if name not in actual_types
            or (actual_types[name] == "string") != (dtype == "string")
        ]
        if mismatches:
            raise SignatureError("; ".join(mismatches))


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """A tree ensemble over unscaled inputs. The log-odds are ``base_margin`` plus the leaf values.

    Trees are evaluated in Arrow batches. As a single SQL expression, a typical ensemble exceeds
    the JVM's method size limits and takes seconds to compile.
    """

    base_margin: float
    trees: Sequence[Tree]
    signature: Schema
    encoder: FeatureEncoder | None = None

    @property
    def features(self) -> list[tuple[str, str | None]]:
        """The features used in splits, as (input name, category level) pairs."""
        split_features = {
            node.feature for tree in self.trees for node in tree if node.input_name
        }
        return sorted(
            split_features, key=lambda feature: (feature[0], feature[1] or "")
        )

    @property
    def base_value(self) -> float:
        """The expected log-odds when no feature is known."""
        return self.base_margin + sum(map(expected_value, self.trees))

    def with_probability(
        self, df: DataFrame, output_col: str = PROBABILITY_COL
    ) -> DataFrame:
        self.check_signature(df)
        return df.withColumn(output_col, self.probability())

    def probability(self) -> Column:
        input_cols = self._used_inputs()
        trees = FlatTrees(self.trees)
        base_margin = self.base_margin

        @arrow_udf("double")
        def log_odds(*columns: pa.Array) -> pa.Array:
            margins = np.full(len(columns[0]), base_margin)
            return pa.array(trees.add_leaves(margins, dict(zip(input_cols, columns))))

        return sigmoid(_as_nondeterministic(log_odds)(*input_cols))

    def attributions(self, features: Sequence[tuple[str, str | None]]) -> Column:
        """Return each row's Shapley values as an array in the order of ``features``.

        ``features`` must include every feature used in a split. The values plus ``base_value`` sum
        to the row's log-odds.
        """
        input_cols = self._used_inputs()
        trees = PackedTrees(self.trees)
        feature_indices = {feature: i for i, feature in enumerate(features)}
        batch_size = max(
            1,
            min(
                _EXPLAIN_BATCH_ROWS,
                _EXPLAIN_BATCH_CELLS // max(1, len(feature_indices)),
            ),
        )

        @arrow_udf("array<double>")
        def shapley_values(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            record_batches = (
                pa.record_batch(
                    list(batch) if len(input_cols) > 1 else [batch], input_cols
                )
                for batch in batches
            )
            for record_batch in rebatch(batch_size, record_batches):
                matrix = attribute(
                    trees,
                    feature_indices,
                    InputBatch(dict(zip(input_cols, record_batch.columns))),
                )
                offsets = np.arange(len(matrix) + 1) * len(feature_indices)
                yield pa.ListArray.from_arrays(offsets, matrix.ravel())

        return _as_nondeterministic(shapley_values)(*input_cols)

    def _used_inputs(self) -> list[str]:
        """Return the input columns used in splits, so that only those are sent to Python.

        If there are none, return one column anyway so the UDF can determine the batch size.
        """
        return sorted({name for name, _ in self.features}) or list(self.signature)[:1]


@dataclass(frozen=True)
class SparkMlClassifier(Classifier):
    """A fitted ``pyspark.ml`` classifier and its feature encoder."""

    encoder: FeatureEncoder
    model: PipelineModel

    @property
    def signature(self) -> Schema:
        return self.encoder.signature

    def with_probability(
        self, df: DataFrame, output_col: str = PROBABILITY_COL
    ) -> DataFrame:
        self.check_signature(df)
        encoded_df = df.withColumn(SLOTS_COL, array_to_vector(self.encoder.features()))
        probability = vector_to_array(CLASS_PROBABILITIES_COL)[1]
        return self.model.transform(encoded_df).select(
            *df.columns, probability.alias(output_col)
        )


def with_probabilities(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Add one probability column per model, named after its key in ``models``.

    All tree ensembles are evaluated in a single projection, so a task needs only one Python worker
    for them and sends it each row once.
    """
    ensemble_cols = {}
    for name, model in models.items():
        if isinstance(model, TreeEnsemble):
            model.check_signature(df)
            ensemble_cols[name] = model.probability()
        else:
            df = model.with_probability(df, name)
    return df.withColumns(ensemble_cols)


def with_routed_probability(
    df: DataFrame, models: Mapping[str, Classifier], model_col: str, output_col: str
) -> DataFrame:
    """Add the probability from the model named in ``model_col``, or null if no model matches.

    Tree ensembles evaluate only the rows routed to them, regardless of how many there are.
    """
    ensembles = {
        key: model for key, model in models.items() if isinstance(model, TreeEnsemble)
    }
    flat_ensembles = {
        key: (model.base_margin, FlatTrees(model.trees))
        for key, model in ensembles.items()
    }
    input_cols = sorted(
        {name for model in ensembles.values() for name, _ in model.features}
    )

    @arrow_udf("double")
    def log_odds(*columns: pa.Array) -> pa.Array:
        model_keys = columns[0]
        margins = np.full(len(columns[0]), np.nan)
        for key in flat_ensembles.keys() & model_keys.unique().to_pylist():
            base_margin, trees = flat_ensembles[key]
            row_indices = pc.indices_nonzero(pc.equal(model_keys, key)).to_numpy()
            values = {
                name: column.take(row_indices)
                for name, column in zip(input_cols, columns[1:])
            }
            margins[row_indices] = trees.add_leaves(
                np.full(len(row_indices), base_margin), values
            )
        return pa.array(margins, mask=np.isnan(margins))

    scored_df = df.withColumn(
        output_col, sigmoid(_as_nondeterministic(log_odds)(model_col, *input_cols))
    )
    for key, model in models.items():
        model.check_signature(df)
        if key not in ensembles:
            probability = when(col(model_col) == key, col("_other")).otherwise(
                col(output_col)
            )
            scored_df = (
                model.with_probability(scored_df, "_other")
                .withColumn(output_col, probability)
                .drop("_other")
            )
    return scored_df


def _as_nondeterministic(udf):
    """Prevent the optimizer from duplicating an expensive UDF into filters on its result."""
    return udf.asNondeterministic()
