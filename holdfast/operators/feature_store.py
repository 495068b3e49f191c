"""Keyed feature tables, and training sets assembled from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from holdfast.functions.on_demand import OnDemandFeature
from holdfast.operators.keys import require_unique_key
from holdfast.sources.tables import Table


def publish_features(
    table: Table,
    features: DataFrame,
    keys: Sequence[str],
    description: str,
    functions: Sequence[OnDemandFeature] = (),
    **properties,
) -> None:
    """Validate the primary key, overwrite the feature table and register its on-demand functions."""
    require_unique_key(features, keys)
    definitions = {function.name: asdict(function) for function in functions}
    table.replace(
        features,
        keys=list(keys),
        description=description,
        functions=definitions,
        **properties,
    )
    for function in functions:
        function.register(table.spark)


@dataclass(frozen=True)
class FeatureLookup:
    """Features that are unique on ``keys``, with their associated on-demand functions.

    ``source`` records their lineage: a table and its version, or how they were computed.
    """

    features: DataFrame
    keys: Sequence[str]
    source: str
    functions: Sequence[OnDemandFeature] = ()

    @classmethod
    def of(cls, table: Table) -> FeatureLookup:
        """Create a lookup from a published feature table, using its stored keys and functions."""
        version = table.version
        functions = [
            OnDemandFeature(**fields)
            for fields in version.properties["functions"].values()
        ]
        source = f"{table.path}@{version.number}"
        return cls(table.read(), version.properties["keys"], source, functions)

    def with_on_demand(self) -> DataFrame:
        df = self.features
        for function in self.functions:
            df = function.add_to(df)
        return df


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data with its model input columns and feature lineage."""

    rows: DataFrame
    inputs: Sequence[str]
    lineage: dict


def assemble_training_set(
    labels: DataFrame,
    lookups: Sequence[FeatureLookup],
    functions: Sequence[OnDemandFeature] = (),
    exclude: Sequence[str] = (),
) -> TrainingSet:
    """Left join stored features to ``labels``, then add on-demand features.

    Unmatched lookups produce nulls. Columns from ``labels`` are passed through but never used as
    model inputs.
    """
    df = labels
    for lookup in lookups:
        df = df.join(lookup.features, list(lookup.keys), "left")
    for function in functions:
        df = function.add_to(df)
    df = df.drop(*exclude)
    lineage = {
        "feature_tables": [lookup.source for lookup in lookups],
        "lookup_keys": [",".join(lookup.keys) for lookup in lookups],
        "feature_functions": [function.name for function in functions],
    }
    return TrainingSet(
        df, [name for name in df.columns if name not in labels.columns], lineage
    )
