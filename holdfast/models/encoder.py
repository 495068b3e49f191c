"""Feature standardization and one-hot encoding, fitted on the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType

from holdfast.functions.columns import quoted, text_literal
from holdfast.functions.numeric import finite_or_null_sql
from holdfast.operators.long_form import LongForm
from holdfast.sources.schemas import Schema

# Session config for the maximum number of feature vector slots. Category levels are stored in the
# model, and exceeding the default usually means an ID column was passed as a categorical input.
MAX_SLOTS_CONF = "spark.holdfast.maxSlots"
DEFAULT_MAX_SLOTS = 10_000


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes inputs as a feature vector: standardized numeric inputs, then one-hot indicators.

    Missing numeric values are imputed with the training mean, which scales to 0. A null or unseen
    category level is encoded as all zeros.
    """

    signature: Schema
    means: Mapping[str, float | None]
    deviations: Mapping[str, float]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, train_df: DataFrame, inputs: Sequence[str]) -> FeatureEncoder:
        """Fit the encoder in a single scan, treating string columns as categorical."""
        numeric_cols, string_cols = split_by_type(train_df, inputs)
        max_slots = int(
            train_df.sparkSession.conf.get(MAX_SLOTS_CONF, str(DEFAULT_MAX_SLOTS))
        )
        field_exprs = {
            name: (f"double({quoted(name)})", "string(null)") for name in numeric_cols
        }
        field_exprs |= {name: ("double(null)", quoted(name)) for name in string_cols}
        cell_exprs = {
            name: f"struct({number_sql} AS number, {level_sql} AS level)"
            for name, (number_sql, level_sql) in field_exprs.items()
        }
        # Detect constant columns by comparing min and max; stddev may have floating-point error.
        stddev_sql = "if(min(value) < max(value), stddev_pop(value), 1D)"
        stats = (
            LongForm.of(train_df, [], cell_exprs)
            .derive(number="cell.number", level="cell.level")
            .derive(value=finite_or_null_sql("number"))
            .aggregate("level", mean="avg(value)", deviation=stddev_sql)
            .filter("level IS NOT NULL OR mean IS NOT NULL")
            .take(max_slots + 1)
        )
        if len(stats) > max_slots:
            raise ValueError(
                f"{', '.join(string_cols)} have too many levels: {MAX_SLOTS_CONF} is {max_slots}"
            )
        means = dict.fromkeys(numeric_cols)
        stddevs = dict.fromkeys(numeric_cols, 1.0)
        levels = {name: [] for name in string_cols}
        for name, level, mean, stddev in sorted(stats):
            if level is None:
                means[name], stddevs[name] = mean, stddev
            else:
                levels[name].append(level)
        dtypes = dict(train_df.dtypes)
        return cls({name: dtypes[name] for name in inputs}, means, stddevs, levels)

    @property
    def slots(self) -> list[tuple[str, str | None]]:
        """The (input name, category level) pair of each slot. Numeric inputs have level ``None``."""
        indicators = [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]
        return [(name, None) for name in self.means] + indicators

    @property
    def slot_names(self) -> list[str]:
        return [slot_name(*slot) for slot in self.slots]

    def scaled(self) -> list[Column]:
        """Return the standardized numeric columns, keeping their original names."""
        return [expr(self._scaled_sql(name)).alias(name) for name in self.means]

    def indicators(self) -> list[Column]:
        """Return the categorical columns as one-hot arrays, keeping their original names."""
        return [
            expr(f"array({', '.join(self._indicator_sql(name))})")
            .cast("array<int>")
            .alias(name)
            for name in self.levels
        ]

    def features(self) -> Column:
        """Assemble all slots into a ``features`` array, with the slot names as column metadata."""
        slot_exprs = [self._scaled_sql(name) for name in self.means]
        slot_exprs += [sql for name in self.levels for sql in self._indicator_sql(name)]
        feature_array = expr(f"array({', '.join(slot_exprs)})").cast("array<double>")
        return feature_array.alias("features", metadata={"slot_names": self.slot_names})

    def _scaled_sql(self, name: str) -> str:
        mean = self.means[name]
        stddev = self.deviations[name]
        if mean is None:
            return "0D"
        return f"coalesce(({finite_or_null_sql(name)} - {mean!r}D) / {stddev or 1.0!r}D, 0D)"

    def _indicator_sql(self, name: str) -> list[str]:
        return [
            f"int({quoted(name)} <=> {text_literal(level)})"
            for level in self.levels[name]
        ]


def slot_name(input_name: str, level: str | None) -> str:
    return input_name if level is None else f"{input_name}_{level}"


def split_by_type(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return the numeric and string column names, in order. Other types raise ``TypeError``."""
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    unsupported_cols = [
        name for name in columns if name not in numeric_cols and name not in string_cols
    ]
    if unsupported_cols:
        raise TypeError(
            f"Model inputs must be numbers or strings, unlike {', '.join(unsupported_cols)}"
        )
    return numeric_cols, string_cols
