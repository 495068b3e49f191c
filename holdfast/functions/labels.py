"""Column expressions for Yes/No flags, class labels and predictions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from holdfast.functions.columns import ColumnOrName, as_column, quoted, text_literal

DECISION_THRESHOLD = 0.5


def count_columns_equal_to(columns: Iterable[str], value: str = "Yes") -> Column:
    """Count the columns that equal ``value`` in each row. Nulls never match."""
    flags = [f"int({quoted(name)} <=> {text_literal(value)})" for name in columns]
    return expr(" + ".join(flags) or "0")


def encode_label(column: ColumnOrName, positive: str = "Yes") -> Column:
    """Encode the positive class as 1.0 and any other class as 0.0. Null labels stay null."""
    return (as_column(column) == positive).cast("double")


def predicted_class(probability: ColumnOrName) -> Column:
    return (as_column(probability) > DECISION_THRESHOLD).cast("double")


def is_binary_label(column: ColumnOrName) -> Column:
    """Check whether a label or prediction is 0 or 1."""
    return as_column(column).isin(0, 1)
