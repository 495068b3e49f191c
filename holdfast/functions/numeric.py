"""Arithmetic that treats NaN and infinity as missing and never fails on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, try_divide

from holdfast.functions.columns import ColumnOrName, as_column, quoted

# Extra decimal places treated as significant. Anything beyond them is floating-point error.
_GUARD_DECIMALS = 7


def finite_or_null(name: str) -> Column:
    """Cast a column to double, returning null for null, NaN and infinite values."""
    return expr(finite_or_null_sql(name))


def finite_or_null_sql(name: str) -> str:
    """Return ``finite_or_null`` as a SQL string, for use in a larger expression."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, null)"


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * as_column(part), total)


def round_half_up(column: ColumnOrName, decimals: int) -> Column:
    """Round ties away from zero, including values just short of a tie from floating-point error."""
    return F.round(F.round(column, decimals + _GUARD_DECIMALS), decimals)


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))
