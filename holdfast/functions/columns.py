"""Helpers for naming and reshaping columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape a string as a SQL literal, preventing Spark's ``${setting}`` variable substitution."""
    return (
        "'" + text.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{") + "'"
    )


def aliased_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Build columns from a mapping of alias to SQL expression."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def stack_entries(name_col: str, entries: Mapping[str, Mapping[str, str]]) -> Column:
    """Build a generator column with one row per entry: its name in ``name_col``, then its fields.

    Each entry must map the same field names to SQL expressions. Unlike ``unpivot``, this supports
    multiple value columns per row.
    """
    row_exprs = (
        ", ".join(
            f"{sql} AS {quoted(field)}"
            for field, sql in {name_col: text_literal(name), **fields}.items()
        )
        for name, fields in entries.items()
    )
    return expr(
        "inline(array(" + ", ".join(f"struct({row})" for row in row_exprs) + "))"
    )
