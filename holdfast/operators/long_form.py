"""Unpivot columns to apply the same aggregation to all of them in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.columns import aliased_expressions, text_literal


@dataclass(frozen=True)
class LongForm:
    """An unpivoted DataFrame with one row per source row and expression.

    ``position`` holds the expression's index and ``cell`` its value. Expressions over ``cell`` are
    compiled once rather than once per column, which keeps the generated code small enough for the
    JIT compiler. Rows are grouped by position, which is cheaper to hash and shuffle than a name.
    """

    rows: DataFrame
    by: Sequence[str]
    names: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        value_exprs: Mapping[str, str],
        also: Sequence[str] = (),
    ) -> LongForm:
        """Unpivot ``df``, keeping the ``by`` and ``also`` columns.

        ``value_exprs`` maps names to SQL expressions, which must all have the same type.
        """
        explode_sql = (
            f"posexplode(array({', '.join(value_exprs.values())})) AS (position, cell)"
        )
        return cls(df.select(*by, *also, expr(explode_sql)), by, list(value_exprs))

    def derive(self, **columns: str) -> LongForm:
        """Add columns defined by SQL expressions."""
        return replace(self, rows=self.rows.select("*", *aliased_expressions(columns)))

    def aggregate(self, *keys: str, **aggregates: str) -> DataFrame:
        """Compute SQL ``aggregates`` per group, ``column_name`` and any additional ``keys``."""
        grouped = self.rows.groupBy(*self.by, "position", *keys).agg(
            *aliased_expressions(aggregates)
        )
        return replace(self, rows=grouped).named(*keys, *aggregates)

    def named(self, *columns: str) -> DataFrame:
        """Select the group columns, ``column_name`` (resolved from ``position``) and ``columns``."""
        name_sql = f"array({', '.join(map(text_literal, self.names))})[position] AS column_name"
        return self.rows.select(*self.by, expr(name_sql), *columns)
