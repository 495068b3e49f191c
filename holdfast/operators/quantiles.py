"""Exact quantiles of many columns and groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.columns import quoted
from holdfast.functions.numeric import finite_or_null_sql
from holdfast.operators.long_form import LongForm
from holdfast.operators.ordering import RangePartitionedOrdering


def value_counts(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` of each finite ``value`` per group and column.

    Missing values produce a row with a null ``value`` and ``n`` of 0.
    """
    return _values(df, group_cols, columns).aggregate("value", n="count(value)")


def value_ordering(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> RangePartitionedOrdering:
    """Build a balanced ordering of ``value_counts`` by value, per group and column."""

    def unpivot_sample(sample_df: DataFrame) -> DataFrame:
        return _values(sample_df, group_cols, columns).named("value")

    return RangePartitionedOrdering.balanced(
        df, [*group_cols, "column_name"], ["value"], unpivot_sample
    )


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Compute ``value_count`` and ``num_buckets - 1`` interior ``quantiles`` per group and column.

    The k-th quantile is the value at rank ``ceil(k * n / num_buckets)``, without interpolation.
    Unlike Spark's ``percentile``, this never holds a group's distinct values in one task.
    """
    counts_df = value_counts(df, group_cols, columns)
    return quantiles_from_cumulative_counts(
        value_ordering(df, group_cols, columns).running_sums(counts_df, n=()),
        group_cols,
        num_buckets,
    )


def quantiles_from_cumulative_counts(
    cumulative_df: DataFrame, group_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Compute ``exact_quantiles`` from ``value_counts`` with per-group running sums of ``n``."""
    quantiles_sql = f"sort_array(collect_list(if(step < {num_buckets}, value, null)))"
    return (
        select_quantile_rows(cumulative_df, "n", num_buckets, "step")
        .groupBy(*group_cols, "column_name")
        .agg(
            expr("max(n_total) AS value_count"),
            expr(f"if(max(n_total) > 0, {quantiles_sql}, null) AS quantiles"),
        )
    )


def select_quantile_rows(
    df: DataFrame, weight_col: str, num_buckets: int, output_col: str
) -> DataFrame:
    """Select the row covering rank ``ceil(k * total / num_buckets)`` for k in 1..``num_buckets``.

    ``df`` must contain the running sums of ``weight_col`` and have no ties. k is returned in
    ``output_col``. Rows of a group whose total is 0 are kept, with a null k.
    """
    total_sql = f"nullif({weight_col}_total, 0)"
    first_k = f"int(({num_buckets} * ({weight_col}_through - {weight_col})) div {total_sql} + 1)"
    last_k = f"int(({num_buckets} * {weight_col}_through) div {total_sql})"
    quantile_rows_df = df.filter(f"{weight_col}_total = 0 OR {first_k} <= {last_k}")
    return quantile_rows_df.withColumn(
        output_col, expr(f"explode_outer(sequence({first_k}, {last_k}))")
    )


def _values(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> LongForm:
    long_form = LongForm.of(
        df, group_cols, {name: f"double({quoted(name)})" for name in columns}
    )
    return long_form.derive(value=finite_or_null_sql("cell"))
