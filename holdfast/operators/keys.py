"""Data quality checks for table keys and columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from holdfast.functions.columns import aliased_expressions, quoted
from holdfast.operators.long_form import LongForm
from holdfast.sources.inputs import create_literal_df

_KEY_COUNT_COLUMNS = ("row_count", "null_key_rows", "repeated_keys", "surplus_rows")


class KeyViolationError(ValueError):
    """Raised when a table that should have one row per key has null or duplicate keys."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting total rows, null-key rows, duplicate keys and surplus rows."""
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    counts = {
        "row_count": "sum(_rows)",
        "null_key_rows": f"sum(_rows) FILTER (WHERE NOT ({keys_not_null}))",
        "repeated_keys": f"count_if({keys_not_null} AND _rows > 1)",
        "surplus_rows": f"sum(_rows - 1) FILTER (WHERE {keys_not_null})",
    }
    return (
        df.groupBy(*keys)
        .agg(expr("count(*) AS _rows"))
        .agg(*aliased_expressions(counts))
        .fillna(0)
    )


def require_unique_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``KeyViolationError`` unless ``keys`` form a unique, non-null key."""
    stats = compute_key_stats(df, keys).first()
    if stats.null_key_rows or stats.repeated_keys:
        raise KeyViolationError(
            f"{', '.join(keys)} is no key: it is null in {stats.null_key_rows} rows, "
            f"and {stats.repeated_keys} values are repeated"
        )


def audit_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return the ``compute_key_stats`` results and orphan row count for each table."""
    key_stats = [
        compute_key_stats(df, keys).withColumn("table_name", lit(name))
        for name, (df, keys) in tables.items()
    ]
    foreign_keys = union_all(
        df.select(lit(name).alias("table_name"), parent_key)
        for name, (df, _) in tables.items()
    )
    orphans = (
        foreign_keys.groupBy("table_name", parent_key)
        .agg(count("*").alias("orphan_rows"))
        .join(parent_df.select(parent_key), parent_key, "left_anti")
    )
    return (
        union_all([*key_stats, orphans])
        .groupBy("table_name")
        .agg(
            *[F.sum(name).alias(name) for name in (*_KEY_COUNT_COLUMNS, "orphan_rows")]
        )
        .fillna(0)
        .withColumn("key_ok", expr("null_key_rows = 0 AND repeated_keys = 0"))
    )


def audit_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's data type and its row, non-null, exact distinct and character counts."""

    def count_values(table_name: str, df: DataFrame) -> DataFrame:
        # Add zero so that -0.0 and 0.0 cast to the same string.
        string_exprs = {
            name: f"string({quoted(name)}{' + 0' if dtype in ('float', 'double') else ''})"
            for name, dtype in df.dtypes
        }
        # Replace long strings with their length and hash to reduce shuffle size.
        counts = (
            LongForm.of(df, [], string_exprs)
            .derive(
                chars="length(cell)",
                value="if(length(cell) > 64, sha2(cell, 256), cell)",
            )
            .aggregate("chars", "value", rows="count(*)")
        )
        return counts.withColumn("table_name", lit(table_name))

    join_keys = ["table_name", "column_name"]
    stats_df = (
        union_all(count_values(table_name, df) for table_name, df in tables.items())
        .groupBy(*join_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(isnotnull("value"), col("rows"))).alias("filled_count"),
            count("value").alias("distinct_count"),
            F.sum(col("chars") * col("rows")).alias("total_chars"),
        )
    )
    schema_df = create_literal_df(
        stats_df.sparkSession,
        (
            {
                "table_name": table_name,
                "column_name": name,
                "data_type": dtype.removesuffix("_ntz"),
            }
            for table_name, df in tables.items()
            for name, dtype in df.dtypes
        ),
        dict.fromkeys([*join_keys, "data_type"], "string"),
    )
    return (
        schema_df.join(stats_df, join_keys, "left")
        .fillna(0)
        .withColumn(
            "total_chars", when(col("data_type") == "string", col("total_chars"))
        )
    )
