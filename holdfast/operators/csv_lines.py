"""Parsing and type inference for tables that hold one CSV line per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from holdfast.functions.csv_fields import (
    VALUE_PATTERNS,
    split_fields,
    parse_value,
    unquoted,
)
from holdfast.sources.schemas import Schema


def parse_lines(
    lines: DataFrame, schema: Schema, text_col: str = "line_text"
) -> DataFrame:
    """Parse CSV lines, adding a ``problem`` column and the typed columns of ``schema``.

    The first column of ``schema`` is the key. ``problem`` holds the first validation error, checked
    in the order ``bad_quoting``, ``field_count``, ``no_key``, ``bad_value``. The typed columns are
    null for invalid lines.
    """
    raw_fields = [get("_fields", i) for i in range(len(schema))]
    parsed_cols = {
        name: parse_value(field, schema[name])
        for name, field in zip(schema, raw_fields)
    }
    has_parse_error = lit(False)
    for name, field in zip(schema, raw_fields):
        if schema[name] != "string":
            has_parse_error |= field.isNotNull() & isnull(name)
    error_code = (
        when(isnull("_fields"), "bad_quoting")
        .when(size("_fields") != len(schema), "field_count")
        .when(raw_fields[0].isNull(), "no_key")
        .when(has_parse_error, "bad_value")
    )
    is_valid = isnull("problem")
    return (
        _with_fields(lines, text_col)
        .withColumns(parsed_cols)
        .withColumn("problem", error_code)
        .select(
            *lines.columns,
            "problem",
            *[when(is_valid, col(name)).alias(name) for name in schema],
        )
    )


def infer_column_types(
    headers: DataFrame,
    lines: DataFrame,
    file_cols: Sequence[str],
    text_col: str = "line_text",
) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file.

    ``headers`` has one line per file. Lines with invalid quoting or a different field count from
    their header are ignored. Lines are aggregated by field count before the join with the headers,
    so the raw rows of a large file are never joined.
    """
    join_keys = [*file_cols, "width", "position"]

    def explode_fields(df: DataFrame, output_col: str) -> DataFrame:
        return _with_fields(df, text_col).select(
            *file_cols,
            size("_fields").alias("width"),
            posexplode("_fields").alias("position", output_col),
        )

    type_counts = (
        explode_fields(lines, "text")
        .groupBy(*join_keys)
        .agg(
            count("text").alias("filled_count"),
            count_if(isnull("text")).alias("null_count"),
            *[
                count(parse_value(col("text"), dtype)).alias(dtype)
                for dtype in VALUE_PATTERNS
            ],
        )
    )
    non_null_count = col("filled_count")
    candidate_types = [
        when(
            (non_null_count > 0) & (col(dtype) == non_null_count),
            dtype.removesuffix("_ntz"),
        )
        for dtype in VALUE_PATTERNS
    ]
    return (
        explode_fields(headers, "column_name")
        .join(type_counts, join_keys, "left")
        .select(
            *file_cols,
            (col("position") + 1).alias("column_no"),
            "column_name",
            coalesce(*candidate_types, lit("string")).alias("data_type"),
            zeroifnull(non_null_count).alias("filled_count"),
            zeroifnull("null_count").alias("null_count"),
        )
    )


def _with_fields(lines: DataFrame, text_col: str) -> DataFrame:
    """Add the ``_fields`` array, using ``explode`` so downstream filters don't recompute it."""
    fields = transform(split_fields(col(text_col)), unquoted)
    return lines.withColumn("_fields", explode(array(fields)))
