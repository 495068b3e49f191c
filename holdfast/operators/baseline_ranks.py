"""Cumulative baseline counts, sorted once and then looked up by value.

Each column's N distinct values are split into about sqrt(N) blocks. A lookup runs two binary
searches in generated code: one to find the block and one within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
)

from holdfast.operators.ordering import RangePartitionedOrdering
from holdfast.operators.skew import null_safe_join
from holdfast.session import materialize

# Broadcast the first value of each block only if there are at most this many blocks.
MAX_BROADCAST_BLOCKS = 2_000_000


def build_rank_blocks(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group a baseline's ``value_counts`` into sorted blocks for rank lookups.

    ``below[i]`` counts the baseline values less than the block's ``i``-th value. One extra entry at
    the end counts those less than or equal to its last value.
    """
    points_df = materialize(counts_df.filter("n > 0").withColumn("point", lit(1)))
    ranked_df = RangePartitionedOrdering.balanced(
        points_df, keys, ["value"]
    ).running_sums(points_df, n=(), point=())
    by_block = ranked_df.groupBy(
        *keys, expr("int(point_before div ceil(sqrt(point_total))) AS block")
    )
    return by_block.agg(
        F.max("n_total").alias("base_total"),
        F.min("value").alias("first_value"),
        sort_array(collect_list("value")).alias("sorted_values"),
        expr(
            "sort_array(array_append(collect_list(n_before), max(n_through))) AS below"
        ),
    )


def with_baseline_ranks(
    df: DataFrame, blocks_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the number of baseline values below each ``value``, at or below it, and in total.

    The columns are ``base_before``, ``base_through`` and ``base_total``, all null without a baseline.
    """
    num_blocks = blocks_df.count()
    starts_df = blocks_df.groupBy(*keys).agg(
        sort_array(collect_list("first_value")).alias("starts")
    )
    starts_df = (
        broadcast(starts_df) if num_blocks <= MAX_BROADCAST_BLOCKS else starts_df
    )
    indexed_df = _count_up_to_value(
        null_safe_join(df, starts_df, keys, "left"), "starts", num_blocks
    )
    indexed_df = indexed_df.select(
        *df.columns, greatest(col("_at") - 1, lit(0)).alias("block")
    )
    joined_df = null_safe_join(indexed_df, blocks_df, [*keys, "block"], "left")
    return _count_up_to_value(joined_df, "sorted_values", num_blocks + 1).select(
        *df.columns,
        expr(
            "get(below, _at - if(get(sorted_values, _at - 1) = value, 1, 0)) AS base_before"
        ),
        expr("get(below, _at) AS base_through"),
        "base_total",
    )


def _count_up_to_value(df: DataFrame, array_col: str, max_length: int) -> DataFrame:
    """Binary search the ascending ``array_col`` and add ``_at``, the number of entries <= ``value``."""
    df = df.withColumn("_at", lit(0))
    for bit in reversed(range(max_length.bit_length())):
        should_advance = f"get({array_col}, _at + {2**bit - 1}) <= value"
        df = df.withColumn("_at", expr(f"_at + if({should_advance}, {2**bit}, 0)"))
    return df
