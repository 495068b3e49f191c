"""Partition rows into equal-sized shards with similar metadata using a k-d tree (Bentley, 1975).

No Python UDFs are used, and all nodes of a level are split together. Weighted medians are found
without sorting rows: each of three passes builds a weighted histogram over the next twelve bits of
the position and selects the bin containing the median.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from holdfast.functions.columns import unique_column_name
from holdfast.llm.frames import hash_fraction, with_group_row_number
from holdfast.operators.skew import salted_join
from holdfast.session import materialize

# Bounds the broadcast size, which is one narrow row per node in a tree level.
MAX_SHARDS = 1 << 20

_TIE_BITS = 16
_MAX_CELL_INDEX = (1 << 20) - 1
_BIN_BITS = 12
_NULL_POSITION = -1 / 1024

# Scans the sorted bins until one exceeds the weight still needed on the left side of the split.
_MEDIAN_BIN_SQL = """
    aggregate(
        bins,
        named_struct('cut', cut, 'needed', needed, 'held', 0L),
        (at, bin) -> IF(
            at.needed >= at.held,
            named_struct('cut', bin.start, 'needed', at.needed - at.held, 'held', bin.weight),
            at))
"""


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    id_cols: Sequence[str],
    size_col: str = "size",
    shards: int | None = None,
    target_bytes: int | None = None,
    group_col: str | None = None,
    max_group_share: float = 0.05,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the consecutive row number within the shard), both zero-based.

    Specify either the number of ``shards`` or ``target_bytes`` per shard. Each node is split along
    its widest dimension relative to the whole table's range, at the weighted median, or at the
    corresponding quantile if its shard count is odd. Numeric and temporal values keep their order;
    other values are ordered by hash. Null and non-finite values sort first, and a null size counts
    as 0. Ties are broken by the hash of ``id_cols``, so a skewed value spans several shards.

    Rows with the same ``group_col`` value, including null, share a shard unless their total size
    exceeds both ``max_group_share`` of a shard and the largest row. Duplicate rows always share a
    shard. Some shards are empty if there are too few rows. Other columns are preserved, but
    existing ``shard`` and ``slot`` columns are overwritten. Pass a narrow manifest to plan a layout
    without shuffling any text.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("Give either shards or target_bytes")
    df = materialize(df.drop(*({"shard", "slot"} - {*dimensions, *id_cols, group_col})))
    size = greatest(col(size_col).cast("long"), lit(0))
    positions = [_position(col(name), df.schema[name].dataType) for name in dimensions]
    num_rows, total_size, max_row_size, mins, maxes = df.agg(
        count("*"),
        coalesce(F.sum(size), lit(0)),
        coalesce(F.max(size), lit(0)),
        array(*map(F.min, positions)),
        array(*map(F.max, positions)),
    ).first()
    shards = max(math.ceil(total_size / target_bytes), 1) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {shards}")

    key_col = unique_column_name(df, "_unit")
    leaf_col = unique_column_name(df, "_leaf")
    max_group_size = max(max_group_share * total_size / shards, max_row_size)
    df = _with_placement_key(df, key_col, id_cols, group_col, size, max_group_size)
    point = array(
        *(F.min(_min_max_scale(*axis)) for axis in zip(positions, mins, maxes))
    )
    units = df.groupBy(col(key_col).alias("unit")).agg(
        F.sum(size).alias("weight"), point.alias("point")
    )
    units = units.withColumns({"shard": lit(0), "leaves": lit(shards)})
    for _ in range((shards - 1).bit_length()):
        units = _split_level(materialize(units))
    sharded_df = materialize(
        salted_join(df, units.select("unit", "shard").toDF(key_col, leaf_col), key_col)
    )
    numbered_df = with_group_row_number(
        sharded_df, leaf_col, id_cols, "slot", largest_group=num_rows // shards
    )
    return numbered_df.withColumn("shard", col(leaf_col)).drop(key_col, leaf_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard to ``output_dir``, which must not already exist.

    Several tasks may write a large shard. Reading its files in name order gives rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")


def _position(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double") / 2)
    return when(value.isNotNull(), hash_fraction(value))


def _min_max_scale(position: Column, low: float | None, high: float | None) -> Column:
    scaled = lit(0.0) if low is None else (position - low) / ((high - low) or 1.0)
    return coalesce(scaled, lit(_NULL_POSITION))


def _with_placement_key(
    df: DataFrame,
    key_col: str,
    id_cols: Sequence[str],
    group_col: str | None,
    size: Column,
    max_group_size: float,
) -> DataFrame:
    """Add a placement key: per group for groups up to ``max_group_size``, otherwise per row."""
    if group_col is None:
        return df.withColumn(key_col, xxhash64(*id_cols))
    weight_col = unique_column_name(df, "_weight")
    df = df.withColumn(key_col, xxhash64(group_col))
    oversized_groups = materialize(
        df.groupBy(key_col)
        .agg(F.sum(size).alias(weight_col))
        .filter(col(weight_col) > max_group_size)
    )
    key = when(col(weight_col).isNull(), col(key_col)).otherwise(
        xxhash64(key_col, *id_cols)
    )
    return materialize(
        salted_join(df, oversized_groups, key_col)
        .withColumn(key_col, key)
        .drop(weight_col)
    )


def _split_level(units: DataFrame) -> DataFrame:
    """Split each non-leaf node in two. A node covers ``leaves`` shards, starting at ``shard``."""
    units_to_split = units.filter("leaves > 1")
    extents = (
        units_to_split.select("*", posexplode("point").alias("axis", "position"))
        .groupBy("shard", "leaves", "axis")
        .agg(
            (F.max("position") - F.min("position")).alias("width"),
            F.min("position").alias("low"),
            F.sum("weight").alias("weight"),
        )
    )
    widest_axis = expr(
        "max_by(struct(axis, low, width, weight), struct(width, -axis)) AS widest"
    )
    cuts = (
        extents.groupBy("shard", "leaves")
        .agg(widest_axis)
        .selectExpr(
            "shard",
            *("widest.axis", "widest.low", "widest.width"),
            "0L AS cut",
            "widest.weight / leaves * (leaves div 2) AS needed",
        )
    )
    cell = floor(
        try_divide(get("point", "axis") - col("low"), "width") * _MAX_CELL_INDEX
    )
    tie_break = pmod("unit", lit(1 << _TIE_BITS))
    sort_key = shiftleft(coalesce(cell, lit(0)), _TIE_BITS) + tie_break
    for shift in (2 * _BIN_BITS, _BIN_BITS, 0):
        cuts = _broadcast_cuts(cuts)
        bins = (
            units_to_split.join(cuts, "shard")
            .withColumn("start", shiftleft(shiftright(sort_key, shift), shift))
            .filter(
                (col("start") - col("cut")).between(0, (1 << shift + _BIN_BITS) - 1)
            )
            .groupBy("shard", "start")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("shard")
            .agg(sort_array(collect_list(struct("start", "weight"))).alias("bins"))
        )
        median_bins = bins.join(cuts, "shard").withColumn(
            "median", expr(_MEDIAN_BIN_SQL)
        )
        cuts = median_bins.select("shard", "axis", "low", "width", "median.*")

    # Assign the median bin to whichever side minimises the weight imbalance.
    is_right = coalesce(sort_key >= expr("cut + int(2 * needed >= held)"), lit(True))
    left_leaves = expr("int(leaves div 2)")
    return units.join(_broadcast_cuts(cuts), "shard", "left").select(
        *("unit", "weight", "point"),
        (col("shard") + when(is_right, left_leaves).otherwise(0)).alias("shard"),
        when(is_right, col("leaves") - left_leaves)
        .otherwise(left_leaves)
        .alias("leaves"),
    )


def _broadcast_cuts(cuts: DataFrame) -> DataFrame:
    return broadcast(materialize(cuts.repartition(1)))
