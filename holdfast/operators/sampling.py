"""Weighted sampling with replacement, deterministic regardless of row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, shiftright, xxhash64

from holdfast.functions.draws import DEFAULT_SEED, Draws
from holdfast.operators.ordering import RANGE_COL, RangePartitionedOrdering

_MIN_RANGE_BITS, _MAX_RANGE_BITS = 6, 16
_ROWS_PER_RANGE = 100_000


def sample_weighted_keys(
    df: DataFrame,
    key: str,
    weight_col: str,
    draws_per_row: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample keys independently in proportion to integer weights, returning ``draw_no`` and ``key``.

    Each key covers an interval of the cumulative weight, and each draw is a random point in the
    total range. Points are matched to intervals by an equi-join on buckets as wide as the mean
    weight. Points are uniform across buckets, so even a dominant key does not skew the join.
    """
    row_count, total_weight = df.agg(
        count("*"), F.sum(greatest(weight_col, lit(0)))
    ).first()
    draw_count = round(draws_per_row * row_count) if total_weight else 0
    bucket_width = max(1, (total_weight or 0) // max(row_count, 1))

    buckets_sql = f"explode(sequence(low div {bucket_width}, high div {bucket_width}))"
    intervals_df = _cumulative_weight_intervals(
        df, key, weight_col, row_count
    ).withColumn("cell", expr(buckets_sql))
    points_df = (
        df.sparkSession.range(1, draw_count + 1)
        .toDF("draw_no")
        .withColumn(
            "point", Draws("draw_no", seed).integer("pick", 0, (total_weight or 1) - 1)
        )
        .withColumn("cell", expr(f"point div {bucket_width}"))
    )
    return (
        points_df.join(intervals_df, "cell")
        .filter("point BETWEEN low AND high")
        .select("draw_no", key)
    )


def _cumulative_weight_intervals(
    df: DataFrame, key: str, weight_col: str, row_count: int
) -> DataFrame:
    """Compute each key's cumulative weight interval, ``low`` to ``high``, in key hash order.

    Hashes are uniformly distributed, so their leading bits define range partitions without sampling.
    """
    weighted_df = df.filter(col(weight_col) > 0).select(
        key, xxhash64(key).alias("hash"), col(weight_col).alias("weight")
    )
    range_bits = min(
        max((row_count // _ROWS_PER_RANGE).bit_length(), _MIN_RANGE_BITS),
        _MAX_RANGE_BITS,
    )
    hash_prefix = shiftright("hash", 64 - range_bits)
    ordering = RangePartitionedOrdering(
        [],
        ["hash", key],
        lambda keys_df: keys_df.withColumn(RANGE_COL, hash_prefix),
        2**range_bits,
    )
    return ordering.running_sums(weighted_df, weight=()).select(
        key, expr("weight_through - weight AS low"), expr("weight_through - 1 AS high")
    )
