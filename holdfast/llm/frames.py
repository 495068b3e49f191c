"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.functions.columns import unique_column_name
from holdfast.operators.skew import join_summary, rows_per_task
from holdfast.session import materialize

_MIN_SALT_BUCKETS = 256
_ROWS_PER_SALT_BUCKET = 1_000_000
_SKEWED_BUCKET_FACTOR = 8


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up the shuffle files that were only needed to compute it.

    Spark would otherwise keep them on disk until their plan is garbage collected.
    """
    df_copy = df.select("*")
    result = materialize(df_copy)
    df_copy._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return result


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing any columns with the same names."""
    struct_col = unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, limit: int, key: Column, *columns: Column
) -> list[Row]:
    """Collect ``columns`` from at most ``limit`` distinct rows, sampled by the hash of ``key``.

    The sample is independent of partitioning. A pre-filter keeps about twice ``limit`` rows in
    total, so the shuffle size does not grow with the table.
    """
    sample_hash = hash_fraction(key)
    sampled_df = df.filter(sample_hash < 2 * limit / max(df.count(), 1)).select(
        sample_hash.alias("_draw"), *columns
    )
    return (
        sampled_df.distinct()
        .orderBy(*sampled_df.columns)
        .limit(limit)
        .drop("_draw")
        .collect()
    )


def with_group_row_number(
    df: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    output_col: str,
    largest_group: int,
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each non-null ``group_col`` value.

    The order is pseudorandom but deterministic. Each group is salted by the hash of ``id_cols``.
    Each salt bucket is numbered independently and offset by the sizes of the preceding buckets, so
    no task processes a whole group. A bucket skewed by duplicate ids is split further by id and
    input partition, which preserves the order. ``df`` is read several times and should be
    checkpointed.
    """
    num_buckets = max(_MIN_SALT_BUCKETS, largest_group // _ROWS_PER_SALT_BUCKET)
    salt_col, split_col, size_col, offset_col, split_offset_col = (
        unique_column_name(df, prefix)
        for prefix in ("_lane", "_cell", "_size", "_before", "_ahead")
    )
    salted_df = df.withColumn(salt_col, pmod(xxhash64(*id_cols), lit(num_buckets)))
    keys = [group_col, salt_col]
    offsets = materialize(_running_counts(salted_df, keys, size_col, offset_col))
    skewed_buckets = offsets.filter(
        col(size_col) > _SKEWED_BUCKET_FACTOR * rows_per_task(df.sparkSession)
    )
    if not skewed_buckets.isEmpty():
        salted_df = salted_df.withColumn(
            split_col, F.struct(F.struct(*id_cols), spark_partition_id())
        )
        salted_df = join_summary(
            salted_df, skewed_buckets.drop(offset_col), keys, "left"
        )
        salted_df = salted_df.withColumn(
            split_col, F.struct(when(isnotnull(size_col), col(split_col)))
        ).drop(size_col)
        splits = _running_counts(
            salted_df, [*keys, split_col], size_col, split_offset_col
        ).join(offsets.drop(size_col), keys)
        offsets = splits.withColumn(offset_col, col(offset_col) + col(split_offset_col))
        keys = [*keys, split_col]
    local_row_number = (
        row_number().over(Window.partitionBy(*keys).orderBy(*id_cols)) - 1
    )
    joined_df = salted_df.join(
        offsets.select(*keys, offset_col).hint("shuffle_hash"), keys
    )
    return joined_df.withColumn(output_col, col(offset_col) + local_row_number).drop(
        salt_col, split_col, offset_col
    )


def _running_counts(
    df: DataFrame, keys: Sequence[str], size_col: str, offset_col: str
) -> DataFrame:
    """Count rows by ``keys``, with an exclusive running total over the last key within the others."""
    counts = df.groupBy(*keys).agg(count("*").alias(size_col))
    running_total = F.sum(size_col).over(
        Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
    )
    return counts.withColumn(offset_col, running_total - col(size_col))
