"""Join and partitioning helpers for skewed data.

Sampling is only used to distribute work across tasks and never affects results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from holdfast.functions.columns import unique_column_name
from holdfast.session import materialize

# Session config: the maximum rows of one key or group per task before they are split across tasks.
ROWS_PER_TASK = "spark.holdfast.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Together these cap the partitioning sample at about 80,000 rows, regardless of table size.
SAMPLES_PER_TASK = 8
MAX_SPLITS = 10_000

MAX_BROADCAST_ROWS = 10_000


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks: 1 if the rows fit in one task, otherwise at least one per core."""
    min_tasks = math.ceil(row_count / rows_per_task(spark))
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1


def repartition_by_keys(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition rows by key, or leave partitioning to Spark if only one partition is needed.

    With ``num_partitions`` from ``task_count``, downstream joins, aggregations and windows on these
    keys reuse the partitioning. Each task then needs memory for about ``rows_per_task`` rows,
    regardless of table size or the session's shuffle partition count.
    """
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


def shuffle_hash_join(
    rows: DataFrame, build_df: DataFrame, key: str, how: str, max_build_keys: int
) -> DataFrame:
    """Join the wide ``rows`` to the narrow ``build_df`` without sorting ``rows``.

    ``build_df`` has at most ``max_build_keys`` keys. Each task builds a hash table from up to
    ``rows_per_task`` of its rows and streams a partition of ``rows`` against it. If ``build_df``
    fits in one task, Spark chooses the join strategy and may broadcast it.
    """
    spark = rows.sparkSession
    if max_build_keys <= rows_per_task(spark):
        return rows.join(build_df, key, how)
    num_partitions = task_count(spark, max(max_build_keys, rows.count()))
    # Let Spark co-partition ``rows``. Repartitioning them here could add a second shuffle after an
    # anti join.
    return rows.join(
        repartition_by_keys(build_df, num_partitions, key).hint("shuffle_hash"),
        key,
        how,
    )


def sample_for_partitioning(rows: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_TASK`` rows per task, or return None if all rows fit in one task."""
    max_rows_per_task = rows_per_task(rows.sparkSession)
    row_count = rows.count()
    if row_count <= max_rows_per_task:
        return None
    rows_per_split = max(max_rows_per_task, row_count / MAX_SPLITS)
    return rows.sample(min(1.0, SAMPLES_PER_TASK / rows_per_split), seed=0)


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    how: str = "left",
    row_id: str | None = None,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension table, salting hot keys to spread them across tasks.

    Only the dimension rows of hot keys are replicated, in proportion to each key's frequency. Null
    keys never match but are salted like any other key. ``how`` is ``left`` or ``inner``. If
    ``fact_df`` is expensive to scan, pass its keys as ``fact_keys`` for hot key detection.

    The salt is derived from the hash of ``row_id``, which allows downstream filters to be pushed
    down to the scan. Without ``row_id``, it is derived from the input partition ID, which separates
    even identical rows; in that case, filter ``fact_df`` before joining.
    """
    fact_df, dimension_df, keys = salt_hot_keys(
        fact_df, dimension_df, key, row_id, fact_keys
    )
    return fact_df.join(dimension_df, keys, how).drop(*keys[1:])


def salt_hot_keys(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    row_id: str | None = None,
    fact_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a ``salted_join`` and its join keys, including a salt if any key is hot."""
    num_buckets = _salt_bucket_count(fact_df if fact_keys is None else fact_keys, key)
    if num_buckets is None:
        return fact_df, dimension_df, [key]
    salt_col = unique_column_name(fact_df, "_salt")
    salt_source = F.hash(row_id) if row_id else spark_partition_id()
    salted_df = fact_df.withColumn(salt_col, pmod(salt_source, num_buckets))
    replicated_df = dimension_df.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df, replicated_df, [key, salt_col]


def filter_duplicate_keys(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return all rows with a duplicate key, using one shuffle with hot keys salted by ``row_id``."""
    num_buckets = _salt_bucket_count(rows, key)
    num_buckets = lit(1) if num_buckets is None else num_buckets
    duplicate_col = unique_column_name(rows, "_repeated")
    bucket_size = count("*").over(
        Window.partitionBy(key, pmod(F.hash(row_id), num_buckets))
    )
    return (
        rows.withColumn(duplicate_col, (num_buckets > 1) | (bucket_size > 1))
        .filter(duplicate_col)
        .drop(duplicate_col)
    )


def join_summary(
    fact_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join to a narrow summary, using a broadcast join if small and salting otherwise."""
    summary_df = materialize(summary_df)
    if summary_df.count() <= MAX_BROADCAST_ROWS:
        return null_safe_join(fact_df, broadcast(summary_df), keys, how)
    join_key = unique_column_name(fact_df, "_group")
    fact_df, summary_df = (
        df.withColumn(join_key, struct(*keys)) for df in (fact_df, summary_df)
    )
    return salted_join(fact_df, summary_df.drop(*keys), join_key, how).drop(join_key)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow summary and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``.

    Larger summaries use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping columns using null-safe equality.

    Without any keys there is a single group, so ``right`` is the one row of a global aggregate.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), [lit(True), *join_conditions], how
    )
    return joined_df.drop(*right_aliases.values())


def _salt_bucket_count(fact_df: DataFrame, key: str) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if no key needs more than one."""
    sample_df = sample_for_partitioning(fact_df.select(key))
    if sample_df is None:
        return None
    tasks_per_key_df = sample_df.groupBy(xxhash64(key)).agg(
        floor(count("*") / SAMPLES_PER_TASK).alias("tasks")
    )
    bucket_counts = dict(tasks_per_key_df.filter("tasks > 1").collect())
    if not bucket_counts:
        return None
    bucket_count_map = map_from_arrays(
        from_json(lit(str(list(bucket_counts))), "array<bigint>"),
        from_json(lit(str(list(bucket_counts.values()))), "array<int>"),
    )
    return coalesce(try_element_at(bucket_count_map, xxhash64(key)), lit(1))
