"""Exact running totals, ranks and quantile positions over groups too large for one task.

A window function sorts an entire group in one task. ``RangePartitionedOrdering`` range-partitions
large groups by sort key, evaluates the window within each range, and combines the result with the
aggregates of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from holdfast.operators.skew import SAMPLES_PER_TASK, sample_for_partitioning
from holdfast.session import materialize

RANGE_COL = "_range"

_MAX_TASKS_FOR_SMALL_GROUPS = 16


@dataclass(frozen=True)
class RangePartitionedOrdering:
    """An ascending ordering on the ``order`` columns within each group of the ``by`` columns.

    ``with_range`` adds ``RANGE_COL``, a range ID that is non-decreasing in sort order. Without it,
    each group is sorted in a single task, which is only suitable for groups known to be small.
    ``is_small`` indicates that the entire input fits in roughly one task.
    """

    by: Sequence[str]
    order: Sequence[str]
    with_range: Callable[[DataFrame], DataFrame] | None = None
    most_ranges: int = 1
    is_small: bool = False

    @classmethod
    def balanced(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        transform_sample: Callable[[DataFrame], DataFrame] = lambda sample: sample,
    ) -> RangePartitionedOrdering:
        """Split groups too large for one task at range boundaries sampled from ``rows``.

        ``rows`` may be the raw input to the aggregates being ordered, in which case
        ``transform_sample`` adds the ``by`` and ``order`` columns to the sample. The boundaries are
        embedded in the plan as literals, so range assignment is consistent across tasks and retries.
        """
        sample = sample_for_partitioning(rows)
        if sample is None:
            return cls(by, order, is_small=True)
        sort_key = struct(xxhash64(lit(0), *by).alias("_group"), *order)
        boundary_candidates = F.filter(
            sort_array(collect_list(sort_key)),
            lambda _, i: (i + 1) % SAMPLES_PER_TASK == 0,
        )
        group_boundaries = (
            transform_sample(sample)
            .groupBy(*by)
            .agg(array_distinct(boundary_candidates).alias("cuts"))
        )
        boundaries, max_boundary_count = group_boundaries.agg(
            expr(
                "transform(sort_array(flatten(collect_list(cuts))), cut -> to_json(cut))"
            ),
            F.max(size("cuts")),
        ).first()
        if not boundaries:
            return cls(by, order)
        assign_ranges = partial(
            _assign_range_ids,
            sort_key,
            boundaries,
            group_boundaries.schema["cuts"].dataType,
        )
        return cls(by, order, assign_ranges, max_boundary_count + 1)

    def running_sums(self, rows: DataFrame, **sum_specs: Sequence[str]) -> DataFrame:
        """Add running sums of the named columns.

        Each keyword names a column to sum and lists any additional columns to partition it by.
        ``<column>_through`` sums up to and including the current row and its ties,
        ``<column>_before`` sums the strictly preceding rows, and ``<column>_total`` sums the whole
        partition.
        """
        sums, carry_exprs = {}, {}
        for value_col, extra_keys in sum_specs.items():
            window = self._within_range(extra_keys)
            running_sum = _coalesce_zero(F.sum(value_col).over(window))
            total = F.sum(value_col).over(_unbounded_frame(window))
            if self.with_range is not None:
                cross_range_window = self._across_ranges(extra_keys)
                carry_exprs[f"_{value_col}_earlier"] = F.sum(value_col).over(
                    _earlier(cross_range_window)
                )
                carry_exprs[f"_{value_col}_total"] = F.sum(value_col).over(
                    _unbounded_frame(cross_range_window)
                )
                running_sum += _coalesce_zero(
                    F.max(f"_{value_col}_earlier").over(window)
                )
                total = F.max(f"_{value_col}_total").over(window)
            tied_sum = F.sum(value_col).over(
                window.rangeBetween(Window.currentRow, Window.currentRow)
            )
            sums[f"{value_col}_before"] = running_sum - _coalesce_zero(tied_sum)
            sums[f"{value_col}_through"] = running_sum
            sums[f"{value_col}_total"] = _coalesce_zero(total)
        all_extra_keys = list(
            dict.fromkeys(
                name for extra_keys in sum_specs.values() for name in extra_keys
            )
        )
        subtotals = [F.sum(value_col).alias(value_col) for value_col in sum_specs]
        return self._evaluate(rows, sums, all_extra_keys, subtotals, carry_exprs)

    def running_max(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the running maximum of ``value_col``, including the current row and its ties."""
        candidate = (
            col(value_col)
            if self.with_range is None
            else greatest(value_col, "_earlier")
        )
        max_expr = F.max(candidate).over(self._within_range())
        carry_exprs = {
            "_earlier": F.max(value_col).over(_earlier(self._across_ranges()))
        }
        return self._evaluate(
            rows,
            {output_col: max_expr},
            [],
            [F.max(value_col).alias(value_col)],
            carry_exprs,
        )

    def rank(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's rank in its group: one plus the number of strictly preceding rows."""
        cumulative_counts = self.running_sums(
            rows.withColumn("_rows", lit(1)), _rows=()
        )
        return cumulative_counts.select(
            *rows.columns, (col("_rows_before") + 1).alias(output_col)
        )

    def _within_range(self, extra_keys: Sequence[str] = ()) -> WindowSpec:
        range_cols = [] if self.with_range is None else [RANGE_COL]
        return Window.partitionBy(*range_cols, *self.by, *extra_keys).orderBy(
            *self.order
        )

    def _across_ranges(self, extra_keys: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self.by, *extra_keys).orderBy(RANGE_COL)

    def _side_by_side(self, rows: DataFrame) -> DataFrame:
        """Repartition small groups across cores so Spark won't coalesce them into one slow sort."""
        num_partitions = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            _MAX_TASKS_FOR_SMALL_GROUPS,
        )
        return (
            rows.repartition(num_partitions, *self.by)
            if self.is_small and self.by
            else rows
        )

    def _evaluate(
        self,
        rows: DataFrame,
        output_exprs: dict[str, Column],
        extra_keys: Sequence[str],
        range_aggs: Sequence[Column],
        carry_exprs: dict[str, Column],
    ) -> DataFrame:
        """Add ``output_exprs``, passing cross-range aggregates to each range in an extra row.

        That row has a null sort key, so it sorts first. Unlike a join, this requires neither a
        broadcast nor a second shuffle of ``rows``.
        """
        if self.with_range is None:
            return self._side_by_side(rows).withColumns(output_exprs)
        ranged_df = self.with_range(rows)
        range_keys = [*self.by, *extra_keys, RANGE_COL]
        carry_df = (
            ranged_df.groupBy(*range_keys).agg(*range_aggs).withColumns(carry_exprs)
        )
        return (
            ranged_df.withColumn("_is_data", lit(True))
            .unionByName(
                carry_df.select(*range_keys, *carry_exprs), allowMissingColumns=True
            )
            .withColumns(output_exprs)
            .filter("_is_data")
            .select(*rows.columns, *output_exprs)
        )


def rank_rows(rows: DataFrame, output_col: str, *sort_keys: Column) -> DataFrame:
    """Add the 32-bit rank of every row by ascending ``sort_keys``; equal keys share a rank."""
    keys = {f"_key{i}": key for i, key in enumerate(sort_keys)}
    keyed_df = materialize(rows.withColumns(keys))
    ranked_df = RangePartitionedOrdering.balanced(keyed_df, [], list(keys)).rank(
        keyed_df, output_col
    )
    return ranked_df.select(*rows.columns, col(output_col).cast("int"))


def _assign_range_ids(
    point: Column, cuts: Sequence[str], list_type: DataType, rows: DataFrame
) -> DataFrame:
    """Assign range IDs by binary search over ``cuts``, the ascending JSON-encoded boundaries.

    Each level of the search tree is one projection, which keeps the search in generated code.
    """
    rows = rows.withColumns({"_point": point, RANGE_COL: lit(0)})
    for level in reversed(range(len(cuts).bit_length())):
        pivots = ",".join(cuts[2**level - 1 :: 2 ** (level + 1)])
        exceeds_pivot = get(from_json(lit(f"[{pivots}]"), list_type), RANGE_COL) < col(
            "_point"
        )
        rows = rows.withColumn(
            RANGE_COL, 2 * col(RANGE_COL) + exceeds_pivot.eqNullSafe(True).cast("int")
        )
    return rows.drop("_point")


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, -1)


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
