"""Aggregate monitored rows into the bin counts used by all drift metrics.

A bin table has the monitor's group columns, ``column_name``, ``bin``, the value count ``n`` and
the value sum ``total``. Missing values produce a row with ``n`` = 0, so a column still appears in
windows where it has no values. Categorical columns have one bin per value. Numeric columns use
the deciles of the series' baseline as bin edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnull, when
from pyspark.sql.types import FractionalType, NumericType

from holdfast.functions.columns import quoted, text_literal
from holdfast.functions.numeric import finite_or_null_sql
from holdfast.operators.baseline_ranks import with_baseline_ranks
from holdfast.operators.keys import union_all
from holdfast.operators.long_form import LongForm
from holdfast.operators.observations import WINDOW, Monitor
from holdfast.operators.ordering import RangePartitionedOrdering
from holdfast.operators.quantiles import exact_quantiles, value_counts
from holdfast.operators.skew import broadcast_if_small, null_safe_join
from holdfast.session import run_concurrently, materialize

NUMERIC_BINS = 10

# Number of steps of the baseline's quantile function packed into one row.
_STEPS_PER_BLOCK = 64


@dataclass(frozen=True)
class ValueCounts:
    """Value counts of the monitored columns, sufficient to compute profiles and drift.

    ``levels`` holds the ``categorical_bins`` and ``numbers`` the numeric ``value_counts``.
    ``ordering`` sorts ``numbers`` by value within each series and column. A field is None if the
    monitor has no columns of that type.
    """

    levels: DataFrame | None
    numbers: DataFrame | None
    ordering: RangePartitionedOrdering | None

    @classmethod
    def of(cls, observed_df: DataFrame, monitor: Monitor) -> ValueCounts:
        """Scan each monitored column once and sample the materialized counts for range boundaries."""

        def count_categorical() -> DataFrame | None:
            return (
                materialize(categorical_bins(observed_df, monitor))
                if monitor.categorical
                else None
            )

        if not monitor.numeric:
            return cls(count_categorical(), None, None)
        count_numeric = partial(
            materialize, value_counts(observed_df, monitor.group, monitor.numeric)
        )
        categorical_df, numeric_df = run_concurrently(
            observed_df.sparkSession, [count_categorical, count_numeric]
        )
        ordering = RangePartitionedOrdering.balanced(
            numeric_df, [*monitor.series, "column_name"], ["value"]
        )
        return cls(categorical_df, numeric_df, ordering)


def categorical_bins(
    observed_df: DataFrame, monitor: Monitor, apart: Sequence[str] = ()
) -> DataFrame:
    """Compute bin counts for the categorical columns. ``apart`` lists extra grouping columns."""
    group_cols = [*monitor.group, *apart]
    dtypes = {field.name: field.dataType for field in observed_df.schema}

    def build_cell_sql(name: str) -> str:
        if isinstance(dtypes[name], FractionalType):
            return f"struct(string(null) AS text, {finite_or_null_sql(name)} AS number)"
        return f"struct(string({quoted(name)}) AS text, double(null) AS number)"

    numeric_cols = [
        name for name in monitor.categorical if isinstance(dtypes[name], NumericType)
    ]
    total = expr("n * zeroifnull(double(bin))")
    return (
        LongForm.of(
            observed_df,
            group_cols,
            {name: build_cell_sql(name) for name in monitor.categorical},
        )
        .derive(text="cell.text", number="cell.number")
        .aggregate("text", "number", n="count(text) + count(number)")
        .select(
            *group_cols, "column_name", expr("nvl(text, string(number)) AS bin"), "n"
        )
        .withColumn("total", when(col("column_name").isin(numeric_cols), total))
    )


def decile_edges(baseline_df: DataFrame, monitor: Monitor) -> DataFrame | None:
    """Compute each numeric column's deciles from ``Monitor.baseline`` rows, with one row per series."""
    if not monitor.numeric:
        return None
    deciles_df = exact_quantiles(
        baseline_df, monitor.series, monitor.numeric, NUMERIC_BINS
    )
    decile_map_sql = "map_from_entries(collect_list(struct(column_name, quantiles)))"
    edges_sql = ", ".join(
        f"{decile_map_sql}[{text_literal(name)}]" for name in monitor.numeric
    )
    edges_df = deciles_df.groupBy(*monitor.series).agg(
        expr(f"array({edges_sql}) AS _edges")
    )
    return broadcast_if_small(edges_df)


def decile_bins(
    observed_df: DataFrame,
    monitor: Monitor,
    edges_df: DataFrame,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Bin the numeric columns by precomputed ``decile_edges``, using map-side aggregation."""
    joined_df = null_safe_join(observed_df, edges_df, monitor.series, "left")
    cell_exprs = {name: f"double({quoted(name)})" for name in monitor.numeric}
    bin_sql = " + ".join(
        f"int(_edges[position][{i}] < cell)" for i in range(NUMERIC_BINS - 1)
    )
    return (
        LongForm.of(joined_df, [*monitor.group, *apart], cell_exprs, also=["_edges"])
        .derive(value=finite_or_null_sql("cell"), bin=bin_sql)
        .aggregate("bin", n="count(value)", total="sum(value)")
        .withColumn("bin", expr("string(bin)"))
    )


def distribution_bins(
    observed_df: DataFrame,
    monitor: Monitor,
    edges_df: DataFrame | None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return the union of ``categorical_bins`` and ``decile_bins``."""
    bin_dfs = (
        [categorical_bins(observed_df, monitor, apart)] if monitor.categorical else []
    )
    if monitor.numeric:
        bin_dfs.append(decile_bins(observed_df, monitor, edges_df, apart))
    return union_all(bin_dfs)


def merge_bins(bins_df: DataFrame, monitor: Monitor) -> DataFrame:
    """Merge the ``distribution_bins`` of multiple loads into one bin table."""
    sums = [F.sum(name).alias(name) for name in ("n", "total")]
    return bins_df.groupBy(*monitor.group, "column_name", "bin").agg(*sums)


def cdf_bins(counts: ValueCounts, monitor: Monitor, include_area: bool) -> DataFrame:
    """Bin the numeric columns and compare each window's CDF with the baseline CDF.

    ``gap`` is the maximum distance between the two CDFs within a bin. With ``include_area``, the
    bins' ``area`` values sum to the area between the CDFs. All windows are sorted together with
    the baseline, which avoids shuffling the baseline once per window.
    """
    counts_df = counts.numbers.withColumn("base", when(isnull(WINDOW), col("n")))
    values_df = _with_cdf_gaps(
        counts.ordering.running_sums(counts_df, n=[WINDOW], base=())
    )
    return _sum_by_bin(
        _with_wasserstein_terms(values_df, counts) if include_area else values_df,
        monitor,
    )


def cdf_bins_from_rank_blocks(
    counts_df: DataFrame, blocks_df: DataFrame, monitor: Monitor
) -> DataFrame:
    """Compute ``cdf_bins`` without areas from stored ``value_counts`` and ``build_rank_blocks`` output."""
    ordering = RangePartitionedOrdering.balanced(
        counts_df, [*monitor.group, "column_name"], ["value"]
    )
    ranked_df = ordering.running_sums(counts_df, n=())
    ranked_df = with_baseline_ranks(
        ranked_df, blocks_df, [*monitor.series, "column_name"]
    )
    return _sum_by_bin(_with_cdf_gaps(ranked_df), monitor)


def _with_cdf_gaps(ranked_df: DataFrame) -> DataFrame:
    """Add each value's ``bin`` and ``gap`` from its cumulative window and baseline counts."""
    cdf_df = ranked_df.selectExpr(
        "*",
        "try_divide(n_through - n, n_total) AS share_before",
        "try_divide(n_through, n_total) AS share",
        "try_divide(base_before, base_total) AS base_share_before",
        "try_divide(base_through, base_total) AS base_share",
    )
    # A value exceeds the k-th decile exactly when at least k tenths of the baseline are below it.
    bin_sql = f"({NUMERIC_BINS} * base_before) div nullif(base_total, 0)"
    # A window's CDF is constant between its values, so the maximum gap is at or just before a value.
    gap_sql = "greatest(abs(share - base_share), abs(share_before - base_share_before))"
    return cdf_df.selectExpr(
        "*", f"least({bin_sql}, {NUMERIC_BINS - 1}) AS bin", f"{gap_sql} AS gap"
    )


def _sum_by_bin(values_df: DataFrame, monitor: Monitor) -> DataFrame:
    agg_exprs = ["sum(n) AS n", "sum(n * value) AS total", "max(gap) AS gap"]
    agg_exprs += ["sum(area) AS area"] if "area" in values_df.columns else []
    bins_df = values_df.groupBy(*monitor.group, "column_name", "bin").agg(
        *map(expr, agg_exprs)
    )
    return bins_df.withColumn("bin", col("bin").cast("string"))


def _with_wasserstein_terms(values_df: DataFrame, counts: ValueCounts) -> DataFrame:
    """Add terms that sum to the Wasserstein distance, the area between the window and baseline CDFs.

    This equals the area between the two quantile functions (Vallender 1974), which are step
    functions. Each pair of steps with overlapping probability intervals contributes the distance
    between their values times the overlap. All terms are non-negative, so outliers cannot cause
    catastrophic cancellation. Steps are joined on equal-width probability blocks, and only a
    value's first term keeps its ``n`` to avoid double counting.
    """
    ordering = counts.ordering

    def explode_into_blocks(steps_df: DataFrame, baseline_size_col: str) -> DataFrame:
        num_blocks_sql = f"greatest({baseline_size_col} div {_STEPS_PER_BLOCK}, {ordering.most_ranges})"
        first_block, last_block = (
            f"floor(try_divide({bound}, n_total) * {num_blocks_sql})"
            for bound in ("n_through - n", "n_through")
        )
        return steps_df.selectExpr(
            "*",
            f"posexplode_outer(sequence({first_block}, {last_block})) AS (copy, block)",
        )

    baseline_df = ordering.running_sums(
        counts.numbers.filter(f"{WINDOW} IS NULL AND n > 0"), n=()
    )
    step = expr("struct(n_through - n AS low, n_through AS high, value, copy)")
    join_keys = [*ordering.by, "block"]
    blocks_df = (
        explode_into_blocks(baseline_df, "n_total")
        .groupBy(*join_keys)
        .agg(collect_list(step).alias("steps"))
    )
    joined_df = null_safe_join(
        explode_into_blocks(values_df, "base_total"), blocks_df, join_keys, "left"
    )

    def build_position_sql(count_sql: str, total_col: str, other_total_col: str) -> str:
        """Scale a probability to the common denominator, from the nearer end to keep the tails exact."""
        return f"double({count_sql} - if(share_before > 0.5, {total_col}, 0)) * {other_total_col}"

    low, high = (
        build_position_sql(bound, "n_total", "base_total")
        for bound in ("n_through - n", "n_through")
    )
    step_low, step_high = (
        build_position_sql(bound, "base_total", "n_total")
        for bound in ("step.low", "step.high")
    )
    intersection_sql = f"least({high}, {step_high}) - greatest({low}, {step_low})"
    # Deduplicate step pairs that share several blocks: count only the block where the later step starts.
    overlap_sql = f"if(least(copy, step.copy) = 0, {intersection_sql}, 0)"
    return (
        joined_df.selectExpr("*", "posexplode_outer(steps) AS (step_no, step)")
        .selectExpr(
            "*",
            f"{overlap_sql} AS overlap",
            "nvl(copy, 0) + nvl(step_no, 0) = 0 AS is_first",
        )
        .filter("is_first OR overlap > 0")
        .withColumns(
            {
                "area": expr(
                    "if(overlap > 0, overlap / n_total / base_total * abs(value - step.value), 0)"
                ),
                "n": expr("if(is_first, n, 0)"),
            }
        )
    )
