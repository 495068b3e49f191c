"""Single-pass approximate metrics with error bounds, for logs too large to sort.

Only mergeable sketches are shuffled, so shuffle size does not grow with the number of rows. A
distribution is summarised by the quantiles at the midpoints of K equal-frequency bins. With a sketch
of accuracy A, the CDF of those points is within 1/(2K) + 1/A of the true CDF, for any distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, isnotnull, posexplode_outer, when

from holdfast.functions.columns import aliased_expressions, quoted, stack_entries
from holdfast.functions.numeric import finite_or_null_sql
from holdfast.operators.evaluation import has_label_and_probability
from holdfast.operators.observations import WINDOW, Monitor
from holdfast.operators.ordering import RangePartitionedOrdering

SKETCH_ACCURACY = 5_000
SUMMARY_POINTS = 1_000


def sketch_profile(observed_df: DataFrame, monitor: Monitor) -> DataFrame:
    """Estimate 99 percentiles and a distinct count per numeric column, with exact ``value_count``.

    The percentiles have a rank error of at most 0.02%. The distinct count has a relative standard
    error of about 1.6%.
    """
    return _aggregate_per_column(
        observed_df,
        monitor,
        lambda value_sql: {
            "value_count": f"count({value_sql})",
            "quantiles": _approx_quantiles_sql(
                value_sql, [k / 100 for k in range(1, 100)]
            ),
            "distinct_estimate": (
                f"hll_sketch_estimate(hll_sketch_agg(nvl2({value_sql}, xxhash64({value_sql}), null)))"
            ),
        },
    )


def sketch_drift(observed_df: DataFrame, monitor: Monitor) -> DataFrame:
    """Estimate the drift of each numeric column from its baseline.

    The Kolmogorov-Smirnov statistic is accurate to within 0.0054, and the Wasserstein distance to
    within 0.0014 times the range of the values.
    """
    summaries_df = _aggregate_per_column(
        observed_df,
        monitor,
        lambda value_sql: {
            "window_count": f"count({value_sql})",
            "own": _quantile_summary_sql(value_sql),
        },
    )
    # The baseline's null window sorts first among the few windows of its series.
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, [*monitor.series, 'column_name']))}"
    )
    baseline_template = f"first(if({WINDOW} IS NULL, {{}}, null)) OVER ({partition_clause} ORDER BY {WINDOW})"
    with_baseline_df = summaries_df.selectExpr(
        "*",
        f"zeroifnull({baseline_template.format('window_count')}) AS baseline_count",
        f"{baseline_template.format('own')} AS base",
    ).filter(isnotnull(WINDOW))
    # Scan every fifth point of both summaries in sorted order, measuring the gap between the CDFs
    # only after all tied values have been processed.
    sample_indices_sql = f"sequence(2, {SUMMARY_POINTS - 1}, 5)"
    max_cdf_gap_sql = f"""
        aggregate(
            sort_array(concat(transform({sample_indices_sql}, at -> struct(own[at] AS x, 5 AS side)),
                              transform({sample_indices_sql}, at -> struct(base[at] AS x, -5 AS side)))),
            struct(double(null) AS x, 0 AS lead, 0 AS widest),
            (seen, point) -> struct(
                point.x AS x,
                seen.lead + point.side AS lead,
                if(point.x > seen.x, greatest(seen.widest, abs(seen.lead)), seen.widest) AS widest),
            seen -> seen.widest)"""
    distance_sql = "aggregate(zip_with(own, base, (x, y) -> abs(x - y)), 0D, (total, d) -> total + d)"
    is_comparable = expr("baseline_count > 0 AND window_count > 0")
    return with_baseline_df.select(
        *monitor.group,
        "column_name",
        "baseline_count",
        "window_count",
        when(is_comparable, expr(max_cdf_gap_sql) / SUMMARY_POINTS).alias(
            "ks_statistic"
        ),
        when(is_comparable, expr(distance_sql) / SUMMARY_POINTS).alias(
            "wasserstein_distance"
        ),
    )


def sketch_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    probability_col: str,
) -> DataFrame:
    """Compute exact class counts and estimate ROC AUC to within 0.0014 for each group.

    The AUC is null for groups with only one class.
    """
    class_conditions = {
        "positives": f"{quoted(label_col)} = 1",
        "negatives": f"{quoted(label_col)} = 0",
    }
    summaries_df = (
        scored_df.filter(has_label_and_probability(label_col, probability_col))
        .groupBy(*group_cols)
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in class_conditions.items()
            ],
            *[
                expr(
                    _quantile_summary_sql(
                        f"if({condition}, {quoted(probability_col)}, null)"
                    )
                ).alias(f"_{name}")
                for name, condition in class_conditions.items()
            ],
        )
    )
    group_keys = [*group_cols, *class_conditions]
    points_df = summaries_df.select(
        *group_keys,
        posexplode_outer(concat("_positives", "_negatives")).alias("at", "score"),
    ).withColumn("negative", (col("at") >= SUMMARY_POINTS).cast("int"))
    cumulative_df = RangePartitionedOrdering(group_cols, ["score"]).running_sums(
        points_df, negative=()
    )
    concordance_sql = "if(negative = 0, (negative_before + negative_through) / (2 * negative_total), null)"
    return cumulative_df.groupBy(*group_keys).agg(
        expr(f"avg({concordance_sql}) AS roc_auc")
    )


def _aggregate_per_column(
    observed_df: DataFrame,
    monitor: Monitor,
    build_aggs: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Aggregate all numeric columns in wide format, then unpivot to one row per group and column."""
    finite_values = aliased_expressions(
        {name: finite_or_null_sql(name) for name in monitor.numeric}
    )
    wide_aggs = {}
    aliases_by_column = {name: {} for name in monitor.numeric}
    for index, name in enumerate(monitor.numeric):
        for field, sql in build_aggs(quoted(name)).items():
            wide_aggs[f"_{field}{index}"] = sql
            aliases_by_column[name][field] = f"_{field}{index}"
    return (
        observed_df.select(*monitor.group, *finite_values)
        .groupBy(*monitor.group)
        .agg(*aliased_expressions(wide_aggs))
        .select(*monitor.group, stack_entries("column_name", aliases_by_column))
    )


def _quantile_summary_sql(value_sql: str) -> str:
    return _approx_quantiles_sql(
        value_sql, [(k + 0.5) / SUMMARY_POINTS for k in range(SUMMARY_POINTS)]
    )


def _approx_quantiles_sql(value_sql: str, probabilities: list[float]) -> str:
    """Build SQL for approximate quantiles.

    The probabilities are passed as JSON so they add one node to the query plan instead of hundreds.
    """
    probabilities_sql = f"from_json('{probabilities}', 'array<double>')"
    return f"percentile_approx({value_sql}, {probabilities_sql}, {SKETCH_ACCURACY})"
