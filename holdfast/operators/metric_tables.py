"""The schemas of a monitor's two metric tables, and the reports built from them.

Both tables are keyed by model, ``window_day``, ``granularity``, slice and ``column_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from holdfast.functions.numeric import round_half_up
from holdfast.operators.binning import ValueCounts
from holdfast.operators.keys import union_all
from holdfast.operators.observations import SLICE, WINDOW, Monitor, log_type
from holdfast.operators.profile import statistics_from_counts, table_metrics
from holdfast.operators.quantiles import quantiles_from_cumulative_counts
from holdfast.operators.skew import null_safe_join

# Sentinel ``column_name`` for rows that hold a window's table-level metrics.
WHOLE_TABLE = ":table"

# Maps stored quality metric names to their names in the quality report.
QUALITY_METRICS = {
    "accuracy_score": "accuracy",
    "precision_score": "precision",
    "precision": "precision",
    "recall_score": "recall",
    "recall": "recall",
    "f1_score": "f1_score",
    "log_loss": "log_loss",
}


def build_table_level_profile(observations: DataFrame, monitor: Monitor) -> DataFrame:
    """Build the table-level profile rows with volume, quality and custom metrics."""
    metrics = table_metrics(observations, monitor).withColumnRenamed(
        "row_count", "value_count"
    )
    return with_metric_metadata(
        metrics.withColumn("column_name", lit(WHOLE_TABLE)), monitor
    )


def build_profile_table(
    counts: ValueCounts, table_profile: DataFrame, monitor: Monitor
) -> DataFrame:
    """Union the ``build_table_level_profile`` rows with per-column statistics.

    Statistics for numeric columns include percentiles.
    """
    row_counts = table_profile.select(
        *monitor.group, col("value_count").alias("row_count")
    )
    column_stats = statistics_from_counts(counts, row_counts, monitor)
    if monitor.numeric:
        cumulative_counts = counts.ordering.running_sums(counts.numbers, n=[WINDOW])
        percentiles = quantiles_from_cumulative_counts(
            cumulative_counts, monitor.group, 100
        ).drop("value_count")
        column_stats = null_safe_join(
            column_stats, percentiles, [*monitor.group, "column_name"], "left"
        )
    return union_all([with_metric_metadata(column_stats, monitor), table_profile])


def with_metric_metadata(metrics: DataFrame, monitor: Monitor) -> DataFrame:
    """Add the metadata columns common to all stored metric rows, regardless of configuration."""
    null_slice_cols = (
        {} if monitor.slices else dict.fromkeys(SLICE, lit(None).cast("string"))
    )
    granularity = lit(monitor.granularity).alias("granularity")
    return metrics.select(log_type(), granularity, "*").withColumns(null_slice_cols)


def window_manifest(profile: DataFrame, monitor: Monitor) -> DataFrame:
    """List the distinct baselines and windows in a profile table."""
    keys = ["log_type", WINDOW, "granularity", *_model_columns(monitor)]
    return (
        profile.filter(col("column_name") == WHOLE_TABLE)
        .select(*keys)
        .distinct()
        .orderBy(*keys)
    )


def compute_coverage(profile: DataFrame, monitor: Monitor) -> DataFrame:
    """Return one row counting the profiled baseline columns, profiled windows and compared windows.

    A window counts as compared if at least one column has values in both it and the baseline.
    """
    is_baseline = isnull(WINDOW)
    has_values = col("value_count") > 0
    series_window = Window.partitionBy(*monitor.series, "column_name")
    column_stats = profile.filter(col("column_name") != WHOLE_TABLE).withColumn(
        "compared", has_values & bool_or(is_baseline & has_values).over(series_window)
    )
    return column_stats.agg(
        count_distinct(when(is_baseline, col("column_name"))).alias("baseline_columns"),
        count_distinct(WINDOW).alias("input_windows"),
        count_distinct(when(col("compared"), col(WINDOW))).alias("drift_windows"),
    )


def quality_by_window(profile: DataFrame, monitor: Monitor) -> DataFrame:
    """Return the available quality metrics for each labelled window, rounded to 4 decimals.

    Struct metrics are flattened to their ``weighted`` field, falling back to their first field.
    """

    def flatten_metric(metric_col: str) -> Column:
        dtype = profile.schema[metric_col].dataType
        display_name = QUALITY_METRICS[metric_col]
        if not isinstance(dtype, StructType):
            return round_half_up(metric_col, 4).alias(display_name)
        average = "weighted" if "weighted" in dtype.names else dtype.names[0]
        return round_half_up(col(metric_col)[average], 4).alias(
            f"{display_name}_{average}"
        )

    keys = [*_model_columns(monitor), WINDOW]
    metrics = [
        flatten_metric(name) for name in QUALITY_METRICS if name in profile.columns
    ]
    report = _filter_unsliced_windows(profile, [WHOLE_TABLE]).select(*keys, *metrics)
    return report.dropna("all", subset=report.columns[len(keys) :])


def column_stats_by_window(
    profile: DataFrame, monitor: Monitor, columns: Sequence[str]
) -> DataFrame:
    """Return statistics for the given columns, ordered by column and window."""
    stat_cols = ["value_count", "avg_value", "stddev_value", "min_value", "max_value"]
    keys = ["column_name", WINDOW, *_model_columns(monitor)]
    return (
        _filter_unsliced_windows(profile, columns)
        .select(*keys, *stat_cols, "percent_zeros")
        .orderBy(*keys)
    )


def _filter_unsliced_windows(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_unsliced_window = isnull("slice_key") & isnotnull(WINDOW)
    return metrics.filter(col("column_name").isin(*columns) & is_unsliced_window)


def _model_columns(monitor: Monitor) -> list[str]:
    return [monitor.model_col] if monitor.model_col else []
