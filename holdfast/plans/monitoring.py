"""Data profiles and quality metrics of the deployed models over time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from holdfast.functions.columns import stack_entries
from holdfast.functions.numeric import percent, round_half_up
from holdfast.operators import evaluation
from holdfast.operators.observations import (
    GRANULARITIES,
    SLICE,
    WINDOW,
    Monitor,
    log_type,
)
from holdfast.operators.profile import column_statistics, table_metrics
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.sketches import sketch_profile
from holdfast.plans.settings import CHURN_MONITOR, CUSTOMER_SLICES, KEY
from holdfast.sources.inputs import read_table

HEADLINE_METRICS = (
    "row_count",
    "mean_probability",
    "high_risk_percentage",
    "labelled_rows",
    "accuracy_score",
)


def read_log_and_baseline(
    spark: SparkSession, data_dir: str, monitor: Monitor
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, n)
        for n in (monitor.log_table, monitor.baseline_table)
    ]


def column_profile(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute statistics for each monitored column, per model and day and per model baseline.

    Baseline rows have a null ``window_day``. Percentages are relative to the group's total row
    count. Text columns report only their count and null percentage.
    """
    observed_df = monitor.observe(*read_log_and_baseline(spark, data_dir, monitor))
    return column_statistics(observed_df, monitor).select(log_type(), "*")


def profile_quantiles(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute exact percentiles for each numeric column, per model and day and per baseline.

    ``quantiles`` is an array of 99 values from the column, or null if the column has no values.
    """
    observed_df = monitor.observe(*read_log_and_baseline(spark, data_dir, monitor))
    return exact_quantiles(observed_df, monitor.group, monitor.numeric, 100).select(
        log_type(), "*"
    )


def profile_sketches_approx(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Estimate percentiles and distinct counts for each numeric column in a single scan."""
    observed_df = monitor.observe(*read_log_and_baseline(spark, data_dir, monitor))
    return sketch_profile(observed_df, monitor).select(log_type(), "*")


def model_quality(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute accuracy, averaged precision, recall and F1, and log loss for each day with labels.

    Macro averages weight both classes equally, weighted averages weight them by support, and micro
    averages equal the accuracy.
    """
    average_cols = [
        col(f"{metric}_score.{average}").alias(f"{metric}_{average}")
        for metric in ("precision", "recall", "f1")
        for average in ("macro", "micro", "weighted")
    ]
    return (
        _window_metrics(spark, data_dir, monitor)
        .filter("labelled_rows > 0")
        .select(
            *monitor.group, "labelled_rows", "accuracy_score", *average_cols, "log_loss"
        )
    )


def sliced_metrics(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute daily volume, risk and accuracy per customer slice and overall.

    Overall rows have a null ``slice_key``. Null is treated as a regular slice value.
    """
    metrics_df = _window_metrics(
        spark, data_dir, replace(monitor, slices=CUSTOMER_SLICES)
    )
    return metrics_df.select(monitor.model_col, WINDOW, *SLICE, *HEADLINE_METRICS)


def high_risk_percentage(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute the percentage of each model's daily predictions that flag churn.

    This custom business metric counts failed calls in the denominator and is rounded to 2 decimals.
    """
    return _window_metrics(spark, data_dir, monitor).select(
        *monitor.group,
        "row_count",
        round_half_up("high_risk_percentage", 2).alias("high_risk_pct"),
    )


def monitor_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, distinct customers, risk and accuracy by day, week and month.

    Covers the full log, with weeks starting on Monday. Longer windows weight every row equally, and
    distinct customer counts are exact.
    """
    window_exprs = {
        granularity: {"window_start": template.format("date(inference_timestamp)")}
        for granularity, template in GRANULARITIES.items()
    }
    return (
        read_table(spark, data_dir, "inference_log")
        .select("*", stack_entries("granularity", window_exprs))
        .groupBy("granularity", "window_start", "model_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(KEY).alias("customer_count"),
            percent(expr("count_if(prediction = 1)"), count("*")).alias(
                "high_risk_percentage"
            ),
            *evaluation.confusion_counts("churn_label", "prediction"),
        )
        .withColumn("accuracy_score", expr(evaluation.ACCURACY_SQL))
        .drop(*evaluation.CONFUSION_CELLS)
    )


def _window_metrics(spark: SparkSession, data_dir: str, monitor: Monitor) -> DataFrame:
    return table_metrics(
        monitor.windows(read_table(spark, data_dir, monitor.log_table)), monitor
    )


JOBS = (
    column_profile,
    profile_quantiles,
    profile_sketches_approx,
    model_quality,
    sliced_metrics,
    high_risk_percentage,
    monitor_history_rollup,
)
