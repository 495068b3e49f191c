"""Drift between each model's daily inference data and its baseline.

The jobs return one row per model, day and column. Missing values are excluded, and a metric is
null if the day or the model's baseline has no values. The status, alert and report jobs read the
drift table that ``monitor_refresh`` wrote to ``metrics_dir`` or the input directory, if it is fresh.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from holdfast.clock import timestamp_literal
from holdfast.functions.numeric import round_half_up
from holdfast.operators import drift
from holdfast.operators.observations import SLICE, WINDOW, Monitor
from holdfast.operators.sketches import sketch_drift
from holdfast.plans.monitoring import read_log_and_baseline
from holdfast.plans.refresh import DRIFT_TABLE, read_metric_table_if_fresh
from holdfast.plans.settings import CHURN_MONITOR, CUSTOMER_SLICES
from holdfast.reporting import logger
from holdfast.session import materialize
from holdfast.sources.inputs import read_table

REPORTED_NUMBERS = ("monthly_charges", "total_charges", "tenure_months")
REPORTED_CATEGORIES = (
    "contract_type",
    "internet_service",
    "payment_method",
    "prediction",
)

EVENT_MONITOR = Monitor(time_col="ts", numeric=("value",), categorical=("event_type",))

_COUNTS = ("baseline_count", "window_count")


def drift_ks(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each numeric column.

    The statistic is the maximum absolute difference between the two CDFs. The p-value is
    asymptotic and rounded to 6 decimal places.
    """
    drift_df = drift.cdf_drift(
        *read_log_and_baseline(spark, data_dir, monitor), monitor, wasserstein=False
    )
    return _select_measures(
        drift_df, monitor, *_COUNTS, "ks_statistic", _round_pvalue("ks_pvalue")
    )


def drift_wasserstein(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute the Wasserstein distance for each numeric column, in that column's units.

    The distance is the area between the two CDFs.
    """
    drift_df = drift.cdf_drift(
        *read_log_and_baseline(spark, data_dir, monitor), monitor
    )
    return _select_measures(drift_df, monitor, *_COUNTS, "wasserstein_distance")


def drift_psi(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute the population stability index (PSI) for each monitored column.

    Numeric columns are binned at the baseline's deciles, and each proportion is floored at 0.0001.
    """
    drift_df = drift.share_drift(
        *read_log_and_baseline(spark, data_dir, monitor), monitor
    )
    return _select_measures(drift_df, monitor, *_COUNTS, "psi")


def drift_chi_squared(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Run Pearson's chi-squared test for a distribution shift in each categorical column.

    Uses every category seen in the baseline or the window, with no pooling or continuity correction.
    """
    monitor = monitor.watching(monitor.categorical)
    drift_df = drift.share_drift(
        *read_log_and_baseline(spark, data_dir, monitor), monitor
    )
    test_cols = "chi2_statistic", "degrees_of_freedom", _round_pvalue("chi2_pvalue")
    return _select_measures(drift_df, monitor, *_COUNTS, *test_cols)


def drift_js(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute the Jensen-Shannon distance, from 0 to 1, for each monitored column.

    Uses base-2 logarithms and the same bins as ``drift_psi``, without flooring the proportions.
    """
    drift_df = drift.share_drift(
        *read_log_and_baseline(spark, data_dir, monitor), monitor
    )
    return _select_measures(drift_df, monitor, "js_distance")


def drift_tv(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute each monitored column's total variation distance and maximum per-bin difference.

    Uses the same bins as ``drift_psi``, without flooring the proportions.
    """
    drift_df = drift.share_drift(
        *read_log_and_baseline(spark, data_dir, monitor), monitor
    )
    return _select_measures(drift_df, monitor, "tv_distance", "max_share_gap")


def numeric_drift_approx(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Estimate Kolmogorov-Smirnov and Wasserstein drift from sketches, without sorting the log."""
    return sketch_drift(
        monitor.observe(*read_log_and_baseline(spark, data_dir, monitor)), monitor
    )


def sliced_drift(
    spark: SparkSession, data_dir: str, monitor: Monitor = CHURN_MONITOR
) -> DataFrame:
    """Compute score drift for each customer slice against the same slice of the baseline.

    Rows for the overall population have a null ``slice_key``. Each slice is binned at its own
    baseline's deciles.
    """
    monitor = replace(
        monitor.watching([monitor.probability_col]), slices=CUSTOMER_SLICES
    )
    drift_df = drift.all_drift(
        *read_log_and_baseline(spark, data_dir, monitor), monitor, wasserstein=False
    )
    return drift_df.select(
        monitor.model_col, WINDOW, *SLICE, *_COUNTS, "ks_statistic", "psi"
    )


def event_table_drift(
    spark: SparkSession, data_dir: str, baseline_until: date = date(2024, 1, 8)
) -> DataFrame:
    """Compute daily drift against the first week for the events table, which has no model column."""
    events = read_table(spark, data_dir, "events")
    is_baseline = col(EVENT_MONITOR.time_col) < timestamp_literal(baseline_until)
    monitored_df = events.filter(~is_baseline)
    baseline_df = events.filter(is_baseline)
    drift_df = drift.all_drift(
        monitored_df, baseline_df, EVENT_MONITOR, wasserstein=False
    )
    metric_cols = "psi", "js_distance", "test_statistic", _round_pvalue("test_pvalue")
    return _select_measures(drift_df, EVENT_MONITOR, *_COUNTS, *metric_cols)


def drift_status(
    spark: SparkSession,
    data_dir: str,
    monitor: Monitor = CHURN_MONITOR,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Classify drift severity for each model, day and column, and rank the rows by PSI.

    A PSI above 0.2 is major and above 0.1 is moderate. Otherwise, a p-value below 0.05 is
    significant. All other rows are stable, including those without a baseline.
    """
    return drift.statuses(current_drift(spark, data_dir, metrics_dir, monitor), monitor)


def drift_alerts(
    spark: SparkSession,
    data_dir: str,
    monitor: Monitor = CHURN_MONITOR,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Return drift alerts per model, day and column, sorted by descending PSI.

    Alerts are the rows of ``drift_status`` that are not stable. The alert count is logged.
    """
    drift_fn = partial(drift.all_drift, wasserstein=False)
    drift_df = current_drift(spark, data_dir, metrics_dir, monitor, measure=drift_fn)
    alerts = materialize(drift.alerts(drift_df, monitor))
    log_alert_count(alerts)
    return alerts.orderBy(desc("psi"), *monitor.group, "column_name")


def numeric_drift_report(
    spark: SparkSession,
    data_dir: str,
    monitor: Monitor = CHURN_MONITOR,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Report Wasserstein, Kolmogorov-Smirnov and PSI metrics for the charge and tenure columns."""
    drift_df = current_drift(spark, data_dir, metrics_dir, monitor, REPORTED_NUMBERS)
    metric_cols = (
        round_half_up("wasserstein_distance", 4).alias("wasserstein"),
        _round_statistic("ks_statistic"),
        _round_pvalue("ks_pvalue"),
        _round_statistic("psi"),
    )
    return _select_measures(drift_df, monitor, *metric_cols).orderBy(
        "column_name", WINDOW, *monitor.series
    )


def categorical_drift_report(
    spark: SparkSession,
    data_dir: str,
    monitor: Monitor = CHURN_MONITOR,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Report chi-squared, Jensen-Shannon and total variation for three inputs and the prediction."""
    drift_df = current_drift(
        spark, data_dir, metrics_dir, monitor, REPORTED_CATEGORIES, drift.share_drift
    )
    metric_cols = (
        _round_statistic("chi2_statistic"),
        _round_pvalue("chi2_pvalue"),
        _round_statistic("js_distance"),
        _round_statistic("tv_distance"),
    )
    return _select_measures(drift_df, monitor, *metric_cols).orderBy(
        "column_name", WINDOW, *monitor.series
    )


def current_drift(
    spark: SparkSession,
    data_dir: str,
    metrics_dir: str | None,
    monitor: Monitor,
    columns: Sequence[str] = (),
    measure: Callable[[DataFrame, DataFrame, Monitor], DataFrame] = drift.all_drift,
) -> DataFrame:
    """Read stored drift for ``columns`` (default: all) if fresh, else run ``measure`` on the log."""
    scoped_monitor = monitor.watching(columns or monitor.columns)
    stored_df = read_metric_table_if_fresh(
        spark, data_dir, metrics_dir, monitor, DRIFT_TABLE
    )
    if stored_df is None:
        return measure(*read_log_and_baseline(spark, data_dir, monitor), scoped_monitor)
    return stored_df.filter(col("column_name").isin(scoped_monitor.columns))


def log_alert_count(alerts: DataFrame) -> None:
    count = alerts.count()
    logger.log(
        logging.WARNING if count else logging.INFO, "%d drift alerts fire", count
    )


def _select_measures(
    drift_df: DataFrame, monitor: Monitor, *metric_cols: Column | str
) -> DataFrame:
    return drift_df.select(*monitor.group, "column_name", *metric_cols)


def _round_statistic(col_name: str) -> Column:
    return round_half_up(col_name, 4).alias(col_name)


def _round_pvalue(col_name: str) -> Column:
    return round_half_up(col_name, 6).alias(col_name)


JOBS = (
    drift_ks,
    drift_wasserstein,
    drift_psi,
    drift_chi_squared,
    drift_js,
    drift_tv,
    numeric_drift_approx,
    sliced_drift,
    event_table_drift,
    drift_status,
    drift_alerts,
    numeric_drift_report,
    categorical_drift_report,
)
