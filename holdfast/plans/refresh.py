"""Refresh the monitor's stored metric tables and build reports from them.

Reports read the tables that ``monitor_refresh`` wrote to ``metrics_dir``, which defaults to the
input directory. They fall back to the log only if the tables are missing or were built from
different files or settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from holdfast.clock import timestamp_literal
from holdfast.functions.numeric import round_half_up
from holdfast.operators import binning, drift, metric_tables
from holdfast.operators.keys import union_all
from holdfast.operators.metric_tables import WHOLE_TABLE
from holdfast.operators.observations import WINDOW, Monitor, collect_window_dates
from holdfast.operators.profile import column_statistics
from holdfast.operators.skew import null_safe_join
from holdfast.plans.logs import LOGGED_DAY, rows_per_logged_day, with_logged_day
from holdfast.plans.monitoring import read_log_and_baseline
from holdfast.plans.settings import CHURN_MONITOR
from holdfast.reporting import logger
from holdfast.session import run_concurrently, materialize
from holdfast.sources.inputs import file_fingerprint, read_table
from holdfast.sources.tables import Warehouse

PROFILE_TABLE = "profile_metrics"
DRIFT_TABLE = "drift_metrics"

# Below these thresholds, a monitor has nothing to compare or cannot show a trend.
MIN_COVERAGE = {"baseline_columns": 1, "input_windows": 2, "drift_windows": 2}

# Cutoff for each scheduled refresh; the last one reads to the end of the log.
REFRESH_TIMES = (date(2025, 12, 15), date(2025, 12, 24), None)
HEADLINE_COLUMNS = ("monthly_charges", "tenure_months", "contract_type", "prediction")


def refresh_metric_tables(
    warehouse: Warehouse, data_dir: str, monitor: Monitor, **properties
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the profile and drift tables, and return both as stored.

    The monitored columns are read once, and both tables are derived from their value counts.
    """
    spark = warehouse.spark
    properties["made_from"] = _source_fingerprint(spark, data_dir, monitor)
    observed_df = monitor.observe(*read_log_and_baseline(spark, data_dir, monitor))
    table_level_df = metric_tables.build_table_level_profile(observed_df, monitor)
    table_level_df, counts = run_concurrently(
        spark,
        [
            lambda: materialize(table_level_df),
            lambda: binning.ValueCounts.of(observed_df, monitor),
        ],
    )

    def save_profile() -> DataFrame:
        profile_df = metric_tables.build_profile_table(counts, table_level_df, monitor)
        return warehouse.save(PROFILE_TABLE, profile_df, **properties)

    def save_drift() -> DataFrame:
        drift_df = metric_tables.with_metric_metadata(
            drift.drift_from_counts(counts, monitor), monitor
        )
        return warehouse.save(DRIFT_TABLE, drift_df, **properties)

    return tuple(run_concurrently(spark, [save_profile, save_drift]))


def read_metric_table_if_fresh(
    spark: SparkSession,
    data_dir: str,
    metrics_dir: str | None,
    monitor: Monitor,
    table_name: str,
) -> DataFrame | None:
    """Read a metric table if this monitor built it from the current files, else return None."""
    table = Warehouse(spark, metrics_dir or data_dir).table(table_name)
    if table.exists() and table.properties.get("made_from") == _source_fingerprint(
        spark, data_dir, monitor
    ):
        return table.read()
    return None


def monitor_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitor: Monitor = CHURN_MONITOR,
) -> DataFrame:
    """Overwrite both metric tables, check coverage, and return the profile joined with drift.

    Each window or baseline has one row per column, plus a ``:table`` row with accuracy and the
    custom metrics. Windows are listed in ``monitored_windows`` and counted in
    ``monitor_coverage``. Logs a warning if coverage is below ``MIN_COVERAGE``.
    """
    warehouse = Warehouse(spark, output_dir)
    profile_df, drift_df = refresh_metric_tables(warehouse, data_dir, monitor)
    manifest_df = metric_tables.window_manifest(profile_df, monitor)
    report_tasks = [
        lambda: warehouse.report(
            "monitor_coverage", metric_tables.compute_coverage(profile_df, monitor)
        ),
        lambda: warehouse.report("monitored_windows", manifest_df),
    ]
    coverage = run_concurrently(spark, report_tasks)[0].first()
    for name, minimum in MIN_COVERAGE.items():
        if coverage[name] < minimum:
            logger.warning(
                "The monitor has %d %s but needs at least %d",
                coverage[name],
                name,
                minimum,
            )

    join_keys = [*monitor.group, "column_name"]
    custom_cols = [metric.name for metric in monitor.custom_metrics]
    summary_df = profile_df.select(
        "log_type",
        *join_keys,
        "value_count",
        "avg_value",
        "accuracy_score",
        *custom_cols,
    )
    drift_stats_df = drift_df.select(
        *join_keys, "psi", round_half_up("test_pvalue", 6).alias("test_pvalue")
    )
    return null_safe_join(summary_df, drift_stats_df, join_keys, "left")


def metric_coverage(
    spark: SparkSession,
    data_dir: str,
    monitor: Monitor = CHURN_MONITOR,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Count the baseline columns, input windows and drift windows covered by a refresh."""
    profile_df = read_metric_table_if_fresh(
        spark, data_dir, metrics_dir, monitor, PROFILE_TABLE
    )
    if profile_df is None:
        observed_df = monitor.observe(*read_log_and_baseline(spark, data_dir, monitor))
        profile_df = column_statistics(observed_df, monitor)
    return metric_tables.compute_coverage(profile_df, monitor)


def metric_manifest(
    spark: SparkSession,
    data_dir: str,
    monitor: Monitor = CHURN_MONITOR,
    metrics_dir: str | None = None,
) -> DataFrame:
    """List the monitored baselines and windows for each model."""
    profile_df = read_metric_table_if_fresh(
        spark, data_dir, metrics_dir, monitor, PROFILE_TABLE
    )
    if profile_df is None:
        observed_df = monitor.observe(*read_log_and_baseline(spark, data_dir, monitor))
        profile_df = metric_tables.build_table_level_profile(observed_df, monitor)
    return metric_tables.window_manifest(profile_df, monitor)


def feature_profile_report(
    spark: SparkSession,
    data_dir: str,
    monitor: Monitor = CHURN_MONITOR,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Return daily profile statistics for charges, tenure, contract type and the prediction."""
    profile_df = read_metric_table_if_fresh(
        spark, data_dir, metrics_dir, monitor, PROFILE_TABLE
    )
    monitor = monitor.watching(HEADLINE_COLUMNS)
    if profile_df is None:
        windowed_df = monitor.windows(read_table(spark, data_dir, monitor.log_table))
        profile_df = metric_tables.with_metric_metadata(
            column_statistics(windowed_df, monitor), monitor
        )
    return metric_tables.column_stats_by_window(profile_df, monitor, HEADLINE_COLUMNS)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitor: Monitor = CHURN_MONITOR,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Flatten stored quality metrics into a daily report, computing and saving them if needed.

    Returns one row per model and day with labels, rounded to 4 decimals.
    """
    profile_df = read_metric_table_if_fresh(
        spark, data_dir, metrics_dir, monitor, PROFILE_TABLE
    )
    if profile_df is None:
        windowed_df = monitor.windows(read_table(spark, data_dir, monitor.log_table))
        metrics_df = metric_tables.build_table_level_profile(windowed_df, monitor)
        profile_df = Warehouse(spark, output_dir).save("quality_metrics", metrics_df)
    return metric_tables.quality_by_window(profile_df, monitor)


class IncrementalMonitor:
    """Incrementally maintain the count, mean and PSI per window and column of a growing log.

    Bin counts are partitioned by logged day and stored with each day's row count. A refresh
    recounts the days whose row count increased, which also catches late-arriving rows with an old
    or tied ``logged_at``. It then recomputes the affected windows from the counts alone. The
    baseline is counted on the first refresh and must not change afterwards.
    """

    def __init__(self, warehouse: Warehouse, baseline: DataFrame, monitor: Monitor):
        self.metrics = warehouse.table("incremental_metrics")
        self._bins = warehouse.table("incremental_bins")
        # Rows outside today's lookback are counted too, because a later run date may need them.
        self._baseline = monitor.baseline(baseline)
        self._monitor = replace(monitor, run_date=None)

    def refresh(self, log_df: DataFrame, cutoff: date | datetime | None = None) -> None:
        """Process rows with ``logged_at`` before ``cutoff``, or all rows if it is None."""
        self._update_metrics()
        cutoff = str(datetime.fromisoformat(str(cutoff or datetime.max)))
        log_df = with_logged_day(
            log_df.filter(col("logged_at") < timestamp_literal(cutoff))
        )
        state = {"refresh": 0, "read_until": "", "counted": {}} | self._bins.properties
        row_counts = {str(day): n for day, n in rows_per_logged_day(log_df).items()}
        changed_days = {
            day: n for day, n in row_counts.items() if n > state["counted"].get(day, 0)
        }
        if changed_days or cutoff > state["read_until"]:
            is_recent = col("logged_at") >= timestamp_literal(
                min(changed_days, default=cutoff)
            )
            changed_df = log_df.filter(
                is_recent
                & col(LOGGED_DAY).isin([*map(date.fromisoformat, changed_days)])
            )
            self._bins.replace_partitions(
                self._count(changed_df, with_baseline=not state["refresh"]),
                LOGGED_DAY,
                refresh=state["refresh"] + 1,
                read_until=max(cutoff, state["read_until"]),
                counted=state["counted"] | changed_days,
            )
            self._update_metrics()

    def _count(self, log_df: DataFrame, with_baseline: bool) -> DataFrame:
        """Compute bin counts per logged day, with each window's row count under ``WHOLE_TABLE``."""
        df = self._monitor.windows(log_df)
        row_counts_df = df.groupBy(*self._monitor.group, LOGGED_DAY).agg(
            count("*").alias("n")
        )
        if with_baseline:
            df = union_all([df, self._baseline])
        bins_df = binning.distribution_bins(
            df, self._monitor, self._edges, apart=[LOGGED_DAY]
        )
        return union_all(
            [bins_df, row_counts_df.withColumn("column_name", lit(WHOLE_TABLE))]
        )

    def _update_metrics(self) -> None:
        refresh_id = self._bins.properties.get("refresh")
        if refresh_id == self.metrics.properties.get("refresh"):
            return
        group_cols = self._monitor.group
        bins_df = self._bins.read()
        is_row_count = col("column_name") == WHOLE_TABLE
        changed_df = (
            bins_df.filter(is_row_count)
            .groupBy(*group_cols)
            .agg(F.sum("n").alias("row_count"))
        )
        if self.metrics.exists():
            changed_df = null_safe_join(
                changed_df, self.metrics.read(), changed_df.columns, "left_anti"
            )
        changed_df = materialize(changed_df)
        required_bins_df = bins_df.filter(
            ~is_row_count
            & (isnull(WINDOW) | col(WINDOW).isin(collect_window_dates(changed_df)))
        )
        drift_df = drift.compare_bins(
            materialize(binning.merge_bins(required_bins_df, self._monitor)),
            self._monitor,
        )
        updates_df = null_safe_join(drift_df, changed_df, group_cols).select(
            *group_cols,
            "column_name",
            col("window_count").alias("value_count"),
            "avg_value",
            "psi",
            lit(refresh_id).alias("last_refresh"),
            "row_count",
        )
        self.metrics.upsert(
            updates_df, [*group_cols, "column_name"], WINDOW, refresh=refresh_id
        )

    @cached_property
    def _edges(self) -> DataFrame | None:
        return binning.decile_edges(self._baseline, self._monitor)


def monitor_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitor: Monitor = CHURN_MONITOR,
    refresh_times: Sequence[date | None] = REFRESH_TIMES,
) -> DataFrame:
    """Run scheduled refreshes, recomputing only windows with new rows, however late they arrive.

    Refreshes are idempotent, and the result matches a full recompute. ``last_refresh`` is the most
    recent refresh that added rows to a window. The stored table also includes windows outside the
    monitor's lookback.
    """
    log_df, baseline_df = read_log_and_baseline(spark, data_dir, monitor)
    incremental_monitor = IncrementalMonitor(
        Warehouse(spark, output_dir), baseline_df, monitor
    )
    for cutoff in refresh_times:
        incremental_monitor.refresh(log_df, cutoff)
    return monitor.in_lookback(incremental_monitor.metrics.read(), WINDOW).drop(
        "row_count"
    )


def _source_fingerprint(spark: SparkSession, data_dir: str, monitor: Monitor) -> str:
    return f"{file_fingerprint(spark, data_dir, monitor.log_table, monitor.baseline_table)} {monitor}"


JOBS = (
    monitor_refresh,
    metric_coverage,
    metric_manifest,
    feature_profile_report,
    quality_report,
    monitor_incremental_refresh,
)
