"""Incremental updates of window metrics and drift alerts from the inference log."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators import binning, drift
from holdfast.operators.baseline_ranks import build_rank_blocks
from holdfast.operators.keys import union_all
from holdfast.operators.observations import WINDOW, Monitor, collect_window_dates
from holdfast.operators.profile import table_metrics
from holdfast.operators.quantiles import value_counts
from holdfast.plans.monitoring import HEADLINE_METRICS
from holdfast.plans.settings import CHURN_MONITOR
from holdfast.session import materialize
from holdfast.sources.inputs import read_table, stream_table
from holdfast.sources.tables import Warehouse
from holdfast.streaming.batches import append_once, for_each_batch

METRIC_TABLE = "live_window_metrics"
ALERT_TABLE = "live_drift_alerts"
COUNT_TABLE = "live_value_counts"
RANK_TABLE = "live_baseline_ranks"
BASELINE_BIN_TABLE = "live_baseline_bins"


def start_window_metrics(
    log_df: DataFrame,
    monitor: Monitor,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert metrics for the windows each micro-batch updates. State is one row per window."""
    table = warehouse.table(METRIC_TABLE)

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, monitor.group, batch_id=batch_id)

    metrics_df = table_metrics(monitor.windows(log_df), monitor)
    return for_each_batch(
        metrics_df, warehouse, "window_metrics", upsert_metrics, interval
    )


def start_drift_alerts(
    log_df: DataFrame,
    baseline_df: DataFrame,
    monitor: Monitor,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Raise, update and clear drift alerts for the windows affected by each micro-batch.

    Exact tests need every value in a window, which is too much for a state store. Each batch
    appends its value counts to a table instead. Counts and alerts are partitioned by window, so a
    batch reads and rewrites only the affected days. The baseline is sorted and binned once, in the
    first batch, and must not change afterwards.
    """
    count_table = warehouse.table(COUNT_TABLE)
    alert_table = warehouse.table(ALERT_TABLE)

    def save_baseline_bins() -> DataFrame:
        counts = binning.ValueCounts.of(monitor.baseline(baseline_df), monitor)
        bins = [counts.levels] if monitor.categorical else []
        if monitor.numeric:
            blocks = warehouse.save(
                RANK_TABLE, build_rank_blocks(counts.numbers, counts.ordering.by)
            )
            bins.append(
                binning.cdf_bins_from_rank_blocks(counts.numbers, blocks, monitor)
            )
        return warehouse.save(BASELINE_BIN_TABLE, union_all(bins))

    def iter_bins(counts: DataFrame) -> Iterator[DataFrame]:
        baseline_bin_table = warehouse.table(BASELINE_BIN_TABLE)
        yield (
            baseline_bin_table.read()
            if baseline_bin_table.exists()
            else save_baseline_bins()
        )
        is_numeric = col("column_name").isin(*monitor.numeric)
        if monitor.categorical:
            yield binning.merge_bins(counts.filter(~is_numeric), monitor)
        if monitor.numeric:
            by_value = counts.filter(is_numeric).groupBy(
                *monitor.group, "column_name", "value"
            )
            numeric_df = materialize(by_value.agg(F.sum("n").alias("n")))
            yield binning.cdf_bins_from_rank_blocks(
                numeric_df, warehouse.read(RANK_TABLE), monitor
            )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = monitor.windows(batch_df)
        append_once(count_table, _count_values(windowed_df, monitor), batch_id, WINDOW)
        days = collect_window_dates(windowed_df)
        bins_df = union_all(
            iter_bins(count_table.read().filter(col(WINDOW).isin(days)))
        )
        alerts_df = drift.alerts(
            drift.compare_bins(materialize(bins_df), monitor), monitor
        )
        alert_table.replace_partitions(alerts_df, WINDOW, days, batch_id=batch_id)

    return for_each_batch(log_df, warehouse, "drift_alerts", update_alerts, interval)


def stream_window_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return each model's daily volume, risk and accuracy over all available log records."""
    warehouse = Warehouse(spark, output_dir)
    monitor = replace(CHURN_MONITOR, run_date=None)
    log_df = stream_table(spark, data_dir, monitor.log_table, files_per_batch)
    start_window_metrics(log_df, monitor, warehouse).awaitTermination()
    return warehouse.read(METRIC_TABLE).select(*monitor.group, *HEADLINE_METRICS)


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitor: Monitor = CHURN_MONITOR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the active drift alerts after processing all available log records.

    The result matches ``drift_alerts`` regardless of record order or micro-batch boundaries.
    """
    warehouse = Warehouse(spark, output_dir)
    log_df = stream_table(spark, data_dir, monitor.log_table, files_per_batch)
    baseline_df = read_table(spark, data_dir, monitor.baseline_table)
    start_drift_alerts(log_df, baseline_df, monitor, warehouse).awaitTermination()
    return warehouse.read(ALERT_TABLE)


def _count_values(windowed_df: DataFrame, monitor: Monitor) -> DataFrame:
    """Count numeric values (keyed by ``value``) and categorical levels (keyed by ``bin``)."""
    counts = (
        [binning.categorical_bins(windowed_df, monitor)] if monitor.categorical else []
    )
    if monitor.numeric:
        counts.append(value_counts(windowed_df, monitor.group, monitor.numeric))
    return union_all(counts)


JOBS = (stream_window_metrics, stream_drift_alerts)
