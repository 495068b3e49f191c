from __future__ import annotations

import bisect
import logging
import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from holdfast.operators import metric_tables
from holdfast.operators.observations import CustomMetric, Monitor
from holdfast.operators.profile import table_metrics
from holdfast.operators.sketches import sketch_profile
from holdfast.plans import monitoring, monitoring_sql, refresh, refresh_sql
from holdfast.plans.settings import CHURN_MONITOR
from tests.helpers import (
    assert_same_rows,
    copy_tables,
    list_data_files,
    create_df,
    query_duckdb,
    stopping_at,
)

CUSTOM_COLUMNS_MONITOR = Monitor(
    time_col="at", prediction_col="the guess", label_col="truth"
)


def assert_quantile_sketch_accurate(row, sorted_values: list[float]) -> None:
    size = len(sorted_values)
    distinct_count = len(set(sorted_values))
    assert row.value_count == size
    assert abs(row.distinct_estimate - distinct_count) <= max(
        0.1 * distinct_count, 2 if size else 0
    )
    assert len(row.quantiles or ()) == (99 if size else 0)
    for k, value in enumerate(row.quantiles or (), 1):
        min_rank = bisect.bisect_left(sorted_values, value) + 1
        max_rank = bisect.bisect(sorted_values, value)
        tolerance = 0.001 * size + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= math.ceil(k * size / 100)
            <= max_rank + tolerance
        )


def test_sketch_profiles_are_accurate_on_edge_case_data(spark, awkward_dir):
    exact_rows = query_duckdb(awkward_dir, monitoring_sql.SORTED_VALUES)
    sketches_df = monitoring.profile_sketches_approx(spark, awkward_dir)
    sketches_by_key = {row[:4]: row for row in sketches_df.collect()}
    assert len(sketches_by_key) == len(exact_rows)
    for row in exact_rows:
        assert_quantile_sketch_accurate(
            sketches_by_key[tuple(row.values())[:4]], row["ascending"] or []
        )


def test_sketch_profile_is_accurate_on_large_window(spark):
    monitor = Monitor(time_col="day", numeric=["x"])
    df = spark.range(0, 300_000, numPartitions=11).selectExpr(
        "DATE '2025-01-01' AS day", "pow(pmod(hash(id), 200000), 3) AS x"
    )
    sorted_values = sorted(df.toArrow()["x"].to_pylist())
    assert_quantile_sketch_accurate(
        sketch_profile(monitor.windows(df), monitor).first(), sorted_values
    )


def test_custom_metrics_and_weekly_windows_use_configured_columns(spark):
    predictions = [
        (date(2025, 12, day), prediction, 1)
        for day, prediction in ((7, 1), (8, 1), (14, 0))
    ]
    log_df = create_df(spark, "at date, `the guess` int, truth int", predictions)
    misses = CustomMetric(
        "misses", "count_if({{ prediction_col }} != {{label_col}})", "int"
    )
    weekly_monitor = replace(
        CUSTOM_COLUMNS_MONITOR, granularity="1 week", custom_metrics=[misses]
    )
    metrics_df = table_metrics(weekly_monitor.windows(log_df), weekly_monitor).select(
        "window_day", "misses"
    )
    assert dict(metrics_df.collect()) == {date(2025, 12, 1): 0, date(2025, 12, 8): 1}
    assert metrics_df.dtypes[1] == ("misses", "int")


def test_invalid_monitor_settings_raise_descriptive_errors(spark):
    log_df = create_df(spark, "at date, `the guess` double, truth int", [])
    with pytest.raises(TypeError, match="the guess is double, but truth is int"):
        table_metrics(CUSTOM_COLUMNS_MONITOR.windows(log_df), CUSTOM_COLUMNS_MONITOR)
    with pytest.raises(ValueError, match="model_col"):
        CustomMetric("m", "max({{model_col}})").aggregate(
            CUSTOM_COLUMNS_MONITOR.column_settings
        )
    with pytest.raises(ValueError, match="granularity"):
        replace(CUSTOM_COLUMNS_MONITOR, granularity="3 days").windows(log_df)
    with pytest.raises(ValueError, match="Not monitored"):
        CUSTOM_COLUMNS_MONITOR.watching(["at"])


def test_quality_report_supports_scalar_and_struct_metrics(spark):
    schema = (
        "window_day date, slice_key string, column_name string, accuracy_score double, "
        "precision double, f1_score struct<macro:double,micro:double>"
    )
    day = date(2025, 12, 1)
    metrics = (0.12345, 0.5, (0.25, 0.75))
    keys = [(day, None, ":table"), (day, None, "x")]
    keys += [(day, "plan", ":table"), (None, None, ":table")]
    profile_df = create_df(spark, schema, [(*key, *metrics) for key in keys])
    assert_same_rows(
        metric_tables.quality_by_window(profile_df, CUSTOM_COLUMNS_MONITOR),
        [
            {
                "window_day": day,
                "accuracy": 0.1235,
                "precision": 0.5,
                "f1_score_macro": 0.25,
            }
        ],
    )


def test_refresh_overwrites_tables_and_warns_on_single_window(
    spark, tiny_dir, warehouse, caplog
):
    refresh.monitor_refresh(spark, tiny_dir, warehouse.path)
    assert not [
        record for record in caplog.records if record.levelno >= logging.WARNING
    ]
    one_day_monitor = replace(CHURN_MONITOR, lookback_days=1)
    refresh.monitor_refresh(spark, tiny_dir, warehouse.path, one_day_monitor)
    assert "1 input_windows but needs at least 2" in caplog.text
    profile_df = warehouse.read(refresh.PROFILE_TABLE)
    drift_df = warehouse.read(refresh.DRIFT_TABLE)
    assert drift_df.select("window_day").distinct().collect() == [(date(2025, 12, 30),)]
    metric_columns = {
        profile_df: [
            "quantiles",
            "f1_score",
            "log_loss",
            "high_risk_percentage",
            "stddev_value",
        ],
        drift_df: [
            "ks_pvalue",
            "chi2_pvalue",
            "wasserstein_distance",
            "js_distance",
            "tv_distance",
        ],
    }
    for df, columns in metric_columns.items():
        assert all(df.agg(*map(count, columns)).first())


@pytest.mark.parametrize("table", ["incremental_bins", "incremental_metrics"])
def test_incremental_refresh_resumes_and_skips_unchanged_windows(
    spark, tiny_dir, warehouse, table
):
    with stopping_at(table, version=2):
        refresh.monitor_incremental_refresh(spark, tiny_dir, warehouse.path)
    refresh.monitor_incremental_refresh(spark, tiny_dir, warehouse.path)
    result_df = refresh.monitor_incremental_refresh(spark, tiny_dir, warehouse.path)
    assert_same_rows(
        result_df, query_duckdb(tiny_dir, refresh_sql.MONITOR_INCREMENTAL_REFRESH)
    )
    metrics_table = warehouse.table("incremental_metrics")
    assert metrics_table.version.number == 3
    last_refreshes = (
        result_df.groupBy("window_day").agg(F.max("last_refresh")).collect()
    )
    write_ids = {
        name[11:21]: name.partition("part-")[2][6:42]
        for name in list_data_files(metrics_table)
    }
    assert (
        len({(refresh_no, write_ids[str(day)]) for day, refresh_no in last_refreshes})
        == 3
    )


def test_incremental_refresh_keeps_all_rows_across_tied_timestamps_and_run_dates(
    spark, tiny_dir, warehouse, tmp_path
):
    partial_log_sql = "FROM inference_log WHERE logged_at < '2025-12-20 12:00' AND hash(customer_id) % 3 > 0"
    partial_dir = copy_tables(
        tiny_dir, tmp_path / "morning", inference_log=partial_log_sql
    )
    initial_monitor = replace(CHURN_MONITOR, run_date=date(2025, 12, 20))
    refresh.monitor_incremental_refresh(
        spark, partial_dir, warehouse.path, initial_monitor, [None]
    )
    result_df = refresh.monitor_incremental_refresh(
        spark, tiny_dir, warehouse.path, refresh_times=[None]
    )
    expected_sql = f"SELECT * EXCLUDE (last_refresh) FROM ({refresh_sql.MONITOR_INCREMENTAL_REFRESH})"
    assert_same_rows(
        result_df.drop("last_refresh"), query_duckdb(tiny_dir, expected_sql)
    )


def test_multi_model_refresh_stores_all_windows_and_exact_profiles(
    spark, tiny_dir, warehouse, tmp_path
):
    ten_models_sql = "SELECT log.* REPLACE ('model ' || range AS model_id) FROM inference_log log, range(10)"
    input_dir = copy_tables(tiny_dir, tmp_path / "ten", inference_log=ten_models_sql)
    refresh.monitor_refresh(spark, input_dir, warehouse.path)
    windows = query_duckdb(input_dir, refresh_sql.METRIC_MANIFEST)
    assert len(windows) > 300
    assert_same_rows(warehouse.read("monitored_windows"), windows)
    assert_same_rows(
        warehouse.read("monitor_coverage"),
        query_duckdb(input_dir, refresh_sql.METRIC_COVERAGE),
    )
    for statement in (monitoring_sql.COLUMN_PROFILE, monitoring_sql.PROFILE_QUANTILES):
        expected = query_duckdb(input_dir, statement)
        column_filter = col("column_name").isin(
            {row["column_name"] for row in expected}
        )
        profile_df = warehouse.read(refresh.PROFILE_TABLE).filter(column_filter)
        assert_same_rows(profile_df.select(*expected[0]), expected)
