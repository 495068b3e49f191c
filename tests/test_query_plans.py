"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.models.classifiers import with_probabilities
from holdfast.models.registry import ModelRegistry
from holdfast.operators import requests
from holdfast.operators.skew import ROWS_PER_TASK, salted_join
from holdfast.plans import (
    drift,
    evaluation,
    exploration,
    features,
    ingest,
    logs,
    monitoring,
    refresh,
    scoring,
)
from holdfast.plans.settings import CHURN_MONITOR
from holdfast.sources.inputs import read_table, stream_table
from holdfast.sources.schemas import MODEL_INPUTS
from holdfast.streaming.monitoring import start_window_metrics
from tests.helpers import (
    assert_same_rows,
    get_query_plan,
    session_settings,
    query_duckdb,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "50"}
    with session_settings(spark, settings):
        yield


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "job",
    [
        ingest.csv_schema_inference,
        ingest.key_integrity_audit,
        exploration.churn_overview,
        features.point_in_time_features,
        logs.training_serving_skew,
        evaluation.pr_curve,
        monitoring.profile_quantiles,
        drift.drift_wasserstein,
    ],
)
def test_jobs_avoid_python_udfs_cross_joins_and_forced_broadcasts(spark, tiny_dir, job):
    plan = get_query_plan(job(spark, tiny_dir))
    assert not re.findall("Python|Arrow|Cartesian|Broadcast", plan)
    assert not columns_read(plan) & {"description", "name", "logged_at"}


@pytest.mark.parametrize(
    "job", [evaluation.roc_auc, monitoring.profile_quantiles, drift.drift_ks]
)
def test_value_ordered_windows_are_partitioned_by_range(spark, tiny_dir, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?) ASC", get_query_plan(job(spark, tiny_dir))
    )
    value_windows = [
        window for window in windows if re.search(r"(value|_rank)#\d+$", window)
    ]
    assert value_windows and all(
        window.startswith("_range") for window in value_windows
    )


def test_lookback_filter_is_pushed_down_and_columns_are_pruned(spark, tiny_dir):
    plan = get_query_plan(monitoring.high_risk_percentage(spark, tiny_dir))
    assert "GreaterThanOrEqual(inference_timestamp,2025-12-01T00:00)" in plan
    assert columns_read(plan) == {"model_id", "inference_timestamp", "prediction"}


def test_top_risk_customers_scores_once_and_limits_before_shuffle(spark, tiny_dir):
    plan = get_query_plan(scoring.top_risk_customers(spark, tiny_dir))
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert re.search(r"row_number\(\), 100, Partial", plan)
    assert not columns_read(plan) & {"description", "name", "created_date"}


def test_multi_model_scoring_uses_one_python_eval_node(spark, tiny_dir):
    registry = ModelRegistry.open(spark, tiny_dir)
    versions = registry.load_all(registry.read("model_versions"))
    inputs_df = features.model_inputs(features.current_features(spark, tiny_dir))
    scored_df = with_probabilities(
        inputs_df, {version.model_id: version.model for version in versions}
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", get_query_plan(scored_df))) == 1


def test_filters_are_pushed_down_through_salted_join(spark, tiny_dir):
    lines_df = read_table(spark, tiny_dir, "upload_lines")
    accepted_df = salted_join(
        lines_df, spark.range(9).toDF("upload_id"), "upload_id", "inner", "line_id"
    )
    plan = get_query_plan(ingest.parse_uploaded_lines(accepted_df, "customers"))
    assert "_salt" in plan and re.search(
        r"PushedFilters: .*EqualTo\(file_name,customers.csv", plan
    )


def test_refresh_scans_each_monitored_column_once(
    spark, tiny_dir, warehouse, monkeypatch
):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, *args, **kwargs: plans.append(get_query_plan(w._df))
        or original_write(w, *args, **kwargs),
    )
    refresh.monitor_refresh(spark, tiny_dir, warehouse.path)
    scans = re.findall(
        r"inference_log.parquet\]\n.*\nReadSchema: (.*)", "\n".join(plans)
    )
    assert len(scans) == 3
    assert all(sum(f"{name}:" in scan for scan in scans) == 1 for name in MODEL_INPUTS)


def test_typical_payloads_skip_python_decoder(spark, data_dir, monkeypatch):
    monkeypatch.setattr(requests, "_verdict", lambda *_: {"status": "from Python"})
    requests_df = read_table(spark, data_dir, "serving_requests")
    fallback_df = requests.decode_requests(requests_df, MODEL_INPUTS).filter(
        "status = 'from Python'"
    )
    invalid_json_sql = (
        "SELECT request_id FROM serving_requests WHERE json_valid(payload) IS NOT true"
    )
    assert_same_rows(
        fallback_df.select("request_id"), query_duckdb(data_dir, invalid_json_sql)
    )
    assert get_query_plan(fallback_df).count("parseJson") == 1


def test_stream_uses_rocksdb_state_store(spark, tiny_dir, warehouse):
    log_df = stream_table(spark, tiny_dir, "inference_log")
    query = start_window_metrics(log_df, CHURN_MONITOR, warehouse)
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
