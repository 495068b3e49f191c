"""Test that jobs sharing a directory reuse upstream outputs instead of recomputing them."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader

from holdfast.functions.on_demand import OnDemandFeature
from holdfast.operators.feature_store import publish_features
from holdfast.plans import (
    drift,
    drift_sql,
    features,
    refresh,
    refresh_sql,
    scoring,
    scoring_sql,
)
from holdfast.streaming.tickets import stream_ticket_features
from tests.helpers import assert_same_rows, copy_tables, query_duckdb


@pytest.fixture
def scanned(monkeypatch) -> set[str]:
    """Record the names of tables read through ``DataFrameReader.parquet``."""
    table_names = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader: DataFrameReader, path: str):
        table_names.add(path.rpartition("/")[2].removesuffix(".parquet"))
        return original_parquet(reader, path)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return table_names


def test_jobs_reuse_upstream_tables_from_features_to_alerts(
    spark, tiny_dir, tmp_path, scanned
):
    shared_dir = copy_tables(
        tiny_dir, tmp_path, without=["inference_log", "baseline_log"]
    )
    features.feature_table_build(spark, shared_dir, shared_dir)
    scanned.clear()
    predictions_df = scoring.batch_inference(spark, shared_dir, shared_dir)
    assert_same_rows(
        predictions_df, query_duckdb(tiny_dir, scoring_sql.BATCH_INFERENCE)
    )
    scoring.baseline_table_build(spark, shared_dir, shared_dir)
    scoring.windowed_predictions_build(spark, shared_dir, shared_dir)
    assert features.FEATURE_TABLE in scanned and not scanned & {
        "customers",
        "service_tickets",
    }

    refresh.monitor_refresh(spark, shared_dir, shared_dir)
    scanned.clear()
    for job, reference_sql in (
        (drift.drift_alerts, drift_sql.DRIFT_ALERTS),
        (drift.drift_status, drift_sql.DRIFT_STATUS),
        (drift.numeric_drift_report, drift_sql.NUMERIC_DRIFT_REPORT),
        (drift.categorical_drift_report, drift_sql.CATEGORICAL_DRIFT_REPORT),
        (refresh.metric_coverage, refresh_sql.METRIC_COVERAGE),
        (refresh.metric_manifest, refresh_sql.METRIC_MANIFEST),
        (refresh.feature_profile_report, refresh_sql.FEATURE_PROFILE_REPORT),
        (refresh.quality_report, refresh_sql.QUALITY_REPORT),
    ):
        assert_same_rows(
            job(spark, shared_dir), query_duckdb(shared_dir, reference_sql)
        )
    assert scanned == {refresh.DRIFT_TABLE, refresh.PROFILE_TABLE}

    scoring.windowed_predictions_build(spark, shared_dir, shared_dir)
    refresh.metric_manifest(spark, shared_dir)
    assert "inference_log" in scanned


def test_batch_inference_uses_streamed_ticket_features(
    spark, tiny_dir, warehouse, tmp_path
):
    stale_dir = copy_tables(
        tiny_dir, tmp_path / "earlier", service_tickets="FROM service_tickets LIMIT 9"
    )
    features.feature_table_build(spark, stale_dir, warehouse.path)
    stream_ticket_features(spark, tiny_dir, warehouse.path)
    predictions_df = scoring.batch_inference(spark, stale_dir, warehouse.path)
    assert_same_rows(
        predictions_df, query_duckdb(tiny_dir, scoring_sql.BATCH_INFERENCE)
    )


def test_new_session_loads_published_on_demand_feature(spark, tiny_dir, warehouse):
    doubled = OnDemandFeature(
        "doubled", {"tenure_months": "BIGINT"}, "BIGINT", "2 * tenure_months"
    )
    table = warehouse.table(features.FEATURE_TABLE)
    features_df = features.computed_features(spark, tiny_dir)
    publish_features(table, features_df, ["customer_id"], "", [doubled])
    loaded_df = features.current_features(spark.newSession(), warehouse.path)
    assert (
        loaded_df.filter("doubled <=> 2 * tenure_months").count() == features_df.count()
    )
