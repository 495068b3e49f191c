"""Tests that streams match batch results regardless of row order, batch boundaries or restarts."""

from __future__ import annotations

import re

import pytest

from holdfast.plans import ingest_sql
from holdfast.plans.serving_sql import REQUEST_SCORING
from holdfast.streaming import (
    monitoring,
    monitoring_sql,
    serving,
    serving_sql,
    tickets,
    tickets_sql,
)
from tests.helpers import (
    assert_same_rows,
    get_query_plan,
    copy_with_shuffled_table,
    query_duckdb,
    stopping_at,
)


@pytest.fixture
def interrupted(spark, data_dir, warehouse, tmp_path):
    """Run a job on three shuffled batches, fail it right after its second write, and restart it."""

    def run_with_restart(job, source_table: str, target_table: str):
        input_dir = copy_with_shuffled_table(
            data_dir, tmp_path / "input", source_table, 3
        )
        with stopping_at(target_table, version=2, after=True):
            job(spark, input_dir, warehouse.path, files_per_batch=1)
        return job(spark, input_dir, warehouse.path, files_per_batch=1)

    return run_with_restart


def test_requests_are_processed_exactly_once(interrupted, data_dir, warehouse):
    result_df = interrupted(
        serving.stream_request_scoring, "serving_requests", serving.INFERENCE_TABLE
    )
    assert_same_rows(
        result_df, query_duckdb(data_dir, serving_sql.STREAM_REQUEST_SCORING)
    )
    rejected_sql = (
        f"SELECT request_id, status FROM ({REQUEST_SCORING}) WHERE status <> 'ok'"
    )
    rejected_df = warehouse.read(serving.REJECT_TABLE).select("request_id", "status")
    assert_same_rows(rejected_df, query_duckdb(data_dir, rejected_sql))


def test_window_metrics_count_each_row_once(interrupted, data_dir):
    result_df = interrupted(
        monitoring.stream_window_metrics, "inference_log", monitoring.METRIC_TABLE
    )
    assert_same_rows(
        result_df, query_duckdb(data_dir, monitoring_sql.STREAM_WINDOW_METRICS)
    )


def test_early_alerts_are_updated_or_retracted(interrupted, data_dir, warehouse):
    result_df = interrupted(
        monitoring.stream_drift_alerts, "inference_log", monitoring.COUNT_TABLE
    )
    assert_same_rows(
        result_df, query_duckdb(data_dir, monitoring_sql.STREAM_DRIFT_ALERTS)
    )
    assert warehouse.table(monitoring.RANK_TABLE).version.number == 1
    for name in (monitoring.COUNT_TABLE, monitoring.ALERT_TABLE):
        one_day_df = warehouse.read(name).filter("window_day = DATE '2025-12-20'")
        assert re.search(r"PartitionFilters: .*2025-12-20", get_query_plan(one_day_df))


def test_ticket_features_count_each_ticket_once(interrupted, data_dir):
    result_df = interrupted(
        tickets.stream_ticket_features, "service_tickets", tickets.FEATURE_TABLE
    )
    assert_same_rows(
        result_df, query_duckdb(data_dir, tickets_sql.STREAM_TICKET_FEATURES)
    )


def test_ticket_upsert_keeps_latest_and_quarantines_malformed_lines_once(
    interrupted, data_dir, warehouse
):
    result_df = interrupted(
        tickets.stream_ticket_upload_upsert, "upload_lines", tickets.TICKET_TABLE
    )
    assert_same_rows(
        result_df, query_duckdb(data_dir, tickets_sql.STREAM_TICKET_UPLOAD_UPSERT)
    )
    lines_sql = ingest_sql.parsed_lines("service_tickets.csv")
    malformed_sql = (
        f"SELECT line_id, problem FROM ({lines_sql}) WHERE problem IS NOT NULL"
    )
    quarantined_df = warehouse.read(tickets.QUARANTINE_TABLE).select(
        "line_id", "problem"
    )
    assert_same_rows(quarantined_df, query_duckdb(data_dir, malformed_sql))
