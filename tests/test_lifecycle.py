from __future__ import annotations

import pytest

from holdfast import cli
from holdfast.models.registry import ModelRegistry
from holdfast.plans import drift_sql, evaluation_sql, features_sql, scoring_sql
from holdfast.plans.lifecycle import STAGES, LifecyclePipeline, churn_lifecycle_run
from holdfast.plans.retraining import drift_triggered_retrain
from holdfast.plans.settings import RUN_DATE
from tests.helpers import copy_tables, connect_duckdb, query_duckdb, stopping_at


def test_interrupted_lifecycle_resumes_without_reprocessing_or_duplicates(
    spark, data_dir, warehouse
):
    for table, after in (
        ("model_versions", True),
        ("inference_log", False),
        ("drift_status", False),
    ):
        with stopping_at(table, after=after):
            churn_lifecycle_run(spark, data_dir, warehouse.path)
    summary_df = churn_lifecycle_run(spark, data_dir, warehouse.path)
    stages = {row.stage: row for row in summary_df.collect()}

    prediction_count = len(query_duckdb(data_dir, scoring_sql.BATCH_INFERENCE))
    assert {name: row.row_count for name, row in stages.items()} == {
        "features": len(query_duckdb(data_dir, "FROM customers")),
        "training_set": len(query_duckdb(data_dir, features_sql.TRAINING_SET_LOOKUP)),
        "model": 1,
        "predictions": prediction_count,
        "baseline": len(query_duckdb(data_dir, features_sql.split_inputs("train"))),
        "log": 2 * prediction_count,
        "drift": 44,
        "status": 44,
    }
    assert stages["model"].roc_auc > 0.85
    alerts_df = warehouse.read("drift_alerts")
    assert stages["status"].alert_count == alerts_df.count()
    assert (
        alerts_df.filter(
            "window_day = '2025-12-29' AND column_name = 'tenure_months'"
        ).count()
        == 1
    )
    assert warehouse.read("model_versions").count() == 1

    def get_rewritten_tables() -> set[str]:
        tables = (table for stage in STAGES.values() for table in stage.writes)
        return {table for table in tables if warehouse.table(table).version.number > 1}

    assert get_rewritten_tables() == {"drift_alerts"}
    LifecyclePipeline(warehouse, data_dir, RUN_DATE).run_stage("predictions")
    assert get_rewritten_tables() == {"drift_alerts", "predictions"}
    assert warehouse.read("predictions").count() == prediction_count


def test_drift_retrain_promotes_one_champion_after_interruption(
    spark, data_dir, warehouse
):
    with stopping_at("model_aliases", version=2):
        drift_triggered_retrain(spark, data_dir, warehouse.path)
    (old_champion,) = query_duckdb(data_dir, evaluation_sql.CHAMPION_EVALUATION)
    assert (
        ModelRegistry.open(spark, warehouse.path).load("churn_risk").model_id
        == old_champion["model_id"]
    )

    (result,) = drift_triggered_retrain(spark, data_dir, warehouse.path).collect()
    alert_model_ids = [
        row["model_id"] for row in query_duckdb(data_dir, drift_sql.DRIFT_ALERTS)
    ]
    assert result[:4] == (
        old_champion["model_id"],
        alert_model_ids.count(old_champion["model_id"]),
        True,
        6,
    )
    assert result.val_rows == old_champion["example_count"]
    assert result.champion_auc == pytest.approx(old_champion["roc_auc"])
    assert result.new_auc > 0.85
    assert warehouse.read("model_versions").count() == 8
    assert ModelRegistry.open(spark, warehouse.path).load("churn_risk").version == 6

    next_run_df = drift_triggered_retrain(
        spark, data_dir, warehouse.path, registry_dir=warehouse.path
    )
    assert next_run_df.first()[:3] == ("churn_risk version 6", 0, False)


def test_lifecycle_restarts_when_input_grows(spark, tiny_dir, warehouse, tmp_path):
    input_dir = copy_tables(
        tiny_dir, tmp_path / "input", customers="FROM customers LIMIT 400"
    )
    churn_lifecycle_run(spark, input_dir, warehouse.path)
    connect_duckdb(tiny_dir).execute(
        f"COPY (FROM customers) TO '{input_dir}/customers.parquet'"
    )
    row_counts = dict(
        churn_lifecycle_run(spark, input_dir, warehouse.path)
        .select("stage", "row_count")
        .collect()
    )
    assert row_counts["features"] == len(query_duckdb(tiny_dir, "FROM customers")) > 400
    assert row_counts["predictions"] == len(
        query_duckdb(tiny_dir, scoring_sql.BATCH_INFERENCE)
    )
    assert ModelRegistry.open(spark, warehouse.path).load("churn_risk").version == 2


def test_retraining_is_skipped_without_alerts(spark, tiny_dir, warehouse, tmp_path):
    no_alerts_dir = copy_tables(
        tiny_dir, tmp_path / "quiet", baseline_log="FROM baseline_log WHERE false"
    )
    (result,) = drift_triggered_retrain(spark, no_alerts_dir, warehouse.path).collect()
    assert (result.alert_count, result.retrained) == (0, False)
    assert (result.new_version, result.new_auc) == (None, None)
    assert not warehouse.table("model_versions").exists()


def test_cli_sets_monitor_run_date(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    result_path = str(tmp_path / "result")
    flags = ["--input", tiny_dir, "--run-date", "2025-11-23", "--result", result_path]
    cli.main(["high_risk_percentage", *flags])
    assert {
        row.window_day.day for row in spark.read.parquet(result_path).collect()
    } == {21, 22}
