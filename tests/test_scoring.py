from __future__ import annotations

import math
from datetime import datetime

import pytest

from holdfast.models import registry as registry_module
from holdfast.models.classifiers import SignatureError
from holdfast.models.registry import (
    CHAMPION,
    AliasNotSet,
    ModelRegistry,
    WritableModelRegistry,
)
from holdfast.plans import (
    common_sql,
    evaluation,
    evaluation_sql,
    features,
    scoring,
    scoring_sql,
)
from holdfast.sources.schemas import MODEL_INPUTS
from tests.helpers import assert_same_rows, copy_tables, collect_rows, query_duckdb


def test_alias_resolves_to_latest_assignment(spark, tiny_dir):
    registry = ModelRegistry.open(spark, tiny_dir)
    for alias in ("Champion", "Challenger"):
        targets_df = registry.holders(alias).select("model_name", "model_id")
        assert_same_rows(
            targets_df, query_duckdb(tiny_dir, common_sql.current_alias_targets(alias))
        )
    with pytest.raises(AliasNotSet, match="churn_lite has no Champion"):
        registry.load("churn_lite")


def test_batch_inference_uses_reassigned_alias(spark, tiny_dir, warehouse, tmp_path):
    registry = WritableModelRegistry(warehouse)
    registry.start_from(ModelRegistry.open(spark, tiny_dir))
    registry.point_aliases("churn_risk", 1, [CHAMPION])
    v1_aliases_sql = "FROM model_aliases WHERE model_id = 'churn_risk version 1'"
    v1_dir = copy_tables(tiny_dir, tmp_path / "first", model_aliases=v1_aliases_sql)
    assert_same_rows(
        scoring.batch_inference(spark, tiny_dir, registry_dir=warehouse.path),
        query_duckdb(v1_dir, scoring_sql.BATCH_INFERENCE),
    )


def test_load_rejects_model_exceeding_node_limit(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(registry_module, "MAX_LOADED_NODES", 100)
    with pytest.raises(ValueError, match="100 tree nodes"):
        ModelRegistry.open(spark, tiny_dir).load("churn_risk")


def test_registry_exceeding_load_limits_is_scored_in_batches(
    spark, tiny_dir, monkeypatch
):
    node_counts_sql = (
        "SELECT sum(len(nodes))::INT AS nodes FROM model_trees GROUP BY model_id"
    )
    monkeypatch.setattr(registry_module, "MAX_LOADED_VERSIONS", 3)
    monkeypatch.setattr(
        registry_module,
        "MAX_LOADED_NODES",
        max(r["nodes"] for r in query_duckdb(tiny_dir, node_counts_sql)),
    )
    leaderboard_df = evaluation.model_version_leaderboard(spark, tiny_dir)
    assert_same_rows(
        leaderboard_df, query_duckdb(tiny_dir, evaluation_sql.MODEL_VERSION_LEADERBOARD)
    )


def test_score_raises_on_signature_mismatch(spark, tiny_dir):
    model = ModelRegistry.open(spark, tiny_dir).load("churn_risk").model
    features_df = features.computed_features(spark, tiny_dir)
    with pytest.raises(
        SignatureError, match="partner should be string but is int.*is absent"
    ):
        model.score(
            features_df.withColumn("partner", features_df.num_optional_services)
        )


def test_windowed_predictions_contain_baseline_and_drifted_windows(
    spark, awkward_dir, tmp_path
):
    log_df = scoring.windowed_predictions_build(spark, awkward_dir)
    batch_rows = query_duckdb(awkward_dir, scoring_sql.BATCH_INFERENCE)
    rows_by_key = {
        (row["customer_id"], row["inference_timestamp"]): row
        for row in collect_rows(log_df)
    }
    assert len(rows_by_key) == log_df.count() == 2 * len(batch_rows)
    baseline_rows = [
        rows_by_key[row["customer_id"], datetime(2025, 12, 17)] for row in batch_rows
    ]
    assert_same_rows(
        [{name: row[name] for name in batch_rows[0]} for row in baseline_rows],
        batch_rows,
    )

    switched_to_monthly = []
    for before in baseline_rows:
        after = rows_by_key[before["customer_id"], datetime(2025, 12, 29)]
        for name, factor in (("monthly_charges", 1.15), ("total_charges", 1.2)):
            expected_charge = before[name] and before[name] * factor
            assert after[name] == pytest.approx(
                expected_charge, abs=0.00501, nan_ok=True
            )
        tenure = after["tenure_months"]
        assert tenure == (
            None if before["tenure_months"] is None else before["tenure_months"] + 6
        )
        ratio = (
            after["monthly_charges"] and after["monthly_charges"] / tenure
            if tenure
            else 0
        )
        assert after["avg_price_increase"] == pytest.approx(ratio, nan_ok=True)
        if before["contract_type"] != "Month-to-month":
            switched_to_monthly.append(after["contract_type"] == "Month-to-month")
    assert abs(
        sum(switched_to_monthly) - 0.7 * len(switched_to_monthly)
    ) < 4 * math.sqrt(0.21 * len(switched_to_monthly))

    input_columns = ["customer_id", "inference_timestamp", *MODEL_INPUTS]
    log_df.select(*input_columns).write.parquet(
        f"{copy_tables(awkward_dir, tmp_path)}/shifted.parquet"
    )
    rescored_rows = query_duckdb(tmp_path, common_sql.score_rows("FROM shifted"))
    assert_same_rows(log_df.select(*rescored_rows[0]), rescored_rows)
