"""Evaluate trained models on held-out customers against a baseline that ranks by ticket count."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from holdfast.models.registry import ModelRegistry
from holdfast.plans import (
    explanation,
    features_sql,
    preprocessing_sql,
    scoring,
    training,
)
from tests.helpers import (
    pairwise_auc,
    collect_rows,
    query_duckdb,
    stopping_at,
)


@pytest.fixture(scope="module")
def labelled(data_dir):
    return query_duckdb(
        data_dir, f"FROM ({features_sql.TRAINING_SET_LOOKUP}) WHERE label IS NOT NULL"
    )


@pytest.fixture(scope="module")
def ticket_auc(labelled):
    val_rows = [row for row in labelled if row["split"] == "val"]
    return pairwise_auc(
        [row["label"] for row in val_rows],
        [row["total_tickets"] or 0 for row in val_rows],
    )


def labels_and_scores(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    val_rows = [row for row in rows if row.get("split", "val") == "val"]
    return tuple(
        np.array([row[name] for row in val_rows])
        for name in ("label", "churn_probability")
    )


def assert_metrics_consistent(trial: dict) -> None:
    f1_denominator = trial["tp"] + trial["fp"] + trial["val_positives"]
    assert trial["f1_score"] == pytest.approx(2 * trial["tp"] / f1_denominator)


@pytest.mark.parametrize(
    "job", [training.boosted_trees_train, training.random_forest_train]
)
def test_tree_models_outperform_baselines(spark, data_dir, labelled, ticket_auc, job):
    scored_rows = collect_rows(job(spark, data_dir))
    row_keys = [
        sorted(tuple(row.values())[:3] for row in rows)
        for rows in (scored_rows, labelled)
    ]
    assert row_keys[0] == row_keys[1]
    assert all(
        row["prediction"] == (row["churn_probability"] > 0.5) for row in scored_rows
    )
    labels, scores = labels_and_scores(scored_rows)
    base_rate = np.mean([row["label"] for row in labelled if row["split"] == "train"])
    assert pairwise_auc(labels, scores) > ticket_auc
    assert np.mean((labels - scores) ** 2) < np.mean((labels - base_rate) ** 2)
    assert (
        np.log(1 - abs(labels - scores)).mean()
        > np.log(1 - abs(labels - base_rate)).mean()
    )


def test_logistic_regression_matches_newton_solution(spark, awkward_dir, warehouse):
    query = f"FROM ({preprocessing_sql.FEATURE_MATRIX}) WHERE label IS NOT NULL"
    rows = query_duckdb(awkward_dir, query)
    matrix = np.array([[1.0, *row["features"]] for row in rows])
    is_train = np.array([row["split"] == "train" for row in rows])
    x = matrix[is_train]
    y = np.array([row["label"] for row in rows])[is_train]
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0] + [0.01] * (x.shape[1] - 1))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probs * (1 - probs)) @ x / len(x) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probs - y) / len(x) + penalty @ weights
        )

    scored_df = training.logistic_regression_fit(spark, awkward_dir, warehouse.path)
    expected = dict(
        zip((row["customer_id"] for row in rows), 1 / (1 + np.exp(-matrix @ weights)))
    )
    actual = dict(scored_df.select("customer_id", "churn_probability").collect())
    assert actual == pytest.approx(expected, abs=1e-6)
    stored_weights = dict(warehouse.read("logistic_weights").collect())
    assert len(stored_weights) == len(weights)
    assert [
        stored_weights["(intercept)"],
        stored_weights["tenure_months"],
    ] == pytest.approx(weights[:2], abs=1e-5)


def test_tuning_promotes_champion_for_downstream_jobs(
    spark, data_dir, warehouse, ticket_auc
):
    scored_rows = collect_rows(
        training.train_tune_register(spark, data_dir, warehouse.path)
    )
    labels, scores = labels_and_scores(scored_rows)
    first_row = scored_rows[0]
    assert first_row["roc_auc"] == pytest.approx(pairwise_auc(labels, scores))
    assert first_row["roc_auc"] > ticket_auc
    predictions = scores > 0.5
    assert first_row["f1_score"] == pytest.approx(
        2 * labels @ predictions / (labels.sum() + predictions.sum())
    )

    (version,) = warehouse.read("model_versions").collect()
    assert version.model_version == first_row["model_version"] == 1
    assert set(version.tags) == set(training.TAGGED_METRICS)
    assert all(
        version.tags[name] == f"{first_row[name]:.4f}"
        for name in ("f1_score", "roc_auc")
    )
    assert (
        ModelRegistry.open(spark, warehouse.path)
        .load("churn_risk", "Challenger")
        .version
        == 1
    )
    (best_trial,) = training.best_trial_per_search(spark, warehouse.path).collect()
    assert (best_trial.trial_count, best_trial.best_f1) == (10, first_row["f1_score"])
    assert (
        warehouse.read("tuning_searches").first().best_run_id == best_trial.best_run_id
    )
    assert warehouse.read("evaluation_metrics").first().roc_auc == first_row["roc_auc"]
    assert warehouse.read("feature_importance").count() > 5
    predictions_df = scoring.batch_inference(
        spark, data_dir, registry_dir=warehouse.path
    )
    assert predictions_df.filter("prediction = 1").count() > 0


def test_each_version_records_feature_lineage_after_interruption(
    spark, data_dir, warehouse, labelled
):
    with stopping_at("model_versions", after=True):
        training.model_lineage_training(spark, data_dir, warehouse.path)
    training.model_lineage_training(spark, data_dir, warehouse.path)
    scored_rows = collect_rows(
        training.model_lineage_training(spark, data_dir, warehouse.path)
    )
    assert warehouse.read("model_aliases").count() == 4
    assert ModelRegistry.open(spark, warehouse.path).load("churn_risk").version == 2

    val_query = f"FROM ({features_sql.TRAINING_SET_LOOKUP}) WHERE split = 'val' AND label IS NOT NULL"
    cutoff_cte = "WITH service_tickets AS (FROM main.service_tickets WHERE loaded_at < '2025-11-01') "
    for version, batch, query in ((1, 0, cutoff_cte + val_query), (2, 2, val_query)):
        rows = [row for row in scored_rows if row["model_version"] == version]
        ticket_counts = [
            sorted((r["customer_id"], r["total_tickets"]) for r in result_rows)
            for result_rows in (rows, query_duckdb(data_dir, query))
        ]
        assert ticket_counts[0] == ticket_counts[1]
        labels, scores = labels_and_scores(rows)
        tp = labels @ (scores > 0.5)
        predicted_positives = (scores > 0.5).sum()
        auc = pairwise_auc(labels, scores)
        assert auc > pairwise_auc(labels, [row["total_tickets"] or 0 for row in rows])
        expected_metrics = [
            2 * tp / (predicted_positives + labels.sum()),
            tp / predicted_positives,
            tp / labels.sum(),
            auc,
        ]
        version_metadata = list(rows[0].values())[5:]
        assert version_metadata[:4] == [
            "churn_feature_table",
            "avg_price_increase",
            batch,
            len(labelled) - len(rows),
        ]
        assert version_metadata[4:] == pytest.approx(expected_metrics, abs=5.1e-5)


def test_trained_model_attributions_sum_to_log_odds(spark, data_dir, ticket_auc):
    rows = collect_rows(explanation.trained_model_attributions(spark, data_dir))
    assert pairwise_auc(*labels_and_scores(rows)) > ticket_auc
    num_features = len(
        query_duckdb(data_dir, preprocessing_sql.FEATURE_MATRIX + " LIMIT 1")[0][
            "features"
        ]
    )
    for row in rows:
        assert len(row["attributions"]) == row["slot_count"] == num_features
        log_odds = row["base_value"] + sum(row["attributions"])
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
            row["churn_probability"], abs=1e-12
        )
