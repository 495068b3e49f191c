from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from holdfast.operators import evaluation
from holdfast.operators.sketches import sketch_auc
from holdfast.plans import evaluation as jobs
from holdfast.plans.evaluation_sql import exact_auc
from tests.helpers import create_df, collect_rows, query_duckdb

LABELS = [1.0, 1.0, 0.0, 1.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
INVALID_PAIRS = [(None, 0.7), (2.0, 0.7), (1.0, None), (1.0, math.nan), (0.0, 1.5)]
AUC_TOLERANCE = 0.005


def run_threshold_sweep(spark, pairs):
    return evaluation.sweep_thresholds(
        create_df(spark, "y double, p double", pairs), [], "y", "p"
    )


def test_summary_metrics_match_known_values(spark):
    metrics_df = evaluation.summary_metrics(
        run_threshold_sweep(spark, [*zip(LABELS, SCORES), *INVALID_PAIRS]), []
    )
    assert metrics_df.first().asDict() == pytest.approx(
        {
            "positives": 4,
            "negatives": 6,
            "example_count": 10,
            "tp": 3,
            "fp": 2,
            "fn": 1,
            "tn": 4,
            "accuracy_score": 0.7,
            "precision_score": 0.6,
            "recall_score": 0.75,
            "f1_score": 0.666667,
            "roc_auc": 0.791667,
            "log_loss": 0.565968,
        },
        abs=1e-6,
    )


def test_undefined_metrics_are_null_for_single_class_input(spark):
    sweep_df = run_threshold_sweep(spark, [(0.0, 0.2), (0.0, 1.0)])
    metrics = evaluation.summary_metrics(sweep_df, []).first()
    assert (metrics.roc_auc, metrics.f1_score) == (None, 0.0)
    assert math.isfinite(metrics.log_loss)
    assert {row.tpr for row in evaluation.roc_points(sweep_df, []).collect()} == {None}
    assert [row.lift for row in evaluation.lift_points(sweep_df, []).collect()] == [
        None
    ] * 10


def test_exact_and_approximate_auc_match_spark_ml_on_tightly_clustered_scores(spark):
    scored_df = spark.range(0, 200_000, numPartitions=7).selectExpr(
        "'only' AS model",
        "double(id % 10 = 0) AS y",
        "0.999999 + (pmod(hash(id), 50000) + if(id % 10 = 0, 9000, 0)) / 1e11 AS p",
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p", labelCol="y", numBins=0
    )
    expected = evaluator.evaluate(scored_df)
    exact_df = evaluation.summary_metrics(
        evaluation.sweep_thresholds(scored_df, [], "y", "p"), []
    )
    assert exact_df.first().roc_auc == pytest.approx(expected, abs=1e-9)
    estimate = sketch_auc(scored_df, ["model"], "y", "p").first().roc_auc
    assert estimate == pytest.approx(expected, abs=AUC_TOLERANCE)


def test_approximate_daily_auc_is_within_tolerance(spark, awkward_dir):
    daily_sql = """
        SELECT *, inference_timestamp::DATE AS window_day FROM inference_log
        WHERE churn_label IN (0, 1) AND churn_probability BETWEEN 0 AND 1"""
    expected = query_duckdb(
        awkward_dir, exact_auc(daily_sql, "model_id, window_day") + " ORDER BY ALL"
    )
    actual = collect_rows(
        jobs.daily_auc_approx(spark, awkward_dir).orderBy("model_id", "window_day")
    )
    assert len(actual) == len(expected)
    for estimate, exact in zip(actual, expected):
        assert estimate == {
            **exact,
            "roc_auc": pytest.approx(exact["roc_auc"], abs=AUC_TOLERANCE),
        }


def test_store_evaluation_is_idempotent_per_model(spark, warehouse):
    scored_df = create_df(
        spark, "label double, churn_probability double", zip(LABELS, SCORES)
    )
    for model_id in ("m version 1", "m version 2", "m version 2"):
        assert jobs.store_evaluation(warehouse, model_id, scored_df).count() == 1
    rows_per_model = {
        "metrics": 1,
        "confusion": 4,
        "roc": 8,
        "precision_recall": 8,
        "lift": 10,
    }
    for name, row_count in rows_per_model.items():
        assert warehouse.read(f"evaluation_{name}").count() == 2 * row_count
