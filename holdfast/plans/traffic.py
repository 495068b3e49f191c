"""Audit served traffic against the model registry and monitor it for drift from the baseline."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lead,
    lit,
    struct,
)

from holdfast.functions.labels import encode_label, is_binary_label, predicted_class
from holdfast.functions.numeric import finite_or_null, round_half_up
from holdfast.models.classifiers import (
    PROBABILITY_COL,
    Classifier,
    with_routed_probability,
)
from holdfast.models.registry import CHAMPION, ModelRegistry
from holdfast.operators import drift
from holdfast.operators.keys import union_all
from holdfast.operators.metric_tables import WHOLE_TABLE
from holdfast.operators.observations import WINDOW, Monitor, window_start
from holdfast.operators.requests import decode_requests
from holdfast.operators.skew import broadcast_if_small, salted_join
from holdfast.plans import features
from holdfast.plans.drift import log_alert_count
from holdfast.plans.refresh import refresh_metric_tables
from holdfast.plans.scoring import baseline_rows
from holdfast.plans.serving import scored_records
from holdfast.plans.settings import CHURN_MONITOR, KEY, MODEL_NAME, RUN_DATE
from holdfast.session import run_concurrently, materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Warehouse

# Logged and replayed probabilities that differ by more than this count as a mismatch.
SCORE_TOLERANCE = 1e-6

# Round the mean hours because callers and the feature table sum them in different orders.
SERVED_MONITOR = replace(
    CHURN_MONITOR,
    log_table="served_log",
    baseline_table="served_baseline",
    decimals={"avg_resolution_hours": 6},
)

_MODEL_DAY_KEYS = ["model_id", WINDOW]


def served_model_audit(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Audit Champion status at inference time and score reproducibility per logged model and day.

    Each call with a finite probability is rescored by the registered version matching its model
    id. Unregistered ids never count as the Champion and have no compared rows.
    """
    registry = ModelRegistry.open(spark, registry_dir or data_dir)
    log = read_table(spark, data_dir, "inference_log").withColumn(
        WINDOW, window_start("inference_timestamp")
    )
    in_interval = "inference_timestamp >= term.set_at AND nvl(inference_timestamp < term.ended_at, true)"
    daily_counts = materialize(
        log.join(broadcast_if_small(_champion_intervals(registry)), "model_id", "left")
        .groupBy(*_MODEL_DAY_KEYS)
        .agg(
            count("*").alias("row_count"),
            expr(
                f"count_if(NOT nvl(exists(terms, term -> {in_interval}), false)) AS off_champion_rows"
            ),
        )
    )
    served_versions = registry.read("model_versions").join(
        daily_counts, "model_id", "left_semi"
    )
    model_groups = (
        {v.model_id: v.model for v in group}
        for group in registry.load_in_groups(served_versions)
    )
    comparisons = [
        materialize(_compare_replayed_scores(log, models)) for models in model_groups
    ] or [_compare_replayed_scores(log, {})]
    count_cols = ["compared_rows", "score_mismatches", "class_mismatches"]
    return daily_counts.join(union_all(comparisons), _MODEL_DAY_KEYS, "left").fillna(
        0, count_cols
    )


def served_traffic_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    monitor: Monitor = SERVED_MONITOR,
) -> DataFrame:
    """Score and log the requests, refresh the monitor on that log, and report drift and alerts.

    The baseline is the train split, scored from the published features by the same Champion.
    Returns one row per day and column from the stored metric tables; ``status`` is ``OK`` when
    there is no alert. Duplicate retries and rejected requests are not logged.
    """
    warehouse = Warehouse(spark, output_dir)
    champion = ModelRegistry.open(spark, registry_dir or data_dir).load(
        MODEL_NAME, CHAMPION
    )
    labels = read_table(spark, data_dir, "churn_labels")

    def save_baseline() -> None:
        features.feature_table_build(spark, data_dir, warehouse.path)
        published_features = features.current_features(spark, warehouse.path)
        baseline = baseline_rows(
            labels, published_features, champion, monitor.run_date or RUN_DATE
        )
        warehouse.save(monitor.baseline_table, baseline)

    requests = read_table(spark, data_dir, "serving_requests").dropDuplicates(
        ["request_id"]
    )
    scored = materialize(
        scored_records(decode_requests(requests, champion.model.signature), champion)
    )
    log = salted_join(
        scored, labels.select(KEY, encode_label("churn").alias("churn_label")), KEY
    )
    run_concurrently(
        spark, [save_baseline, partial(warehouse.save, monitor.log_table, log)]
    )

    profile_metrics, drift_metrics = refresh_metric_tables(
        warehouse, warehouse.path, monitor
    )
    alerts = warehouse.save("drift_alerts", drift.alerts(drift_metrics, monitor))
    log_alert_count(alerts)
    join_keys = [*monitor.group, "column_name"]
    summary_cols = ["accuracy_score", "high_risk_percentage"]
    daily_metrics = profile_metrics.filter(col("column_name") == WHOLE_TABLE).select(
        *monitor.group, *summary_cols
    )
    return (
        drift_metrics.join(alerts.select(*join_keys, "status"), join_keys, "left")
        .join(daily_metrics, monitor.group)
        .select(
            *join_keys,
            *("baseline_count", "window_count", "psi"),
            round_half_up("test_pvalue", 6).alias("test_pvalue"),
            coalesce("status", lit("OK")).alias("status"),
            *summary_cols,
        )
    )


def _champion_intervals(registry: ModelRegistry) -> DataFrame:
    """Return the intervals (``terms``) when each version was Champion for its own model name."""
    history_window = Window.partitionBy("model_name").orderBy("set_at", "change_id")
    alias_changes = registry.read("model_aliases").filter(col("alias_name") == CHAMPION)
    return (
        alias_changes.withColumn("ended_at", lead("set_at").over(history_window))
        .join(registry.read("model_versions"), ["model_id", "model_name"], "left_semi")
        .groupBy("model_id")
        .agg(collect_list(struct("set_at", "ended_at")).alias("terms"))
    )


def _compare_replayed_scores(
    log: DataFrame, models: dict[str, Classifier]
) -> DataFrame:
    """Compare logged and replayed scores for the given models in a single scan."""
    comparable_rows = log.filter(
        col("model_id").isin(list(models)) & finite_or_null(PROBABILITY_COL).isNotNull()
    )
    score_diff = F.abs(col("replayed") - col(PROBABILITY_COL))
    is_class_mismatch = is_binary_label(col("prediction")) & (
        col("prediction") != predicted_class("replayed")
    )
    return (
        with_routed_probability(comparable_rows, models, "model_id", "replayed")
        .groupBy(*_MODEL_DAY_KEYS)
        .agg(
            count("*").alias("compared_rows"),
            count_if(score_diff > SCORE_TOLERANCE).alias("score_mismatches"),
            count_if(is_class_mismatch).alias("class_mismatches"),
            round_half_up(F.max(score_diff), 6).alias("max_score_gap"),
        )
    )


JOBS = (served_model_audit, served_traffic_monitor)
