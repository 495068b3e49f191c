"""Retrain and promote a new Champion in response to drift alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from holdfast.models.registry import CHAMPION, ModelRegistry, WritableModelRegistry
from holdfast.models.validation import measure_model
from holdfast.operators import drift
from holdfast.operators.observations import Monitor
from holdfast.plans.drift import current_drift
from holdfast.plans.evaluation import validation_rows
from holdfast.plans.settings import CHURN_MONITOR, MODEL_NAME
from holdfast.plans.training import prepare_churn_examples, train_champion
from holdfast.sources.inputs import create_literal_df
from holdfast.sources.tables import Warehouse

_OUTCOME = {
    "champion_id": "string",
    "alert_count": "bigint",
    "retrained": "boolean",
    "new_version": "bigint",
    "val_rows": "bigint",
    "champion_auc": "double",
    "new_auc": "double",
}


def drift_triggered_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitor: Monitor = CHURN_MONITOR,
    registry_dir: str | None = None,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Train and promote a new version in a copy of the registry if the Champion has drift alerts.

    The same alerts never register a second version. On subsequent runs, pass the output directory
    as ``registry_dir`` so that the job monitors the newly promoted Champion.
    """
    source_registry = ModelRegistry.open(spark, registry_dir or data_dir)
    champion = source_registry.load(MODEL_NAME, CHAMPION)
    is_champion = col(monitor.model_col) == champion.model_id

    def compute_drift(
        log_df: DataFrame, baseline_df: DataFrame, drift_monitor: Monitor
    ) -> DataFrame:
        return drift.all_drift(
            log_df.filter(is_champion),
            baseline_df.filter(is_champion),
            drift_monitor,
            wasserstein=False,
        )

    drift_df = current_drift(
        spark, data_dir, metrics_dir, monitor, measure=compute_drift
    )
    alerts_df = drift.alerts(drift_df.filter(is_champion), monitor)
    alert_count, fingerprint = alerts_df.agg(
        count("*"), bit_xor(xxhash64(*monitor.group, "column_name", "status"))
    ).first()
    # Reuse the retraining examples to evaluate the Champion, so features are computed only once.
    examples = (
        prepare_churn_examples(spark, data_dir, output_dir) if alert_count else None
    )
    val_df = (
        examples.val if alert_count else validation_rows(spark, data_dir, output_dir)
    )
    champion_metrics = measure_model(val_df, champion.model)
    outcome = {
        "champion_id": champion.model_id,
        "alert_count": alert_count,
        "retrained": alert_count > 0,
        "val_rows": champion_metrics["example_count"],
        "champion_auc": champion_metrics["roc_auc"],
    }
    if alert_count:
        registry = WritableModelRegistry(Warehouse(spark, output_dir))
        registry.start_from(source_registry)
        version, new_metrics = train_champion(
            registry,
            examples,
            f"Boosted trees retrained after {alert_count} drift alerts on {champion.model_id}.",
            request_key=f"alerts {fingerprint} on {champion.model_id}",
        )
        outcome |= {"new_version": version, "new_auc": new_metrics["roc_auc"]}
    return create_literal_df(spark, [outcome], _OUTCOME)


JOBS = (drift_triggered_retrain,)
