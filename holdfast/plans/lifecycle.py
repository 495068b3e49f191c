"""Resumable end-to-end pipeline from the raw tables to drift alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from holdfast.models.examples import Examples
from holdfast.models.registry import (
    CHAMPION,
    ModelVersion,
    WritableModelRegistry,
    format_model_id,
)
from holdfast.operators import drift
from holdfast.operators.keys import union_all
from holdfast.plans import features, scoring
from holdfast.plans.refresh import DRIFT_TABLE, PROFILE_TABLE, refresh_metric_tables
from holdfast.plans.settings import CHURN_MONITOR, KEY, MODEL_NAME, RUN_DATE
from holdfast.plans.training import train_champion
from holdfast.reporting import logger
from holdfast.sources.inputs import file_fingerprint, create_literal_df, read_table
from holdfast.sources.tables import Warehouse

_BASELINE = CHURN_MONITOR.baseline_table
_LOG = CHURN_MONITOR.log_table
_SCORING_DEPENDENCIES = (features.FEATURE_TABLE, "model_aliases")


class Stage(NamedTuple):
    """A stage's raw inputs, upstream warehouse tables and output tables (primary output first)."""

    inputs: Sequence[str]
    reads: Sequence[str]
    writes: Sequence[str]


STAGES = {
    "features": Stage(["customers", "service_tickets"], [], [features.FEATURE_TABLE]),
    "training_set": Stage(["churn_labels"], [features.FEATURE_TABLE], ["training_set"]),
    "model": Stage([], ["training_set"], ["trained_model"]),
    "predictions": Stage(["churn_labels"], _SCORING_DEPENDENCIES, ["predictions"]),
    "baseline": Stage(["churn_labels"], _SCORING_DEPENDENCIES, [_BASELINE]),
    "log": Stage(["churn_labels"], _SCORING_DEPENDENCIES, [_LOG]),
    "drift": Stage([], [_BASELINE, _LOG], [DRIFT_TABLE, PROFILE_TABLE]),
    "status": Stage([], [DRIFT_TABLE], ["drift_status", "drift_alerts"]),
}


class LifecyclePipeline:
    """A pipeline of eight stages that share state only through tables and the Champion alias.

    Each stage writes a fingerprint of the run date, input files and upstream table versions to the
    ``stamp`` property of its output tables. A stage is up to date when all of its outputs match the
    current fingerprint.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str, run_date: date):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._run_date = run_date
        self._monitor = replace(CHURN_MONITOR, run_date=run_date)
        self._registry = WritableModelRegistry(warehouse)
        self._steps: dict[str, Callable[[str], None]] = {
            "features": self._build_features,
            "training_set": self._build_training_set,
            "model": self._train_model,
            "predictions": self._predict,
            "baseline": self._build_baseline,
            "log": self._build_log,
            "drift": self._measure_drift,
            "status": self._grade_drift,
        }

    def resume(self) -> None:
        """Run the stages in order, skipping those that are up to date."""
        for name, stage in STAGES.items():
            outputs = map(self._warehouse.table, stage.writes)
            if {table.properties.get("stamp") for table in outputs} != {
                self._stamp(stage)
            }:
                self.run_stage(name)

    def run_stage(self, name: str) -> None:
        """Run one stage and overwrite its output, even if it is up to date."""
        logger.info("Running stage %s", name)
        self._steps[name](self._stamp(STAGES[name]))

    def summary(self) -> DataFrame:
        """Return each stage's output row count, with the model's AUC and the alert count."""
        extra_metrics = {
            "model": [F.max("roc_auc").alias("roc_auc")],
            "status": [
                count_if(col("drift_status") != drift.STABLE).alias("alert_count")
            ],
        }
        return union_all(
            self._warehouse.read(stage.writes[0]).agg(
                lit(name).alias("stage"),
                lit(stage_no).alias("stage_no"),
                count("*").alias("row_count"),
                *extra_metrics.get(name, ()),
            )
            for stage_no, (name, stage) in enumerate(STAGES.items(), 1)
        )

    def _stamp(self, stage: Stage) -> str:
        versions = [
            f"{name}@{self._warehouse.table(name).version.number}"
            for name in stage.reads
        ]
        input_fingerprint = (
            file_fingerprint(self._spark, self._data_dir, *stage.inputs)
            if stage.inputs
            else ""
        )
        return " ".join([str(self._run_date), input_fingerprint, *versions])

    def _build_features(self, fingerprint: str) -> None:
        table = self._warehouse.table(features.FEATURE_TABLE)
        features_df = features.computed_features(self._spark, self._data_dir)
        features.publish_customer_features(table, features_df, stamp=fingerprint)

    def _build_training_set(self, fingerprint: str) -> None:
        features.store_training_set(self._warehouse, self._labels(), stamp=fingerprint)

    def _train_model(self, fingerprint: str) -> None:
        table = self._warehouse.table("training_set")
        lineage = {
            name: value for name, value in table.properties.items() if name != "stamp"
        }
        examples = Examples.prepare(table.read(), lineage["inputs"], KEY, lineage)
        description = f"Boosted trees of the run of {self._run_date}."
        version, metrics = train_champion(
            self._registry, examples, description, request_key=fingerprint
        )
        record = {"model_id": format_model_id(MODEL_NAME, version), **metrics}
        schema = {"model_id": "string", "f1_score": "double", "roc_auc": "double"}
        metrics_df = create_literal_df(self._spark, [record], schema)
        self._warehouse.table("trained_model").replace(metrics_df, stamp=fingerprint)

    def _predict(self, fingerprint: str) -> None:
        scored_df = scoring.predictions(
            self._labels(), self._features(), self._champion().model
        )
        self._warehouse.table("predictions").replace(scored_df, stamp=fingerprint)

    def _build_baseline(self, fingerprint: str) -> None:
        args = self._labels(), self._features(), self._champion(), self._run_date
        self._warehouse.table(_BASELINE).replace(
            scoring.baseline_rows(*args), stamp=fingerprint
        )

    def _build_log(self, fingerprint: str) -> None:
        args = self._labels(), self._features(), self._champion(), self._run_date
        self._warehouse.table(_LOG).replace(
            scoring.windowed_predictions(*args), stamp=fingerprint
        )

    def _measure_drift(self, fingerprint: str) -> None:
        refresh_metric_tables(
            self._warehouse, self._warehouse.path, self._monitor, stamp=fingerprint
        )

    def _grade_drift(self, fingerprint: str) -> None:
        drift_df = self._warehouse.read(DRIFT_TABLE)
        for name, evaluate in (
            ("drift_alerts", drift.alerts),
            ("drift_status", drift.statuses),
        ):
            self._warehouse.table(name).replace(
                evaluate(drift_df, self._monitor), stamp=fingerprint
            )

    def _labels(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "churn_labels")

    def _features(self) -> DataFrame:
        return features.current_features(self._spark, self._warehouse.path)

    def _champion(self) -> ModelVersion:
        return self._registry.load(MODEL_NAME, CHAMPION)


def churn_lifecycle_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the pipeline from the raw tables to drift alerts, resuming where an earlier run stopped.

    The result has one row per stage, with the row count of its primary output.
    """
    pipeline = LifecyclePipeline(Warehouse(spark, output_dir), data_dir, run_date)
    pipeline.resume()
    return pipeline.summary()


JOBS = (churn_lifecycle_run,)
