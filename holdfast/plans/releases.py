"""Model release jobs: Challenger-to-Champion promotion and rollback."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, when

from holdfast.models.classifiers import PROBABILITY_COL
from holdfast.models.registry import (
    CHAMPION,
    AliasNotSet,
    ModelRegistry,
    WritableModelRegistry,
)
from holdfast.plans.features import current_features, split_inputs
from holdfast.plans.settings import KEY, MODEL_NAME
from holdfast.session import materialize
from holdfast.sources.inputs import create_literal_df, read_table
from holdfast.sources.tables import Table, Warehouse

ACTIONS = {
    "start": lambda registry, name, request_key: False,
    "promote": WritableModelRegistry.promote_challenger,
    "rollback": WritableModelRegistry.roll_back,
}

_OUTCOME_SCHEMA = {
    "model_name": "string",
    "action": "string",
    "moved": "boolean",
    "model_id": "string",
    "scored_rows": "bigint",
    "predicted_churners": "bigint",
    "mean_probability": "double",
    "changed_predictions": "bigint",
}


def promote_challenger(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Promote a model's Challenger to Champion and return the resulting Champion.

    Updates the registry in ``folder`` in place, or a copy in ``output_dir`` if provided.
    """
    return _run_single_action(spark, folder, output_dir, model_name, "promote")


def roll_back_champion(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Restore a model's previous Champion and return the resulting Champion.

    Updates the registry in ``folder`` in place, or a copy in ``output_dir`` if provided.
    """
    return _run_single_action(spark, folder, output_dir, model_name, "rollback")


def predictions_table(warehouse: Warehouse, model_name: str) -> Table:
    """Return the table where predictions for ``model_name`` are published."""
    safe_name = re.sub(
        r"[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", model_name
    )
    return warehouse.table(f"predictions_{safe_name}")


def champion_promote_rollback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a release of every model in a copy of the registry: start, promote, roll back.

    After each action, the Champion scores the test customers and the predictions are republished.
    Returns one summary row per model name and action, with null metrics if there is no Champion.
    Restarting does not record duplicate alias changes.
    """
    warehouse = Warehouse(spark, output_dir)
    registry = WritableModelRegistry(warehouse)
    outcomes_table = warehouse.table("release_actions")
    registry.start_from(ModelRegistry.open(spark, data_dir))
    if not outcomes_table.exists():
        outcomes_table.replace(create_literal_df(spark, [], _OUTCOME_SCHEMA), done=[])
    labels_df = read_table(spark, data_dir, "churn_labels")
    customers_df = split_inputs(
        labels_df, current_features(spark, data_dir, output_dir), "test"
    )
    customers_df = materialize(customers_df.drop("churn_label"))
    model_names = sorted(
        registry.read("model_versions").select("model_name").distinct().collect()
    )
    for (name,), (action, handler) in product(model_names, ACTIONS.items()):
        request_key = f"{action} {name}"
        completed_keys = outcomes_table.properties["done"]
        if request_key not in completed_keys:
            alias_changed = handler(registry, name, request_key)
            table = predictions_table(warehouse, name)
            outcome = {"model_name": name, "action": action, "moved": alias_changed}
            outcome |= _republish_predictions(
                table, registry, name, action, customers_df
            )
            outcomes_table.append(
                create_literal_df(spark, [outcome], _OUTCOME_SCHEMA),
                done=[*completed_keys, request_key],
            )
    return outcomes_table.read()


def _run_single_action(
    spark: SparkSession,
    folder: str,
    output_dir: str | None,
    model_name: str,
    action: str,
) -> DataFrame:
    registry = WritableModelRegistry(Warehouse(spark, output_dir or folder))
    if output_dir:
        registry.start_from(ModelRegistry.open(spark, folder))
    if (
        registry.read("model_versions")
        .filter(col("model_name") == model_name)
        .isEmpty()
    ):
        raise LookupError(
            f"No job has registered or copied {model_name} into {output_dir or folder}"
        )
    alias_changed = ACTIONS[action](registry, model_name, None)
    champion_df = registry.holders(CHAMPION).filter(col("model_name") == model_name)
    return champion_df.select(
        "model_name", "model_id", lit(alias_changed).alias("moved")
    )


def _republish_predictions(
    table: Table,
    registry: ModelRegistry,
    model_name: str,
    action: str,
    customers_df: DataFrame,
) -> dict:
    """Overwrite the table with the Champion's predictions, once per action, and summarise it."""
    if table.properties.get("action") != action:
        try:
            champion = registry.load(model_name, CHAMPION)
        except AliasNotSet:
            return {}
        scored_df = champion.model.score(customers_df)
        previous_df = table.read() if table.exists() else scored_df.limit(0)
        previous_df = previous_df.select(
            KEY, col("prediction").alias("previous_prediction")
        )
        table.replace(
            scored_df.join(previous_df, KEY, "left"),
            action=action,
            model_id=champion.model_id,
        )
    summary_df = table.read().agg(
        lit(table.properties["model_id"]).alias("model_id"),
        count("*").alias("scored_rows"),
        expr("count_if(prediction = 1) AS predicted_churners"),
        avg(PROBABILITY_COL).alias("mean_probability"),
        when(
            lit(table.version.number > 1),
            expr("count_if(prediction != previous_prediction)"),
        ).alias("changed_predictions"),
    )
    return summary_df.first().asDict()


JOBS = (promote_challenger, roll_back_champion, champion_promote_rollback)
