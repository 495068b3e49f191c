"""Training, tuning and promoting churn models."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.models import explain, families, search
from holdfast.models.artifacts import save_model
from holdfast.models.boosting import Booster
from holdfast.models.classifiers import PROBABILITY_COL, Classifier, TreeEnsemble
from holdfast.models.examples import Examples
from holdfast.models.growth import BoostingSettings
from holdfast.models.registry import CHALLENGER, CHAMPION, WritableModelRegistry
from holdfast.models.tracking import record_search
from holdfast.models.validation import measure_model
from holdfast.operators import trials
from holdfast.plans.evaluation import store_evaluation
from holdfast.plans.features import (
    FEATURE_TABLE,
    LOAD_BOUNDARIES,
    current_training_set,
    merge_ticket_loads,
)
from holdfast.plans.settings import KEY, MODEL_NAME
from holdfast.session import run_concurrently
from holdfast.sources.inputs import create_literal_df, read_table
from holdfast.sources.tables import Warehouse

AUTO_MODEL_NAME = "churn_auto"
TAGGED_METRICS = (
    "f1_score",
    "precision_score",
    "recall_score",
    "accuracy_score",
    "roc_auc",
    "log_loss",
)

_SETTING_COLUMNS = {
    "n_estimators": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "num_leaves": "int",
    "min_child_samples": "int",
    "subsample": "double",
    "colsample_bytree": "double",
}
_PENALTY_COLUMNS = {"reg_alpha": "double", "reg_lambda": "double"}
_RESULT_COLUMNS = {
    **dict.fromkeys(("train_rows", "val_rows", "val_positives", "tp", "fp"), "bigint"),
    "f1_score": "double",
    "roc_auc": "double",
}


def prepare_churn_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Examples:
    training_set = current_training_set(spark, data_dir, output_dir)
    return Examples.prepare(
        training_set.rows, training_set.inputs, KEY, training_set.lineage
    )


def fit_boosted_trees(
    examples: Examples, settings: BoostingSettings = BoostingSettings()
) -> TreeEnsemble:
    return Booster(examples).fit([settings])[0]


def register_model(
    registry: WritableModelRegistry,
    name: str,
    model: Classifier,
    examples: Examples,
    metrics: Mapping[str, float | None],
    description: str,
    request_key: str | None = None,
) -> int:
    """Save a model, verify the artifact, and register it with lineage and validation metrics."""
    artifact = save_model(model, registry.artifact_folder, examples.val)
    tags = {
        key: f"{metrics[key]:.4f}" for key in TAGGED_METRICS if metrics[key] is not None
    }
    lineage = {
        "inputs": list(model.signature),
        "train_rows": examples.train_rows,
        **examples.lineage,
    }
    node_count = sum(map(len, model.trees)) if isinstance(model, TreeEnsemble) else 0
    return registry.register(
        name, artifact, description, tags, lineage, node_count, request_key
    )


def promote(
    registry: WritableModelRegistry,
    name: str,
    version: int,
    request_key: str | None = None,
) -> None:
    registry.point_aliases(name, version, [CHALLENGER, CHAMPION], request_key)


def train_champion(
    registry: WritableModelRegistry,
    examples: Examples,
    description: str,
    request_key: str,
) -> tuple[int, dict]:
    """Train and promote default boosted trees, returning the version and validation metrics.

    Registration and promotion to Champion are idempotent for a given ``request_key``.
    """
    existing = registry.registered_for(MODEL_NAME, request_key)
    model = existing.model if existing else fit_boosted_trees(examples)
    metrics = measure_model(examples.val, model)
    if existing:
        version = existing.version
    else:
        version = register_model(
            registry, MODEL_NAME, model, examples, metrics, description, request_key
        )
    promote(registry, MODEL_NAME, version, request_key)
    return version, metrics


def boosted_trees_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit boosted trees on the train split, save the model, and score the train and val splits.

    Examples are the labelled rows of the training set. The saved model is reloaded and must
    reproduce the validation scores.
    """
    examples = prepare_churn_examples(spark, data_dir, output_dir)
    model = fit_boosted_trees(examples, settings)
    save_model(model, Warehouse(spark, output_dir).model_folder, examples.val)
    return _score_examples(examples.rows, model)


def logistic_regression_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a regularised logistic regression, save its weights by slot name, and score all examples.

    The model uses the feature vector slots of ``feature_matrix``. The job fails unless the train
    split contains both classes.
    """
    examples = prepare_churn_examples(spark, data_dir, output_dir)
    model = families.fit_logistic_regression(examples)
    intercept, weights = families.linear_weights(model)
    terms = [("(intercept)", intercept), *zip(examples.encoder.slot_names, weights)]
    records = ({"term": term, "weight": weight} for term, weight in terms)
    table = Warehouse(spark, output_dir).table("logistic_weights")
    table.replace(
        create_literal_df(spark, records, {"term": "string", "weight": "double"})
    )
    return _score_examples(examples.rows, model).drop("prediction")


def random_forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the train split, and score the train and val splits."""
    examples = prepare_churn_examples(spark, data_dir)
    return _score_examples(examples.rows, families.fit_random_forest(examples))


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_count: int = 10,
) -> DataFrame:
    """Run a random search over boosted-tree hyperparameters and rank the trials by validation F1.

    Returns one row per trial, with its hyperparameters and validation metrics; ties go to the
    earlier trial. Trials are appended to ``tuning_trials`` and their parent run to
    ``tuning_searches``.
    """
    examples = prepare_churn_examples(spark, data_dir, output_dir)
    results = search.random_search(examples, trial_count)
    record_search(Warehouse(spark, output_dir), "random search", results)
    return _trial_table(examples, results, _SETTING_COLUMNS, {"trial_rank": "int"})


def adaptive_hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: Sequence[int] = (8, 4, 4),
) -> DataFrame:
    """Search in waves, sampling each later wave's hyperparameters near the best trials so far.

    Returns the columns of ``hyperparameter_search``, plus the L1 and L2 penalties and a ``guided``
    flag, which is false for the random first wave.
    """
    examples = prepare_churn_examples(spark, data_dir, output_dir)
    results = search.guided_search(examples, waves)
    record_search(Warehouse(spark, output_dir), "guided search", results)
    param_columns = _SETTING_COLUMNS | _PENALTY_COLUMNS
    trials_df = _trial_table(examples, results, param_columns, {"trial_rank": "int"})
    return trials_df.withColumn("guided", col("trial_no") >= waves[0])


def train_tune_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_count: int = 10,
) -> DataFrame:
    """Tune boosted trees, promote the best to Champion, and save its evaluation and importances.

    Training is deterministic, so the best trial's model needs no refit on the train split. The
    returned validation scores come from the model reloaded by its alias.
    """
    warehouse = Warehouse(spark, output_dir)
    registry = WritableModelRegistry(warehouse)
    examples = prepare_churn_examples(spark, data_dir, output_dir)
    results = search.random_search(examples, trial_count)
    run_id = record_search(warehouse, "random search", results)
    best = search.ranked(results)[0]
    description = (
        f"Boosted trees with the settings of trial {best.number} in search {run_id}."
    )
    version = register_model(
        registry, MODEL_NAME, best.model, examples, best.metrics, description
    )
    promote(registry, MODEL_NAME, version)

    champion = registry.load(MODEL_NAME, CHAMPION)
    scored_df = _score_examples(examples.val, champion.model).drop("split")
    importances_df = explain.feature_importances(examples.val, champion.model)
    run_concurrently(
        spark,
        [
            partial(store_evaluation, warehouse, champion.model_id, scored_df),
            partial(warehouse.table("feature_importance").replace, importances_df),
        ],
    )
    return scored_df.withColumns(
        {
            "model_version": lit(champion.version).cast("bigint"),
            "best_trial": lit(best.number),
            "f1_score": lit(best.metrics["f1_score"]),
            "roc_auc": lit(best.metrics["roc_auc"]).cast("double"),
        }
    )


def model_family_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_trials: int = 20,
    budget_minutes: float = 10.0,
) -> DataFrame:
    """Search four model families within a budget and promote the best by F1 as ``churn_auto``.

    Only labelled customers matched by the feature lookup are used. Every family gets at least one
    trial. Further waves start until the trial limit or time budget is reached.
    """
    warehouse = Warehouse(spark, output_dir)
    training_set = current_training_set(spark, data_dir, output_dir)
    # Ticket counts are null only where the feature lookup found no matching customer.
    matched_df = training_set.rows.filter(
        "label IS NOT NULL AND total_tickets IS NOT NULL"
    )
    saved_df = warehouse.save(
        "family_search_training", matched_df, **training_set.lineage
    )
    examples = Examples.prepare(
        saved_df, training_set.inputs, KEY, training_set.lineage
    )
    results = search.family_search(examples, max_trials, 60 * budget_minutes)
    run_id = record_search(warehouse, "family search", results)

    best = search.ranked(results)[0]
    registry = WritableModelRegistry(warehouse)
    summary = (
        f"A model of family {best.family} from trial {best.number} in search {run_id}."
    )
    version = register_model(
        registry, AUTO_MODEL_NAME, best.model, examples, best.metrics, summary
    )
    promote(registry, AUTO_MODEL_NAME, version)
    model_columns = {"family": "string", "params": "string"}
    return _trial_table(examples, results, model_columns, {"is_best": "boolean"})


def model_lineage_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Train a version on the first published features, and another once all loads are merged.

    Returns one row per version and validation example, with that version's feature lineage and
    metric tags from the registry. Each version is promoted to Champion, and a restart does not
    retrain registered versions.
    """
    warehouse = Warehouse(spark, output_dir)
    registry = WritableModelRegistry(warehouse)
    scores = warehouse.table("validation_scores")
    for batch_no in merge_ticket_loads(
        warehouse.table(FEATURE_TABLE), data_dir, boundaries
    ):
        training_set = current_training_set(spark, data_dir, warehouse.path)
        (source,) = training_set.lineage["feature_tables"]
        if (
            batch_no in (0, len(boundaries))
            and scores.properties.get("features") != source
        ):
            lineage = {
                "feature_table": FEATURE_TABLE,
                "feature_batch": batch_no,
                **training_set.lineage,
            }
            examples = Examples.prepare(
                training_set.rows, training_set.inputs, KEY, lineage
            )
            train_champion(
                registry, examples, f"Boosted trees on {source}.", request_key=source
            )
            registered = registry.registered_for(MODEL_NAME, source)
            scored_df = registered.model.with_probability(examples.val).select(
                lit(registered.model_id).alias("model_id"),
                KEY,
                "label",
                "total_tickets",
                PROBABILITY_COL,
            )
            scores.append(scored_df, features=source)
    return (
        scores.read()
        .join(registry.read("model_versions"), "model_id")
        .selectExpr(
            *("model_version", KEY, "label", "total_tickets", PROBABILITY_COL),
            "lineage.feature_table AS feature_table",
            "lineage.feature_functions AS feature_function",
            "int(lineage.feature_batch) AS feature_batch",
            "bigint(lineage.train_rows) AS train_rows",
            *(
                f"double(tags.{name}_score) AS {name}_tag"
                for name in ("f1", "precision", "recall")
            ),
            "double(tags.roc_auc) AS roc_auc_tag",
        )
    )


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the finished trials of each tracked search by F1, with the running best F1.

    Duplicate exports of a trial are removed, and only trials that finished with a finite F1 are
    included. Ties go to the earlier trial.
    """
    return trials.leaderboard(read_table(spark, data_dir, "tuning_trials"))


def best_trial_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run of each tracked search, with the hyperparameters needed to refit it.

    Every search gets one row, even if it has no usable trials.
    """
    return trials.best_trials(read_table(spark, data_dir, "tuning_trials"))


def trial_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric hyperparameter with F1 across the finished trials of all searches."""
    return trials.parameter_effects(read_table(spark, data_dir, "tuning_trials"))


def _score_examples(rows: DataFrame, model: Classifier) -> DataFrame:
    return model.score(rows).select(
        KEY, "split", "label", PROBABILITY_COL, "prediction"
    )


def _trial_table(
    examples: Examples,
    results: Sequence[search.Trial],
    leading_cols: dict,
    trailing_cols: dict,
) -> DataFrame:
    """Build one row per trial: trial number, ``leading_cols``, results and ``trailing_cols``."""
    ranks = {trial.number: rank for rank, trial in enumerate(search.ranked(results), 1)}
    records = (
        {
            "trial_no": trial.number,
            "family": trial.family,
            "params": json.dumps(trial.settings),
            **trial.settings,
            **trial.metrics,
            "train_rows": examples.train_rows,
            "val_rows": trial.metrics["example_count"],
            "val_positives": trial.metrics["positives"],
            "trial_rank": ranks[trial.number],
            "is_best": ranks[trial.number] == 1,
        }
        for trial in results
    )
    schema = {"trial_no": "int", **leading_cols, **_RESULT_COLUMNS, **trailing_cols}
    return create_literal_df(examples.rows.sparkSession, records, schema)


JOBS = (
    boosted_trees_train,
    logistic_regression_fit,
    random_forest_train,
    hyperparameter_search,
    adaptive_hyperparameter_search,
    train_tune_register,
    model_family_search,
    model_lineage_training,
    trial_leaderboard,
    best_trial_per_search,
    trial_parameter_effects,
)
