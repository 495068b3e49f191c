"""Batch scoring of customers and logged traffic with registered models.

Models are resolved by alias from ``registry_dir``: the input directory by default, or the output
directory of a training job. Features are read from the published table if it exists in the input
or output directory. The baseline and inference log are written to the tables the monitor reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    try_add,
    when,
)

from holdfast.clock import timestamp_literal
from holdfast.functions.draws import Draws
from holdfast.functions.labels import is_binary_label
from holdfast.models.classifiers import PROBABILITY_COL, Classifier
from holdfast.models.registry import CHALLENGER, CHAMPION, ModelVersion, ModelRegistry
from holdfast.operators.feature_store import FeatureLookup
from holdfast.operators.observations import WINDOW, window_start
from holdfast.plans.features import (
    FEATURE_TABLE,
    LOAD_BOUNDARIES,
    PRICE_RATIO,
    current_features,
    merge_ticket_loads,
    model_inputs,
    split_inputs,
)
from holdfast.plans.logs import batch_summary, class_summary
from holdfast.plans.settings import CHURN_MONITOR, KEY, MODEL_NAME, RUN_DATE
from holdfast.sources.inputs import read_table
from holdfast.sources.schemas import MODEL_INPUTS, SCORED_CALLS
from holdfast.sources.tables import Table, Warehouse

# Timestamp offsets for the baseline and the two log windows, in days before the run date.
BASELINE_AGE_DAYS = 25
UNCHANGED_WINDOW_AGE_DAYS = 14
SHIFTED_WINDOW_AGE_DAYS = 2
# Fraction of customers who switch to monthly contracts in the shifted window.
SHIFTED_CONTRACT_SHARE = 0.7

SCENARIOS = ("current", "price", "ageing", "contract", "all")


@dataclass(frozen=True)
class MarketShift:
    """Simulated feature drift: higher prices, longer tenure and a contract type change."""

    monthly_factor: float = 1.15
    total_factor: float = 1.20
    extra_months: int = 6
    contract_type: str = "Month-to-month"

    def apply(
        self,
        inputs: DataFrame,
        price: Column,
        ageing: Column,
        contract: Column,
        to_cents: bool,
    ) -> DataFrame:
        """Apply each of the three shifts to the rows matching its condition."""

        def scale_charge(name: str, factor: float) -> Column:
            return F.round(col(name) * factor, 2) if to_cents else col(name) * factor

        updates = {
            "monthly_charges": when(
                price, scale_charge("monthly_charges", self.monthly_factor)
            ),
            "total_charges": when(
                price, scale_charge("total_charges", self.total_factor)
            ),
            "tenure_months": when(
                ageing, try_add("tenure_months", lit(self.extra_months))
            ),
            "contract_type": when(contract, self.contract_type),
        }
        shifted_cols = {
            name: update.otherwise(col(name)) for name, update in updates.items()
        }
        return PRICE_RATIO.add_to(inputs.withColumns(shifted_cols))


def predictions(labels: DataFrame, features: DataFrame, model: Classifier) -> DataFrame:
    """Return inputs, predicted class and probability for known customers in the test split."""
    return model.score(split_inputs(labels, features, "test").drop("churn_label"))


def baseline_rows(
    labels: DataFrame, features: DataFrame, version: ModelVersion, run_date: date
) -> DataFrame:
    """Return the scored and labelled train split, used as the monitor's drift baseline."""
    return version.model.score(split_inputs(labels, features, "train")).select(
        KEY,
        *MODEL_INPUTS,
        "prediction",
        PROBABILITY_COL,
        "churn_label",
        _days_before(run_date, BASELINE_AGE_DAYS).alias("inference_timestamp"),
        lit(version.model_id).alias("model_id"),
    )


def windowed_predictions(
    labels: DataFrame, features: DataFrame, version: ModelVersion, run_date: date
) -> DataFrame:
    """Score the test split in two windows: unchanged, then shifted to trigger drift alerts."""
    is_shifted = col("shifted")
    exploded = split_inputs(labels, features, "test").withColumn(
        "shifted", explode(lit([False, True]))
    )
    switches_contract = is_shifted & Draws(KEY).chance(
        "contract shift", SHIFTED_CONTRACT_SHARE
    )
    inputs = MarketShift().apply(
        exploded,
        price=is_shifted,
        ageing=is_shifted,
        contract=switches_contract,
        to_cents=True,
    )
    inference_ts = when(
        is_shifted, _days_before(run_date, SHIFTED_WINDOW_AGE_DAYS)
    ).otherwise(_days_before(run_date, UNCHANGED_WINDOW_AGE_DAYS))
    return (
        version.model.score(inputs)
        .withColumns(
            {"inference_timestamp": inference_ts, "model_id": lit(version.model_id)}
        )
        .select(*SCORED_CALLS, col("inference_timestamp").alias("logged_at"))
    )


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the test customers with the Champion and overwrite the predictions table.

    Returns one row per known test customer, with their inputs. Rows with missing inputs or unseen
    categories are kept. The job fails before writing if the model has no Champion.
    """
    champion = ModelRegistry.open(spark, registry_dir or data_dir).load(
        MODEL_NAME, CHAMPION
    )
    labels = read_table(spark, data_dir, "churn_labels")
    scored = predictions(
        labels, current_features(spark, data_dir, output_dir), champion.model
    )
    return Warehouse(spark, output_dir).save(
        "predictions", scored, model_id=champion.model_id
    )


def rescore_changed(scores: Table, features: Table, version: ModelVersion) -> None:
    """Incrementally update scores from a mergeable feature table, rescoring changed customers.

    Falls back to a full refresh if the stored scores come from another model or a later batch.
    """
    target_state = {
        "model_id": version.model_id,
        "last_batch": features.properties["last_batch"],
    }
    stored_state = scores.properties
    if stored_state == target_state:
        return
    inputs = (
        FeatureLookup.of(features)
        .with_on_demand()
        .select(
            KEY, lit(version.model_id).alias("model_id"), *MODEL_INPUTS, "last_batch"
        )
    )
    if (
        stored_state.get("model_id") != version.model_id
        or stored_state["last_batch"] > target_state["last_batch"]
    ):
        history_cols = {
            "first_probability": col(PROBABILITY_COL),
            "class_changes": lit(0),
        }
        scores.replace(
            version.model.score(inputs).withColumns(history_cols), **target_state
        )
        return
    previous_scores = scores.read().selectExpr(
        KEY, "prediction AS earlier", "first_probability", "class_changes"
    )
    rescored = version.model.score(
        inputs.filter(col("last_batch") > stored_state["last_batch"])
    )
    change_count = expr("class_changes + int(prediction != earlier)")
    scores.upsert(
        rescored.join(previous_scores, KEY)
        .withColumn("class_changes", change_count)
        .drop("earlier"),
        [KEY],
        **target_state,
    )


def feature_store_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Score all customers from published features, then rescore those each ticket load changes.

    Returns one row per customer, with their first and latest score and the number of predicted
    class changes. The ``customer_scores`` table also stores their inputs.
    """
    warehouse = Warehouse(spark, output_dir)
    champion = ModelRegistry.open(spark, registry_dir or data_dir).load(
        MODEL_NAME, CHAMPION
    )
    features = warehouse.table(FEATURE_TABLE)
    scores = warehouse.table("customer_scores")
    for _ in merge_ticket_loads(features, data_dir, boundaries):
        rescore_changed(scores, features, champion)
    return scores.read().select(
        *(KEY, "model_id", "total_tickets", "last_batch"),
        *("first_probability", PROBABILITY_COL, "prediction", "class_changes"),
    )


def baseline_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Score the training customers with the Champion and overwrite the monitor's baseline table.

    Rows include the label and the Champion's id, and are timestamped 25 days before the run date.
    """
    champion = ModelRegistry.open(spark, registry_dir or data_dir).load(
        MODEL_NAME, CHAMPION
    )
    labels = read_table(spark, data_dir, "churn_labels")
    scored = baseline_rows(
        labels, current_features(spark, data_dir, output_dir), champion, run_date
    )
    warehouse = Warehouse(spark, output_dir)
    baseline = warehouse.save(CHURN_MONITOR.baseline_table, scored)
    warehouse.report("baseline_classes", class_summary(baseline))
    return baseline


def windowed_predictions_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite the monitor's inference log with two windows of scored test customers.

    The windows are 14 and 2 days before the run date. ``MarketShift`` is applied to the second to
    inject known drift for a new monitor to detect.
    """
    champion = ModelRegistry.open(spark, registry_dir or data_dir).load(
        MODEL_NAME, CHAMPION
    )
    labels = read_table(spark, data_dir, "churn_labels")
    features = current_features(spark, data_dir, output_dir)
    scored = windowed_predictions(labels, features, champion, run_date)
    warehouse = Warehouse(spark, output_dir)
    log = warehouse.save(CHURN_MONITOR.log_table, scored)
    warehouse.report(
        "log_windows", log.groupBy("inference_timestamp").agg(*batch_summary())
    )
    return log.drop("logged_at")


def top_risk_customers(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    count: int = 100,
) -> DataFrame:
    """Return the customers most likely to churn per contract type, for a retention campaign.

    All customers are scored. Null contract types form their own group, and ties are broken by
    customer id.
    """
    champion = ModelRegistry.open(spark, registry_dir or data_dir).load(
        MODEL_NAME, CHAMPION
    )
    scored = champion.model.with_probability(
        model_inputs(current_features(spark, data_dir))
    )
    risk_window = Window.partitionBy("contract_type").orderBy(
        desc(PROBABILITY_COL), KEY
    )
    # Spark pushes down the row_number limit, so only each task's top rows per group are shuffled.
    return (
        scored.withColumn("risk_rank", row_number().over(risk_window))
        .filter(col("risk_rank") <= count)
        .select(KEY, "contract_type", "risk_rank", PROBABILITY_COL, "monthly_charges")
    )


def what_if_shift_impact(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    shift: MarketShift = MarketShift(),
) -> DataFrame:
    """Estimate how the market shift components affect predicted churn, separately and combined.

    Returns one row per scenario, aggregated over all customers, with the number that cross the
    decision threshold in each direction relative to ``current``.
    """
    model = (
        ModelRegistry.open(spark, registry_dir or data_dir)
        .load(MODEL_NAME, CHAMPION)
        .model
    )
    current_scores = model.score(model_inputs(current_features(spark, data_dir)))
    scenario_inputs = current_scores.select(
        *MODEL_INPUTS,
        col("prediction").alias("today"),
        explode(lit(list(SCENARIOS))).alias("scenario"),
    )
    conditions = [
        col("scenario").isin(name, "all") for name in ("price", "ageing", "contract")
    ]
    return (
        model.score(shift.apply(scenario_inputs, *conditions, to_cents=False))
        .groupBy("scenario")
        .agg(
            F.count("*").alias("customer_count"),
            avg(PROBABILITY_COL).alias("mean_probability"),
            expr("count_if(prediction = 1) AS high_risk_customers"),
            expr("count_if(prediction > today) AS newly_high_risk"),
            expr("count_if(prediction < today) AS no_longer_high_risk"),
        )
    )


def challenger_shadow_scoring(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Replay the inference log through the Challenger and compare with the served predictions.

    Returns one row per serving model and day. Failed calls are rescored but not compared, and only
    compared calls with a label are evaluated for correctness.
    """
    model = (
        ModelRegistry.open(spark, registry_dir or data_dir)
        .load(MODEL_NAME, CHALLENGER)
        .model
    )
    log = read_table(spark, data_dir, "inference_log")
    replayed = model.score(
        log.withColumnRenamed("prediction", "served").drop(PROBABILITY_COL)
    )
    served = col("served")
    shadow = col("prediction")
    label = col("churn_label")
    is_comparable = is_binary_label(served)
    is_labelled = is_comparable & is_binary_label(label)
    return replayed.groupBy(
        "model_id", window_start("inference_timestamp").alias(WINDOW)
    ).agg(
        F.count("*").alias("row_count"),
        avg(PROBABILITY_COL).alias("challenger_mean_probability"),
        count_if(is_comparable).alias("compared_rows"),
        count_if(is_comparable & (served != shadow)).alias("disagreements"),
        count_if(is_labelled).alias("labelled_rows"),
        count_if(is_labelled & (served == label)).alias("served_correct"),
        count_if(is_labelled & (shadow == label)).alias("challenger_correct"),
    )


def _days_before(run_date: date, days: int) -> Column:
    return timestamp_literal(run_date - timedelta(days=days))


JOBS = (
    batch_inference,
    feature_store_rescoring,
    baseline_table_build,
    windowed_predictions_build,
    top_risk_customers,
    what_if_shift_impact,
    challenger_shadow_scoring,
)
