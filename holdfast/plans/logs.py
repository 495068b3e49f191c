"""Validation and maintenance jobs for the inference log and its baseline."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    floor,
    from_json,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.clock import timestamp_literal
from holdfast.functions.columns import quoted
from holdfast.functions.labels import encode_label
from holdfast.functions.numeric import finite_or_null, finite_or_null_sql, round_half_up
from holdfast.operators.long_form import LongForm
from holdfast.operators.observations import WINDOW, window_start
from holdfast.operators.skew import (
    repartition_by_keys,
    salted_join,
    salt_hot_keys,
    task_count,
)
from holdfast.plans.features import current_features, model_inputs
from holdfast.plans.settings import KEY
from holdfast.sources.inputs import read_table
from holdfast.sources.schemas import MODEL_INPUTS, TEXT_INPUTS
from holdfast.sources.tables import Warehouse

# Absolute tolerance for comparing logged and offline numeric inputs.
SKEW_TOLERANCE = 1e-9

# Ingestion date of a log row. Tables derived from the log use it as their partition column.
LOGGED_DAY = "logged_day"


def with_logged_day(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn(LOGGED_DAY, to_date("logged_at"))


def rows_per_logged_day(log_df: DataFrame) -> dict[date, int]:
    """Count rows per ``logged_day``.

    Unlike a high-water mark, the counts detect new rows with old or tied timestamps.
    """
    return dict(log_df.groupBy(LOGGED_DAY).count().collect())


def class_summary(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("model_id", "prediction").agg(
        F.count("*").alias("row_count"),
        round_half_up(avg(finite_or_null("monthly_charges")), 2).alias(
            "avg_monthly_charges"
        ),
        round_half_up(avg("tenure_months"), 1).alias("avg_tenure"),
    )


def batch_summary() -> list[Column]:
    """Return aggregate expressions for row count, predicted churn rate and label coverage."""
    return [
        F.count("*").alias("row_count"),
        round_half_up(100 * avg(finite_or_null("prediction")), 1).alias(
            "pct_predicted_churn"
        ),
        F.count(finite_or_null("churn_label")).alias("labelled_rows"),
    ]


def merge_labels(log_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill null labels from ground truth, setting their ``label_source`` to ``merged`` or ``none``.

    ``log_df`` must include the column added by ``with_logged_day``.
    """
    daily_counts = rows_per_logged_day(log_df)
    truth_df = _truth(labels)
    # Labelled rows bypass the join.
    labelled_df = log_df.filter("churn_label IS NOT NULL")
    unlabelled_df = log_df.filter("churn_label IS NULL")
    num_tasks = task_count(
        log_df.sparkSession, unlabelled_df.count() + truth_df.count()
    )
    unlabelled_df, truth_df, join_keys = salt_hot_keys(unlabelled_df, truth_df, KEY)
    joined_df = repartition_by_keys(unlabelled_df, num_tasks, *join_keys).join(
        repartition_by_keys(truth_df, num_tasks, *join_keys), join_keys, "left"
    )
    filled_df = joined_df.withColumns(
        {
            "churn_label": col("_truth"),
            "label_source": expr("nvl2(_truth, 'merged', 'none')"),
        }
    )
    return _repartition_by_logged_day(
        labelled_df.unionByName(filled_df.drop("_truth", *join_keys[1:])), daily_counts
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's row count, mean charge and mean tenure by model and predicted class."""
    return class_summary(read_table(spark, data_dir, "baseline_log"))


def log_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the inference log by day, including a count of rows logged over 24 hours late."""
    is_late = expr("logged_at - inference_timestamp > INTERVAL 24 HOURS")
    return (
        read_table(spark, data_dir, "inference_log")
        .groupBy(window_start("inference_timestamp").alias(WINDOW))
        .agg(*batch_summary(), count_if(is_late).alias("late_rows"))
    )


def late_label_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored copy of the log and merge in ground truth labels.

    All logged rows are kept, and logged labels are never overwritten. The table is partitioned by
    ``logged_day``, and only partitions with new rows or changed labels are rewritten.
    """
    table = Warehouse(spark, output_dir).table("labelled_inference_log")
    labels = read_table(spark, data_dir, "churn_labels")
    log_df = read_table(spark, data_dir, "inference_log").withColumn(
        "label_source", lit("log")
    )
    log_df = with_logged_day(log_df)
    if table.exists():
        log_df = _get_stale_partition_rows(table.read(), log_df, labels)
    table.replace_partitions(merge_labels(log_df, labels), LOGGED_DAY)
    return table.read().select(
        KEY,
        "model_id",
        "inference_timestamp",
        "prediction",
        "churn_label",
        "label_source",
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much logged and offline values differ, per model and input.

    Requests for unknown customers are excluded. ``one_missing`` counts requests where only one side
    has a value, and ``differing`` counts those where both values are present but do not match.
    """
    offline_df = model_inputs(current_features(spark, data_dir)).withColumnsRenamed(
        {name: f"offline_{name}" for name in MODEL_INPUTS}
    )
    joined_df = salted_join(
        read_table(spark, data_dir, "inference_log"), offline_df, KEY, "inner"
    )

    def build_pair_sql(name: str) -> str:
        """Return SQL for both values as a struct of doubles, encoding strings by equality."""
        logged_expr = name
        offline_expr = f"offline_{name}"
        if name in TEXT_INPUTS:
            logged_expr = f"nvl2({logged_expr}, {logged_expr} <=> {offline_expr}, null)"
            offline_expr = f"nvl2({offline_expr}, true, null)"
        return (
            f"struct(double({logged_expr}) AS logged, double({offline_expr}) AS stored)"
        )

    is_numeric = ~col("column_name").isin(*TEXT_INPUTS)
    return (
        LongForm.of(
            joined_df,
            ["model_id"],
            {name: build_pair_sql(name) for name in MODEL_INPUTS},
        )
        .derive(logged="cell.logged", stored="cell.stored")
        .derive(first=finite_or_null_sql("logged"), second=finite_or_null_sql("stored"))
        .aggregate(
            matched_rows="count(*)",
            one_missing="count_if(isnull(first) != isnull(second))",
            differing=f"count_if(abs(first - second) > {SKEW_TOLERANCE})",
            mean_abs_difference="avg(abs(first - second))",
        )
        .withColumn("mean_abs_difference", when(is_numeric, col("mean_abs_difference")))
        .withColumnRenamed("column_name", "input_name")
    )


def _truth(labels: DataFrame) -> DataFrame:
    return labels.filter("churn IS NOT NULL").select(
        KEY, encode_label("churn").alias("_truth")
    )


def _repartition_by_logged_day(
    log_df: DataFrame, daily_counts: Mapping[date | None, int]
) -> DataFrame:
    """Repartition the log evenly, assigning each day to a contiguous range of partitions.

    In a partitioned write, each task sorts all its rows and writes one file per day. To limit both
    sort size and file count, large days are split across tasks and small days are combined.
    """
    total_rows = sum(daily_counts.values())
    num_tasks = task_count(log_df.sparkSession, total_rows)
    if num_tasks == 1:
        return log_df.hint("rebalance", LOGGED_DAY)
    offsets = accumulate(daily_counts.values(), initial=0)
    day_ranges = {
        str(day or ""): [offset, count]
        for (day, count), offset in zip(daily_counts.items(), offsets)
    }
    range_map = from_json(lit(json.dumps(day_ranges)), "map<string,array<bigint>>")
    day_range = range_map[expr(f"nvl(string({LOGGED_DAY}), '')")]
    position = zeroifnull(
        day_range[0] + pmod(xxhash64(*map(quoted, log_df.columns)), day_range[1])
    )
    return log_df.repartitionById(
        num_tasks, floor(position * (num_tasks / total_rows)).cast("int")
    )


def _get_stale_partition_rows(
    target_df: DataFrame, log_df: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the rows, as originally logged, of partitions with missing rows or outdated labels."""
    source_counts = rows_per_logged_day(log_df)
    target_counts = rows_per_logged_day(target_df)
    merged_labels = (
        target_df.filter("label_source != 'log'")
        .select(LOGGED_DAY, KEY, "churn_label")
        .distinct()
    )
    stale_labels = merged_labels.join(_truth(labels), KEY, "left").filter(
        "NOT churn_label <=> _truth"
    )
    days_with_new_rows = [
        day for day, count in source_counts.items() if count > target_counts.get(day, 0)
    ]
    relabel_only_days = [
        day
        for day in rows_per_logged_day(stale_labels)
        if day not in days_with_new_rows
    ]
    is_recent = col("logged_at") >= timestamp_literal(
        min(days_with_new_rows, default=date.max)
    )
    original_label_cols = {
        "churn_label": expr("if(label_source = 'log', churn_label, null)"),
        "label_source": lit("log"),
    }
    return log_df.filter(
        is_recent & col(LOGGED_DAY).isin(days_with_new_rows)
    ).unionByName(
        target_df.filter(col(LOGGED_DAY).isin(relabel_only_days)).withColumns(
            original_label_cols
        )
    )


JOBS = (prediction_summary, log_manifest, late_label_merge, training_serving_skew)
