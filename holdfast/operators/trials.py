"""Reports on hyperparameter tuning trials, logged as one row per run with parameters and metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.functions.numeric import finite_or_null
from holdfast.operators.ordering import RangePartitionedOrdering

_SEARCH_KEY = "parent_run_id"
# Sort by F1 descending, breaking ties by the earliest trial.
_RANK_SORT_KEYS = ("_negated_f1", "trial_no", "run_id")


def leaderboard(runs_df: DataFrame) -> DataFrame:
    """Rank each search's finished trials by F1 and add the running maximum F1 in trial order."""
    valid_df = _with_scores(runs_df).filter(isnotnull("f1_score"))
    score_ordering = RangePartitionedOrdering.balanced(
        valid_df, [_SEARCH_KEY], _RANK_SORT_KEYS
    )
    trial_ordering = RangePartitionedOrdering.balanced(
        valid_df, [_SEARCH_KEY], ["trial_no"]
    )
    trials_df = valid_df.select(
        "run_id", _SEARCH_KEY, "trial_no", "f1_score", "roc_auc", "_negated_f1"
    )
    ranked_df = score_ordering.rank(trials_df.distinct(), "trial_rank")
    return (
        trial_ordering.running_max(ranked_df, "f1_score", "best_so_far")
        .withColumn("trial_rank", col("trial_rank").cast("int"))
        .drop("_negated_f1")
    )


def best_trials(runs_df: DataFrame) -> DataFrame:
    """Return each search's best run and its parameters as ``key=value``; null if none finished."""
    formatted_params = array_compact(
        transform("params", lambda entry: concat(entry.key, lit("="), entry.value))
    )
    trials_df = _with_scores(runs_df).select(
        _SEARCH_KEY,
        *_RANK_SORT_KEYS,
        "f1_score",
        sort_array(coalesce(formatted_params, array())).alias("params"),
    )
    best_trial = F.min(
        when(isnotnull("f1_score"), struct(*_RANK_SORT_KEYS, "f1_score", "params"))
    )
    return (
        trials_df.distinct()
        .groupBy(_SEARCH_KEY)
        .agg(
            count("*").alias("trial_count"),
            count("f1_score").alias("usable_count"),
            best_trial.run_id.alias("best_run_id"),
            best_trial.f1_score.alias("best_f1"),
            best_trial.params.alias("best_params"),
        )
    )


def parameter_effects(runs_df: DataFrame) -> DataFrame:
    """Compute each numeric parameter's observed range, best value and correlation with F1."""
    param_values_df = (
        _with_scores(runs_df)
        .select(
            *_RANK_SORT_KEYS, "f1_score", inline("params").alias("parameter", "text")
        )
        .withColumn("number", col("text").try_cast("double"))
        .select(
            *_RANK_SORT_KEYS,
            "f1_score",
            "parameter",
            finite_or_null("number").alias("value"),
        )
        .dropna()
        .distinct()
    )
    # Correlation is undefined for a constant, but merging partial sums may give it a tiny variance.
    has_variance = "min(value) < max(value) AND min(f1_score) < max(f1_score)"
    correlation_sql = (
        "covar_pop(value, f1_score) / (stddev_pop(value) * stddev_pop(f1_score))"
    )
    return param_values_df.groupBy("parameter").agg(
        count("*").alias("trial_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min(struct(*_RANK_SORT_KEYS, "value")).value.alias("best_value"),
        expr(f"if({has_variance}, {correlation_sql}, null) AS f1_correlation"),
    )


def _with_scores(runs_df: DataFrame) -> DataFrame:
    """Add the F1 of finished runs and the AUC, each null if absent or not finite."""
    metrics_df = runs_df.withColumns(
        {name: _get_metric(name) for name in ("f1_score", "roc_auc")}
    )
    f1_score = when(col("status") == "FINISHED", finite_or_null("f1_score"))
    return metrics_df.withColumns(
        {
            "f1_score": f1_score,
            "_negated_f1": -f1_score,
            "roc_auc": finite_or_null("roc_auc"),
        }
    )


def _get_metric(name: str) -> Column:
    """Return the first metric logged under ``name``, falling back to ``test_<name>``."""

    def get_first_entry(key: str) -> Column:
        return get(F.filter("metrics", lambda entry: entry.key == key), 0)

    return coalesce(get_first_entry(name), get_first_entry(f"test_{name}")).value
