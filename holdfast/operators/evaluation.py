"""Binary classification metrics for each group of a scored table.

Class metrics are derived from each group's confusion matrix. Curves and the exact AUC use running
totals over the distinct scores, range-partitioned so that no large group is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, struct, try_divide, when

from holdfast.functions.columns import aliased_expressions, quoted
from holdfast.functions.labels import DECISION_THRESHOLD, is_binary_label
from holdfast.operators.ordering import RangePartitionedOrdering
from holdfast.operators.quantiles import select_quantile_rows
from holdfast.operators.skew import null_safe_join

# The cells of the confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
PROBABILITY_CLIP = 1e-15

# SQL expressions over the confusion counts. Accuracy is null if all four counts are 0.
LABELLED_COUNT_SQL = "(tp + fp + fn + tn)"
ACCURACY_SQL = f"try_divide(tp + tn, {LABELLED_COUNT_SQL})"


def confusion_counts(label_col: str, prediction_col: str) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring classes other than 0 and 1."""
    return aliased_expressions(
        {
            cell: f"count_if({quoted(label_col)} = {actual} AND {quoted(prediction_col)} = {predicted})"
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        }
    )


def positive_class_metrics() -> list[Column]:
    """Return class 1 precision, recall and F1 from the confusion counts, or 0 where undefined."""
    return aliased_expressions(_class_metrics_sql("tp", "fp", "fn"))


def averaged_metrics() -> list[Column]:
    """Return precision, recall and F1 as structs of their macro, micro and weighted averages."""
    pos_metrics = _class_metrics_sql("tp", "fp", "fn")
    neg_metrics = _class_metrics_sql("tn", "fn", "fp")

    def build_averages_sql(pos: str, neg: str) -> str:
        weighted = f"({pos} * (tp + fn) + {neg} * (tn + fp)) / {LABELLED_COUNT_SQL}"
        fields = f"({pos} + {neg}) / 2 AS macro, {ACCURACY_SQL} AS micro, {weighted} AS weighted"
        return f"if({LABELLED_COUNT_SQL} > 0, struct({fields}), null)"

    return aliased_expressions(
        {
            name: build_averages_sql(pos_metrics[name], neg_metrics[name])
            for name in pos_metrics
        }
    )


def mean_log_loss(label_col: str, prediction_col: str, probability_col: str) -> Column:
    """Return the mean log loss aggregate over rows with a valid label, prediction and probability."""
    score = quoted(probability_col)
    loss = expr(_negative_log_sql(f"if({quoted(label_col)} = 1, {score}, 1 - {score})"))
    return avg(
        when(
            is_binary_label(prediction_col)
            & has_label_and_probability(label_col, probability_col),
            loss,
        )
    )


def has_label_and_probability(label_col: str, probability_col: str) -> Column:
    """Check that a row has a binary label and a probability in [0, 1], as the curves require."""
    return expr(
        f"{quoted(label_col)} IN (0, 1) AND {quoted(probability_col)} BETWEEN 0 AND 1"
    )


def confusion_table(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to four rows per group, including cells with a zero count."""
    cells = ", ".join(
        f"struct({actual} AS actual, {predicted} AS predicted, {cell} AS row_count)"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts.select(*group_cols, expr(f"inline(array({cells}))"))


def sweep_thresholds(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    probability_col: str,
) -> DataFrame:
    """Compute the counts used by the curves, per group and distinct score (``threshold``).

    ``positives`` and ``negatives`` count rows with exactly that score, ``tp`` and ``fp`` count rows
    at or above it, and ``all_positives`` and ``all_negatives`` are the group totals.
    """
    valid_df = scored_df.filter(
        has_label_and_probability(label_col, probability_col)
    ).withColumn("_rank", -col(probability_col))
    counts = valid_df.groupBy(*group_cols, "_rank").agg(
        expr(f"count_if({quoted(label_col)} = 1) AS positives"),
        expr(f"count_if({quoted(label_col)} = 0) AS negatives"),
    )
    totals = RangePartitionedOrdering.balanced(
        valid_df, group_cols, ["_rank"]
    ).running_sums(counts, positives=(), negatives=())
    derived_cols = {
        "threshold": "abs(_rank)",
        "tp": "positives_through",
        "fp": "negatives_through",
        "all_positives": "positives_total",
        "all_negatives": "negatives_total",
    }
    return totals.select(
        *group_cols, "positives", "negatives", *aliased_expressions(derived_cols)
    )


def summary_metrics(sweep: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute all scalar metrics per group, predicting positive for probabilities above 0.5.

    ``roc_auc`` is the fraction of correctly ranked positive-negative pairs, with ties counted as
    half (Fawcett 2006). It is null if only one class is present.
    """
    predicted_positive = f"threshold > {DECISION_THRESHOLD}"
    counts = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "example_count": "sum(positives + negatives)",
        "tp": f"sum(positives) FILTER (WHERE {predicted_positive})",
        "fp": f"sum(negatives) FILTER (WHERE {predicted_positive})",
        "fn": f"sum(positives) FILTER (WHERE NOT {predicted_positive})",
        "tn": f"sum(negatives) FILTER (WHERE NOT {predicted_positive})",
    }
    concordant_pairs = "sum(negatives * (tp - positives / 2))"
    loss = f"sum(positives * {_negative_log_sql('threshold')} + negatives * {_negative_log_sql('1 - threshold')})"
    metrics = {
        "roc_auc": f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
        "log_loss": f"try_divide({loss}, sum(positives + negatives))",
    }
    totals = (
        sweep.groupBy(*group_cols)
        .agg(*aliased_expressions(counts | metrics))
        .fillna(0, list(counts))
    )
    return totals.select(
        "*", expr(f"{ACCURACY_SQL} AS accuracy_score"), *positive_class_metrics()
    )


def roc_points(sweep: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute true and false positive rates per threshold; a rate is null if its class is absent."""
    return sweep.select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "all_positives").alias("tpr"),
        try_divide("fp", "all_negatives").alias("fpr"),
    )


def precision_recall_points(sweep: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per threshold.

    ``is_best`` marks the threshold that maximizes F1, breaking ties by the highest threshold.
    """
    counts = sweep.selectExpr(
        "*", "tp + fp AS flagged_rows", "all_positives - tp AS fn"
    )
    points = counts.select(
        *group_cols, "threshold", "flagged_rows", *positive_class_metrics()
    )
    best_thresholds = points.groupBy(*group_cols).agg(
        F.max(struct("f1_score", "threshold")).threshold.alias("threshold"),
        lit(True).alias("is_best"),
    )
    return null_safe_join(
        points, best_thresholds, [*group_cols, "threshold"], "left"
    ).fillna(False, "is_best")


def lift_points(sweep: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative lift and gain by descending score decile, without splitting ties."""
    counts = sweep.withColumns(
        {
            "rows": expr("positives + negatives"),
            "rows_through": expr("tp + fp"),
            "rows_total": expr("all_positives + all_negatives"),
        }
    )
    return select_quantile_rows(counts, "rows", 10, "decile").select(
        *group_cols,
        "decile",
        "threshold",
        col("rows_through").alias("flagged_rows"),
        col("tp").alias("flagged_positives"),
        expr("try_divide(tp / rows_through, all_positives / rows_total)").alias("lift"),
        try_divide("tp", "all_positives").alias("gain"),
    )


def _class_metrics_sql(tp_col: str, fp_col: str, fn_col: str) -> dict[str, str]:
    ratios = {
        "precision_score": (tp_col, f"{tp_col} + {fp_col}"),
        "recall_score": (tp_col, f"{tp_col} + {fn_col}"),
        "f1_score": (f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"),
    }
    return {
        name: f"nvl(try_divide({num}, {denom}), 0)"
        for name, (num, denom) in ratios.items()
    }


def _negative_log_sql(probability: str) -> str:
    """Return SQL for the negative log of a probability, clipped to keep the result finite."""
    return f"-ln(least(greatest({probability}, {PROBABILITY_CLIP}), 1 - {PROBABILITY_CLIP}))"
