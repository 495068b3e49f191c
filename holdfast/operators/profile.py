"""Profile statistics for each window and baseline of a monitor.

The output of ``Monitor.observe`` or ``Monitor.windows`` is processed in a single aggregation,
regardless of the number of monitored columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, when
from pyspark.sql.types import NumericType

from holdfast.functions.columns import aliased_expressions, quoted
from holdfast.functions.numeric import finite_or_null, finite_or_null_sql
from holdfast.operators import evaluation
from holdfast.operators.binning import ValueCounts
from holdfast.operators.keys import union_all
from holdfast.operators.long_form import LongForm
from holdfast.operators.observations import Monitor
from holdfast.operators.skew import null_safe_join, join_summary


def column_statistics(observed_df: DataFrame, monitor: Monitor) -> DataFrame:
    """Compute each column's count, null and zero percentages, mean, sample stddev, min and max."""
    types = {field.name: field.dataType for field in observed_df.schema}
    non_numeric_cols = [
        name for name in monitor.columns if not isinstance(types[name], NumericType)
    ]
    # Non-numeric columns only need a non-null indicator.
    value_exprs = {
        name: (
            f"nvl2({quoted(name)}, 1D, null)"
            if name in non_numeric_cols
            else f"double({quoted(name)})"
        )
        for name in monitor.columns
    }
    numeric_aggs = {
        "percent_zeros": "100 * count_if(value = 0) / count(*)",
        "avg_value": "avg(value)",
        # Merging partial aggregates adds floating-point error, so force 0 for constant columns.
        "stddev_value": "stddev_samp(value) * int(min(value) < max(value))",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    is_numeric = ~col("column_name").isin(non_numeric_cols)
    return (
        LongForm.of(observed_df, monitor.group, value_exprs)
        .derive(value=finite_or_null_sql("cell"))
        .aggregate(
            value_count="count(value)",
            percent_null="100 * (count(*) - count(value)) / count(*)",
            **numeric_aggs,
        )
        .withColumns({name: when(is_numeric, col(name)) for name in numeric_aggs})
    )


def statistics_from_counts(
    counts: ValueCounts, group_sizes_df: DataFrame, monitor: Monitor
) -> DataFrame:
    """Compute ``column_statistics`` from value counts without rescanning the source.

    ``group_sizes_df`` provides each group's ``row_count``.
    """
    count_dfs = []
    if monitor.numeric:
        count_dfs.append(
            counts.numbers.withColumn("total", expr("n * zeroifnull(value)"))
        )
    if monitor.categorical:
        count_dfs.append(
            counts.levels.withColumn("value", expr("nvl2(total, double(bin), null)"))
        )
    values_df = union_all(count_dfs)
    group_keys = [*monitor.group, "column_name"]
    first_pass_aggs = {
        "value_count": "sum(n)",
        "zeros": "sum(if(value = 0, n, 0)) FILTER (WHERE total IS NOT NULL)",
        "avg_value": "try_divide(sum(total), sum(n))",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    totals_df = values_df.groupBy(*group_keys).agg(
        *aliased_expressions(first_pass_aggs)
    )
    totals_df = null_safe_join(totals_df, group_sizes_df, monitor.group)
    sum_of_squares = expr("sum(n * pow(value - avg_value, 2)) AS squares")
    stddev_sql = (
        "sqrt(try_divide(squares, value_count - 1)) * int(min_value < max_value)"
    )
    return (
        join_summary(values_df, totals_df, group_keys)
        .groupBy(*totals_df.columns)
        .agg(sum_of_squares)
        .select(
            *group_keys,
            "value_count",
            expr("100 * (row_count - value_count) / row_count AS percent_null"),
            expr("100 * zeros / row_count AS percent_zeros"),
            "avg_value",
            expr(stddev_sql).alias("stddev_value"),
            "min_value",
            "max_value",
        )
    )


def table_metrics(observed_df: DataFrame, monitor: Monitor) -> DataFrame:
    """Compute row counts, classification metrics and custom metrics for a batch or stream.

    Classification metrics require the monitor's prediction and label columns, and skip rows where
    either is missing.
    """
    label_col = monitor.label_col
    prediction_col = monitor.prediction_col
    probability_col = monitor.probability_col
    aggregates = [count("*").alias("row_count")]
    aggregates += [
        metric.aggregate(monitor.column_settings) for metric in monitor.custom_metrics
    ]
    if probability_col:
        aggregates.append(
            avg(finite_or_null(probability_col)).alias("mean_probability")
        )
    if not (label_col and prediction_col):
        return observed_df.groupBy(*monitor.group).agg(*aggregates)

    types = dict(observed_df.dtypes)
    if types[prediction_col] != types[label_col]:
        raise TypeError(
            f"{prediction_col} is {types[prediction_col]}, but {label_col} is {types[label_col]}"
        )
    aggregates += evaluation.confusion_counts(label_col, prediction_col)
    if probability_col:
        loss = evaluation.mean_log_loss(label_col, prediction_col, probability_col)
        aggregates.append(loss.alias("log_loss"))
    quality_exprs = {
        "labelled_rows": evaluation.LABELLED_COUNT_SQL,
        "accuracy_score": evaluation.ACCURACY_SQL,
    }
    aggregated_df = observed_df.groupBy(*monitor.group).agg(*aggregates)
    return aggregated_df.select(
        "*", *aliased_expressions(quality_exprs), *evaluation.averaged_metrics()
    )
