"""Explain tree ensemble predictions using exact Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    covar_pop,
    desc,
    expr,
    inline,
    posexplode,
    row_number,
    sort_array,
)

from holdfast.functions.columns import quoted, text_literal
from holdfast.functions.numeric import finite_or_null_sql
from holdfast.models.classifiers import TreeEnsemble
from holdfast.models.encoder import slot_name


def feature_attributions(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Explode each row by split feature, adding ``feature_name``, ``feature_value`` and ``attribution``.

    ``feature_value`` is the input value for numeric features and a 0/1 indicator for categorical levels.
    """
    features = model.features
    name_exprs = [text_literal(slot_name(*feature)) for feature in features]
    value_exprs = [
        (
            finite_or_null_sql(name)
            if level is None
            else f"double({quoted(name)} <=> {text_literal(level)})"
        )
        for name, level in features
    ]
    array_cols = {
        "feature_name": expr(f"array({', '.join(name_exprs)})").cast("array<string>"),
        "feature_value": expr(f"array({', '.join(value_exprs)})").cast("array<double>"),
        "attribution": model.attributions(features),
    }
    return df.withColumns(array_cols).select(
        *df.columns, inline(arrays_zip(*array_cols))
    )


def feature_importances(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Rank features by mean absolute attribution.

    ``value_covariance`` is positive when higher feature values increase the score.
    """
    summary_df = (
        feature_attributions(df, model)
        .groupBy("feature_name")
        .agg(
            avg(F.abs("attribution")).alias("mean_abs_attribution"),
            covar_pop("feature_value", "attribution").alias("value_covariance"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank = row_number().over(
        Window.orderBy(desc("mean_abs_attribution"), "feature_name")
    )
    return summary_df.select(
        "feature_name",
        "mean_abs_attribution",
        rank.alias("importance_rank"),
        "value_covariance",
    )


def top_reasons(df: DataFrame, model: TreeEnsemble, top_n: int) -> DataFrame:
    """Explode each row into at most ``top_n`` inputs with the largest positive contributions.

    A categorical input's ``contribution`` is summed over its levels. Inputs are ranked within each row.
    """
    terms_by_input: dict[str, list[str]] = {name: ["0D"] for name in model.signature}
    for index, (name, _) in enumerate(model.features):
        terms_by_input[name].append(f"_attributions[{index}]")
    structs_sql = ", ".join(
        f"struct(-({' + '.join(terms)}) AS relief, {text_literal(name)} AS input_name)"
        for name, terms in terms_by_input.items()
    )
    top_inputs = F.slice(sort_array(expr(f"array({structs_sql})")), 1, top_n)
    return (
        df.withColumn("_attributions", model.attributions(model.features))
        .select(*df.columns, posexplode(top_inputs).alias("_position", "_reason"))
        .filter("_reason.relief < 0")
        .select(
            *df.columns,
            expr("_position + 1 AS reason_rank"),
            "_reason.input_name",
            expr("-_reason.relief AS contribution"),
        )
    )
