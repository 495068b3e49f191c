from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from holdfast.functions.columns import text_literal
from holdfast.functions.labels import (
    count_columns_equal_to,
    encode_label,
    predicted_class,
)
from holdfast.functions.numeric import (
    finite_or_null,
    finite_or_null_sql,
    percent,
    round_half_up,
)
from holdfast.functions.significance import chi_squared_pvalue, ks_pvalue
from holdfast.plans.features import PRICE_RATIO
from tests.helpers import create_df


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_non_finite_values_become_null(spark):
    df = create_df(
        spark, "x double", [(1.5,), (math.nan,), (math.inf,), (-math.inf,), (None,)]
    )
    actual = df.select(finite_or_null("x"), expr(finite_or_null_sql("x"))).collect()
    assert actual == [(1.5, 1.5)] + [(None, None)] * 4


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    values = [1.005, -1.005, math.nextafter(2.675, 0), 2.67499]
    assert evaluate(spark, *[round_half_up(lit(x), 2) for x in values]) == [
        1.01,
        -1.01,
        2.68,
        2.67,
    ]


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, percent(lit(1), lit(8)), percent(lit(0), lit(0))) == [
        12.5,
        None,
    ]


def test_text_literals_round_trip_through_sql_parser(spark):
    texts = [
        "",
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "\\u0041",
        "%_😀",
    ]
    assert evaluate(spark, *[expr(text_literal(text)) for text in texts]) == texts


def test_flags_and_positive_labels_require_exact_yes_match(spark):
    column_names = list("abcdef")
    row = ("Yes", "No", "No internet service", None, "Yes", "yes")
    df = create_df(spark, ", ".join(f"{name} string" for name in column_names), [row])
    assert df.select(count_columns_equal_to(column_names)).first()[0] == 2
    assert df.select(*map(encode_label, column_names)).first() == (
        1.0,
        0.0,
        0.0,
        None,
        1.0,
        0.0,
    )


def test_probability_at_threshold_predicts_no_churn(spark):
    assert evaluate(spark, *[predicted_class(lit(p)) for p in (0.5, 0.5000001)]) == [
        0.0,
        1.0,
    ]


def test_p_values_match_statistical_tables(spark):
    cases = [
        (3.841458820694124, 1),
        (18.307038053275146, 10),
        (0.0, 0),
        (1e9, 3),
        ("null", 2),
    ]
    columns = [chi_squared_pvalue(str(statistic), str(dof)) for statistic, dof in cases]
    assert evaluate(spark, *columns) == pytest.approx([0.05, 0.05, 1.0, 0.0, None])
    columns = [
        ks_pvalue(statistic, "200", "200")
        for statistic in ("0.13581", "0.01", "1", "null")
    ]
    assert evaluate(spark, *columns) == pytest.approx([0.05, 1.0, 0.0, None], abs=1e-5)


def test_price_ratio_handles_nulls_and_non_positive_tenure(spark):
    cases = [(10.0, 4), (10.0, 0), (10.0, -1), (10.0, None), (None, None), (None, 2)]
    df = create_df(spark, "price double, months bigint", cases)
    result_df = PRICE_RATIO.add_to(df, tenure_months="months", monthly_charges="price")
    assert [row.avg_price_increase for row in result_df.collect()] == [
        2.5,
        0.0,
        0.0,
        0.0,
        0.0,
        None,
    ]


def test_register_replaces_existing_function(spark):
    replace(PRICE_RATIO, body="-1").register(spark)
    PRICE_RATIO.register(spark)
    assert spark.sql("SELECT avg_price_increase(9, 2)").first()[0] == 4.5
