"""Tests that splitting large groups and hot keys reduces skew without changing results."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from holdfast.operators import skew
from holdfast.operators.ordering import RANGE_COL, RangePartitionedOrdering, rank_rows
from holdfast.operators.quantiles import exact_quantiles
from tests.helpers import (
    assert_same_rows,
    create_df,
    largest_partition_fraction,
    get_query_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture(scope="module")
def records():
    """Generate records with tied and null sort keys across a large, a small and a null group."""
    rng = random.Random(1)
    groups = ["big"] * 6 + [None, "small"]
    values = [None, *range(80)]
    return [
        (
            i,
            rng.choice(groups),
            rng.choice("xy"),
            rng.choice(values),
            rng.randint(-3, 9),
        )
        for i in range(500)
    ]


@pytest.fixture
def rows(spark, records):
    return create_df(spark, "id int, g string, side string, v int, n bigint", records)


def place(record):
    return -math.inf if record[3] is None else record[3]


def test_running_aggregates_match_brute_force(rows, records, small_tasks):
    ordering = RangePartitionedOrdering.balanced(rows, ["g"], ["v"])
    assert ordering.most_ranges > 5
    sums = {row.id: row for row in ordering.running_sums(rows, n=["side"]).collect()}
    maxima = dict(
        ordering.running_max(rows, "n", "best").select("id", "best").collect()
    )
    ranks = dict(ordering.rank(rows, "rank").select("id", "rank").collect())
    assert len(sums) == len(records)
    for record in records:
        group = [other for other in records if other[1] == record[1]]
        subgroup = [other for other in group if other[2] == record[2]]
        actual = sums[record[0]]
        assert actual.n_before == sum(
            other[4] for other in subgroup if place(other) < place(record)
        )
        assert actual.n_through == sum(
            other[4] for other in subgroup if place(other) <= place(record)
        )
        assert actual.n_total == sum(other[4] for other in subgroup)
        assert maxima[record[0]] == max(
            other[4] for other in group if place(other) <= place(record)
        )
        assert ranks[record[0]] == 1 + sum(
            place(other) < place(record) for other in group
        )


def test_range_sizes_stay_bounded_for_skewed_values(spark):
    df = spark.range(60_000).selectExpr("id % 3 = 0 AS g", "1 - pow(id + 1, -2) AS v")
    with session_settings(spark, {skew.ROWS_PER_TASK: "2000"}):
        ordering = RangePartitionedOrdering.balanced(df, ["g"], ["v"])
    range_sizes_df = ordering.with_range(df).groupBy("g", RANGE_COL).count()
    assert range_sizes_df.agg(F.max("count")).first()[0] < 3 * 2000


def test_global_ranks_by_mixed_keys(rows, records, small_tasks):
    ranked_df = rank_rows(rows, "rank", -col("n"), col("side"))
    keys = [(-record[4], record[2]) for record in records]
    expected = {i: 1 + sum(other < key for other in keys) for i, key in enumerate(keys)}
    assert dict(ranked_df.select("id", "rank").collect()) == expected


def test_exact_quantiles_are_order_statistics(rows, records, small_tasks):
    quantiles_df = exact_quantiles(
        rows.withColumn("none", lit(math.nan)), ["g"], ["v", "none"], 7
    )
    actual = {row[:2]: row[2:] for row in quantiles_df.collect()}
    for group in ("big", None, "small"):
        values = sorted(r[3] for r in records if r[1] == group and r[3] is not None)
        expected = [values[math.ceil(k * len(values) / 7) - 1] for k in range(1, 7)]
        assert actual[group, "v"] == (len(values), expected)
        assert actual[group, "none"] == (0, None)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_duplicate_rows_of_hot_key(spark, how):
    skewed_key_expr = "CASE id % 4 WHEN 0 THEN null WHEN 3 THEN id ELSE 7 END AS k"
    fact_df = spark.range(0, 16_000, numPartitions=16).selectExpr(skewed_key_expr)
    dimension_df = spark.range(5_000).selectExpr("id AS k", "-id AS detail")
    shuffle_settings = {
        skew.ROWS_PER_TASK: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_settings):
        joined_df = skew.salted_join(fact_df, dimension_df, "k", how)
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert_same_rows(joined_df, collect_rows(fact_df.join(dimension_df, "k", how)))
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_only_small_summaries_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for size, expected in ((10, True), (11, False)):
            joined_df = spark.range(99).join(
                skew.broadcast_if_small(spark.range(size)), "id"
            )
            assert ("Broadcast" in get_query_plan(joined_df)) == expected


@pytest.fixture
def shuffled_in_small_loads(spark):
    settings = {
        skew.ROWS_PER_TASK: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_summary_distributes_hot_key_when_too_large_to_broadcast(
    spark, shuffled_in_small_loads, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    key_exprs = "nullif(n % 3, 0) AS model", "n div 3 AS name"
    skewed_df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        "if(id % 5 > 0, 0, id % 99) AS n"
    )
    fact_df = skewed_df.selectExpr(*key_exprs)
    summary_df = (
        spark.range(100)
        .selectExpr("id div 2 AS n", "id")
        .selectExpr(*key_exprs, "id AS day")
    )
    joined_df = skew.join_summary(fact_df, summary_df, ["model", "name"], how)
    assert_same_rows(
        joined_df,
        collect_rows(skew.null_safe_join(fact_df, summary_df, ["model", "name"], how)),
    )
    assert largest_partition_fraction(
        joined_df
    ) < 0.5 and "Broadcast" not in get_query_plan(joined_df)


def test_filter_duplicate_keys_drops_unique_keys_in_one_balanced_shuffle(
    spark, shuffled_in_small_loads
):
    key_expr = (
        "CASE WHEN id < 6000 THEN null WHEN id < 7000 THEN id div 2 ELSE id END AS k"
    )
    duplicates_df = skew.filter_duplicate_keys(
        spark.range(9_000).selectExpr("id", key_expr), "k", "id"
    )
    assert sorted(row.id for row in duplicates_df.collect()) == list(range(7_000))
    assert (
        largest_partition_fraction(duplicates_df) < 0.5
        and get_query_plan(duplicates_df).count("hashpartitioning") == 1
    )
