from __future__ import annotations

import math
from collections import Counter

from holdfast.operators.sampling import sample_weighted_keys
from holdfast.operators.skew import ROWS_PER_TASK
from holdfast.plans import datasets
from holdfast.sources.inputs import read_table
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    session_settings,
    copy_with_shuffled_table,
)


def assert_binomial(count: int, trials: int, probability: float) -> None:
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= 4 * stddev + 1


def test_splits_match_ratios_and_are_deterministic_per_customer(spark, data_dir):
    labels = datasets.split_assignment(spark, data_dir).collect()
    for churn in ("Yes", "No"):
        split_counts = Counter(label.split for label in labels if label.churn == churn)
        for split, fraction in datasets.SPLIT_SHARES.items():
            assert_binomial(split_counts[split], split_counts.total(), fraction)
    subset_df = (
        read_table(spark, data_dir, "customers").filter("age > 50").repartition(5)
    )
    assert set(datasets.label_table(subset_df).collect()) <= set(labels)


def test_weighted_sample_is_multinomial_and_independent_of_data_layout(
    spark, data_dir, tmp_path
):
    sample = collect_rows(datasets.weighted_customer_sample(spark, data_dir))
    num_draws = 3 * len(sample)
    total_weight = sum(row["weight"] for row in sample)
    assert sum(row["times_drawn"] for row in sample) == num_draws
    churner_draws = [row["times_drawn"] for row in sample if row["weight"] == 3]
    assert_binomial(
        sum(churner_draws), num_draws, 3 * len(churner_draws) / total_weight
    )
    expected_unsampled = sum(
        (1 - row["weight"] / total_weight) ** num_draws for row in sample
    )
    assert abs(
        sum(row["times_drawn"] == 0 for row in sample) - expected_unsampled
    ) < math.sqrt(num_draws)

    shuffled_dir = copy_with_shuffled_table(data_dir, tmp_path, "customers", 3)
    with session_settings(spark, {ROWS_PER_TASK: "300"}):
        assert_same_rows(datasets.weighted_customer_sample(spark, shuffled_dir), sample)


def test_keys_with_zero_or_null_weight_are_never_sampled(spark):
    df = create_df(
        spark,
        "k string, w int",
        [("huge", 900), ("small", 100), ("no", 0), ("x", None)],
    )
    draw_counts = Counter(
        row.k for row in sample_weighted_keys(df, "k", "w", 500).collect()
    )
    assert set(draw_counts) == {"huge", "small"}
    assert_binomial(draw_counts["small"], 2_000, 0.1)
    assert sample_weighted_keys(df.filter("w = 0"), "k", "w", 3).count() == 0
