from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from holdfast.models import explain
from holdfast.models.classifiers import TreeEnsemble
from holdfast.models.encoder import slot_name
from holdfast.models.registry import ModelRegistry
from holdfast.models.trees import Node, Tree
from holdfast.plans import explanation, features_sql, scoring_sql
from tests.helpers import assert_same_rows, create_df, query_duckdb


def is_missing(value) -> bool:
    return value is None or (isinstance(value, float) and not math.isfinite(value))


def goes_left(node: Node, row: dict) -> bool:
    value = row[node.input_name]
    if is_missing(value):
        return node.missing_left
    return (
        value <= node.threshold
        if node.match_level is None
        else value == node.match_level
    )


def subtree_expected_values(
    tree: Tree, node_index: int, rows: list[dict], in_subset: dict
) -> np.ndarray:
    """Return a subtree's expected value per subset of known features (axis 0) and row (axis 1)."""
    node = tree[node_index]
    if node.input_name is None:
        return np.full((1, 1), node.leaf_value)
    left_cover_ratio = tree[node.left_at].cover / node.cover
    left_weight = np.where(
        in_subset[node.feature][:, None],
        [goes_left(node, row) for row in rows],
        left_cover_ratio,
    )
    left_values = subtree_expected_values(tree, node.left_at, rows, in_subset)
    return left_weight * left_values + (1 - left_weight) * subtree_expected_values(
        tree, node.right_at, rows, in_subset
    )


def brute_force_shapley_values(
    model: TreeEnsemble, rows: list[dict]
) -> tuple[float, dict]:
    """Compute the base value and per-feature Shapley values by enumerating all feature subsets."""
    base_value = model.base_margin
    shapley_values = defaultdict(float)
    for tree in model.trees:
        features = list({node.feature for node in tree if node.input_name})
        subsets = np.arange(2 ** len(features))
        in_subset = {
            feature: (subsets >> bit) & 1 == 1 for bit, feature in enumerate(features)
        }
        subset_values = subtree_expected_values(tree, 0, rows, in_subset)
        base_value += subset_values[0, 0]
        subset_counts = np.array(
            [math.comb(len(features) - 1, size) for size in range(len(features))]
        )
        for bit, feature in enumerate(features):
            without_feature = subsets[~in_subset[feature]]
            weights = 1 / (
                len(features) * subset_counts[np.bitwise_count(without_feature)]
            )
            shapley_values[feature] += weights @ (
                subset_values[without_feature | 1 << bit]
                - subset_values[without_feature]
            )
    return float(base_value), shapley_values


@pytest.fixture(scope="module")
def champion(spark, awkward_dir):
    return ModelRegistry.open(spark, awkward_dir).load("churn_risk").model


@pytest.fixture(scope="module")
def explained(champion, awkward_dir):
    rows = query_duckdb(
        awkward_dir, f"FROM ({features_sql.TRAINING_SET_LOOKUP}) WHERE split = 'val'"
    )
    return rows, *brute_force_shapley_values(champion, rows)


def test_attributions_are_exact_shapley_values(spark, awkward_dir, explained):
    rows, base_value, shapley_values = explained
    expected = [
        {
            "customer_id": row["customer_id"],
            "feature_name": slot_name(*feature),
            "attribution": float(value),
            "base_value": base_value,
        }
        for feature, attributions in shapley_values.items()
        for row, value in zip(rows, attributions)
    ]
    assert_same_rows(explanation.shapley_attributions(spark, awkward_dir), expected)


def test_feature_importance_aggregates_attributions(spark, awkward_dir, explained):
    rows, _, shapley_values = explained
    expected = []
    ranked_features = sorted(
        shapley_values.items(), key=lambda item: -np.abs(item[1]).mean()
    )
    for rank, ((name, level), attributions) in enumerate(ranked_features, 1):
        inputs = [row[name] if level is None else row[name] == level for row in rows]
        pairs = [
            (x, value) for x, value in zip(inputs, attributions) if not is_missing(x)
        ]
        expected.append(
            {
                "feature_name": slot_name(name, level),
                "mean_abs_attribution": float(np.abs(attributions).mean()),
                "importance_rank": rank,
                "value_covariance": float(
                    np.cov(np.array(pairs, float).T, bias=True)[0, 1]
                ),
            }
        )
    assert_same_rows(explanation.feature_importance(spark, awkward_dir), expected)


def test_reasons_are_the_three_largest_positive_contributions(
    spark, awkward_dir, champion
):
    rows = query_duckdb(
        awkward_dir, f"FROM ({scoring_sql.BATCH_INFERENCE}) WHERE prediction = 1"
    )
    contributions_by_input = defaultdict(float)
    for (name, _), attributions in brute_force_shapley_values(champion, rows)[
        1
    ].items():
        contributions_by_input[name] += attributions
    expected = []
    for i, row in enumerate(rows):
        ranked_reasons = sorted(
            (-float(c[i]), name)
            for name, c in contributions_by_input.items()
            if c[i] > 0
        )
        expected += [
            {
                "customer_id": row["customer_id"],
                "reason_rank": rank,
                "input_name": name,
                "contribution": -negated_contribution,
                "churn_probability": row["churn_probability"],
            }
            for rank, (negated_contribution, name) in enumerate(ranked_reasons[:3], 1)
        ]
    assert_same_rows(explanation.top_churn_reasons(spark, awkward_dir), expected)


def test_model_without_splits_has_constant_score_and_no_reasons(spark):
    model = TreeEnsemble(0.25, [[Node(leaf_value=-0.25, cover=9)]], {"x": "double"})
    df = create_df(spark, "x double", [(1.0,), (None,)])
    assert [row.churn_probability for row in model.score(df).collect()] == [0.5, 0.5]
    assert explain.feature_attributions(df, model).count() == 0
    assert explain.top_reasons(df, model, 3).count() == 0
