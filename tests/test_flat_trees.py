"""Test that leaf sums are independent of batch size and that large batches cache split results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.models.trees import FlatTrees, Node, Tree
from tests.test_explanation import goes_left

SIZE = 4_200
SPLIT_NODES = [
    Node(*condition, missing_left)
    for condition in (
        ("x", -1.0, None),
        ("x", 0.5, None),
        ("plan", None, "a"),
        ("plan", None, "b"),
    )
    for missing_left in (False, True)
]


def random_tree(num_splits: int) -> Tree:
    """Build a randomly shaped tree with the root first and the other nodes in random order."""
    rng = np.random.default_rng(num_splits)
    nodes = [Node(leaf_value=value) for value in rng.normal(size=2 * num_splits + 1)]
    leaves = [0]
    for left, right in (1 + rng.permutation(2 * num_splits)).reshape(-1, 2).tolist():
        split_node = SPLIT_NODES[rng.integers(len(SPLIT_NODES))]
        parent = leaves.pop(rng.integers(len(leaves)))
        nodes[parent] = split_node._replace(left_at=left, right_at=right)
        leaves += [left, right]
    return nodes


def leaf_value(tree: Tree, row: dict) -> float:
    node = tree[0]
    while node.input_name:
        node = tree[node.left_at if goes_left(node, row) else node.right_at]
    return node.leaf_value


@pytest.fixture(scope="module")
def columns() -> dict[str, pa.Array]:
    rng = np.random.default_rng(0)
    values_by_column = {
        "x": [None, np.nan, np.inf, -np.inf, -2.0, -1.0, 0.0, 0.5, 3.0],
        "plan": [None, "a", "b", "unseen"],
    }
    return {
        name: pa.array(rng.choice(values, SIZE).tolist())
        for name, values in values_by_column.items()
    }


@pytest.mark.parametrize("size", [1, 500, SIZE])
def test_leaf_sums_match_row_by_row_traversal(columns, size):
    trees = [random_tree(num_splits) for num_splits in (0, 1, 14, 127, 128, 5)]
    batch = {name: column[:size] for name, column in columns.items()}
    rows = pa.table(batch).to_pylist()
    expected = np.ones(size)
    for tree in trees:
        expected += [leaf_value(tree, row) for row in rows]
    np.testing.assert_array_equal(
        FlatTrees(trees).add_leaves(np.ones(size), batch), expected
    )


def test_large_batch_evaluates_each_distinct_split_once(columns, monkeypatch):
    split_evaluators = []
    original_leaves = FlatTrees._leaves

    def spy_leaves(*args):
        split_evaluators.append(args[-1])
        return original_leaves(*args)

    monkeypatch.setattr(FlatTrees, "_leaves", spy_leaves)
    FlatTrees([random_tree(num_splits) for num_splits in range(20)]).add_leaves(
        np.zeros(SIZE), columns
    )
    (shared_evaluator,) = set(split_evaluators)
    assert shared_evaluator.cache_info()[:2] == (
        sum(range(20)) - len(SPLIT_NODES),
        len(SPLIT_NODES),
    )
