"""Exact path-dependent Shapley values of a tree (Lundberg et al. 2020) for a batch of rows.

A leaf's weight for a feature coalition is a product with one factor per feature on its path: an
indicator that the row follows the path if the feature is in the coalition, otherwise the fraction
of training rows that did. The Shapley value of this product is the integral of a low-degree
polynomial (Owen 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

from holdfast.models.trees import InputBatch, Tree

# Maps each feature on a root-to-leaf path to the fraction of training rows that satisfy its split
# conditions and a mask of the batch rows that do.
_Path = dict[int, tuple[float, np.ndarray]]


def expected_value(tree: Tree) -> float:
    """Return the cover-weighted mean leaf value, which is the output when no feature is known."""
    leaves = (node for node in tree if node.input_name is None)
    return sum(leaf.leaf_value * leaf.cover for leaf in leaves) / tree[0].cover


def attribute(
    trees: Iterable[Tree], feature_indices: Mapping[tuple, int], batch: InputBatch
) -> np.ndarray:
    """Compute a (rows, features) matrix of Shapley values, with columns given by ``feature_indices``."""
    shapley_values = np.zeros((len(feature_indices), batch.size))
    quadrature: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for tree in trees:
        for leaf_value, path in _leaf_paths(tree, 0, {}, feature_indices, batch):
            depth = len(path)
            if depth not in quadrature:
                quadrature[depth] = np.polynomial.legendre.leggauss((depth + 1) // 2)
            fractions, masks = zip(*path.values())
            patterns, pattern_indices = _build_pass_patterns(masks, batch.size)
            contribs = leaf_value * _unit_leaf_shapley_values(
                patterns, np.array(fractions), *quadrature[depth]
            )
            for feature_index, pattern_contribs in zip(path, contribs):
                shapley_values[feature_index] += pattern_contribs.take(pattern_indices)
    return shapley_values.T


def _leaf_paths(
    tree: Tree,
    node_index: int,
    path: _Path,
    feature_indices: Mapping[tuple, int],
    batch: InputBatch,
) -> Iterator[tuple[float, _Path]]:
    node = tree[node_index]
    if node.input_name is None:
        if path:
            yield node.leaf_value, path
        return
    feature_index = feature_indices[node.feature]
    left_mask = batch.goes_left(node)
    fraction, path_mask = path.get(feature_index, (1.0, True))
    for child, child_mask in ((node.left_at, left_mask), (node.right_at, ~left_mask)):
        path_entry = (fraction * tree[child].cover / node.cover, path_mask & child_mask)
        yield from _leaf_paths(
            tree, child, {**path, feature_index: path_entry}, feature_indices, batch
        )


def _build_pass_patterns(
    masks: Sequence[np.ndarray], num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one pass/fail pattern per column, and each row's column index.

    Enumerates all possible patterns unless they outnumber the rows, in which case each row gets
    its own column.
    """
    depth = len(masks)
    if 2**depth > num_rows:
        return np.array(masks), np.arange(num_rows)
    code_type = np.min_scalar_type(2**depth - 1).type
    codes = sum(mask * code_type(1 << bit) for bit, mask in enumerate(masks))
    return (np.arange(2**depth) >> np.arange(depth)[:, None]) & 1, codes.astype(np.intp)


def _unit_leaf_shapley_values(
    patterns: np.ndarray,
    fractions: np.ndarray,
    quad_nodes: np.ndarray,
    quad_weights: np.ndarray,
) -> np.ndarray:
    """Compute the Shapley value of each feature under each pattern for a leaf with value 1."""
    deltas = patterns - fractions[:, None]
    factors = fractions[:, None, None] + deltas[:, :, None] * (quad_nodes + 1) / 2
    leave_one_out_products = factors.prod(axis=0) / factors
    return deltas * (leave_one_out_products * quad_weights).sum(axis=2) / 2
