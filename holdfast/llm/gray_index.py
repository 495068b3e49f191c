"""A Gray-order hierarchical index for Hamming search (after Tang et al., 2015).

Neighbours in Gray order differ in few bits, so consecutive fingerprints have many bits in common.
Each node stores only the common bits that its parent does not. A search accumulates the Hamming
distance as it descends and prunes a subtree as soon as the maximum distance is exceeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm import ragged

FANOUT = 4
_MAX_FRONTIER = 1 << 17


class _TreeLevel(NamedTuple):
    """The bit mask, bit values, first leaf index and child offsets of each node in one level."""

    mask: np.ndarray
    pattern: np.ndarray
    first_leaf: np.ndarray
    children: np.ndarray | None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index with one tree per bucket of unsigned 64-bit fingerprints.

    ``leaves`` holds the fingerprints sorted by bucket and Gray rank.
    """

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.leaves = fingerprints[order]
        self._tree = np.cumsum(ragged.run_start_mask(buckets[order])) - 1
        self._levels = []
        level = _TreeLevel(
            ~np.zeros_like(self.leaves), self.leaves, np.arange(len(order)), None
        )
        nodes_per_tree = np.bincount(self._tree)
        while nodes_per_tree.max(initial=0) > 1:
            first_child = np.flatnonzero(
                ragged.concat_ranges(0, nodes_per_tree) % FANOUT == 0
            )
            common_ones = np.bitwise_and.reduceat(
                level.pattern & level.mask, first_child
            )
            common_zeros = np.bitwise_and.reduceat(
                ~level.pattern & level.mask, first_child
            )
            child_offsets = np.append(first_child, len(level.mask))
            parent_mask = np.repeat(common_ones | common_zeros, np.diff(child_offsets))
            self._levels.append(level._replace(mask=level.mask & ~parent_mask))
            level = _TreeLevel(
                common_ones | common_zeros,
                common_ones,
                level.first_leaf[first_child],
                child_offsets,
            )
            nodes_per_tree = -(-nodes_per_tree // FANOUT)
        self._levels.append(level)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of same-bucket pairs within ``max_distance``, as indices into ``leaves``."""
        leaf_idx = np.arange(len(self.leaves))
        stack = [
            (
                len(self._levels) - 1,
                leaf_idx,
                self._tree,
                np.zeros(len(leaf_idx), np.uint8),
            )
        ]
        while stack:
            height, query, node, distance = stack.pop()
            if len(query) > _MAX_FRONTIER:
                halves = (np.array_split(array, 2) for array in (query, node, distance))
                stack += [(height, *half) for half in zip(*halves)]
                continue
            level = self._levels[height]
            diff_bits = (self.leaves[query] ^ level.pattern[node]) & level.mask[node]
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (level.first_leaf[node] < query)
            query, node, distance = (
                query[is_candidate],
                node[is_candidate],
                distance[is_candidate],
            )
            if level.children is None:
                yield query, node
            else:
                child_counts = level.children[node + 1] - level.children[node]
                child_nodes = ragged.concat_ranges(level.children[node], child_counts)
                stack.append(
                    (
                        height - 1,
                        query.repeat(child_counts),
                        child_nodes,
                        distance.repeat(child_counts),
                    )
                )
