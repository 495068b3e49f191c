"""Decision trees in the registry's node format, evaluated on one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A tree is evaluated split by split if its node indices fit in a uint8 and the batch has enough
# rows per node to amortize the call overhead.
_MAX_SMALL_TREE_NODES = 256
_MIN_ROWS_PER_NODE = 16
# Number of split results cached for reuse across trees. Each uses one byte per row.
_SPLIT_CACHE_SIZE = 1_024


class Node(NamedTuple):
    """A split node if ``input_name`` is set, otherwise a leaf. ``cover`` is its training row count.

    A row goes left if its numeric value is at most ``threshold``, if its categorical value equals
    ``match_level``, or if its value is missing and ``missing_left`` is set.
    """

    input_name: str | None = None
    threshold: float | None = None
    match_level: str | None = None
    missing_left: bool | None = None
    left_at: int | None = None
    right_at: int | None = None
    leaf_value: float | None = None
    cover: int = 1

    @property
    def feature(self) -> tuple[str, str | None]:
        """The split feature: a numeric input or one level of a categorical input."""
        return self.input_name, self.match_level


# The first node is the root; ``left_at`` and ``right_at`` are indices into the same list.
Tree = Sequence[Node]


class PackedTrees:
    """Trees packed for serialization to tasks. Plain tuples pickle much faster than named tuples."""

    def __init__(self, trees: Iterable[Tree]):
        self._trees = [list(map(tuple, tree)) for tree in trees]

    def __iter__(self) -> Iterator[Tree]:
        return (list(map(Node._make, tree)) for tree in self._trees)


def finite_or_nan(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to float64, replacing null and non-finite values with NaN."""
    values = column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, np.nan)


def rebatch(
    batch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``batch_size`` rows, preserving order. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            yield pa.concat_batches(
                [*buffer, batch.slice(0, batch_size - buffered_rows)]
            )
            batch = batch.slice(batch_size - buffered_rows)
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)


class FlatTrees:
    """A tree ensemble stored as flat arrays and traversed one tree level at a time.

    All inputs are encoded as numbers, with categorical values mapped to their level index. A row
    goes left unless its value is below ``low`` or above ``high``, so missing values are encoded as
    NaN to go left or infinity to go right. A leaf's children point to the leaf itself.

    Each traversal step needs several lookups per row. For large batches it is cheaper to evaluate
    each distinct split once over the whole column and select a small tree's leaves from the results.
    """

    def __init__(self, trees: Sequence[Tree]):
        self._readings: dict[tuple[str, bool], int] = {}
        self._levels: dict[str, dict[str, int]] = {}
        self._roots, nodes = [], []
        for tree in trees:
            self._roots.append((root := len(nodes), len(tree), _depth(tree)))
            nodes += [
                self._flatten(node, root, root + offset)
                for offset, node in enumerate(tree)
            ]
        fields = np.array(nodes, float).reshape(-1, 6)
        self._low, self._high, self._values = fields[:, :3].T.copy()
        self._reading = fields[:, 3].astype(np.intp)
        self._children = fields[:, 4:].astype(np.intp).ravel()

    def add_leaves(
        self, totals: np.ndarray, columns: Mapping[str, pa.Array]
    ) -> np.ndarray:
        """Return ``totals`` plus the sum of each row's leaf values across all trees."""
        inputs = np.array(
            [self._read(columns[name], name, left) for name, left in self._readings]
        )
        row_indices = np.arange(len(totals))
        input_offsets = self._reading * len(totals)

        @lru_cache(_SPLIT_CACHE_SIZE)
        def goes_right(input_index: int, low: float, high: float) -> np.ndarray:
            return ((inputs[input_index] < low) | (inputs[input_index] > high)).view(
                np.uint8
            )

        for root, node_count, depth in self._roots:
            if node_count <= min(
                _MAX_SMALL_TREE_NODES, len(totals) // _MIN_ROWS_PER_NODE
            ):
                totals = totals + self._values[root:].take(
                    self._leaves(root, root, goes_right)
                )
                continue
            node = root
            for _ in range(depth):
                values = inputs.take(row_indices + input_offsets.take(node))
                right_mask = (values < self._low.take(node)) | (
                    values > self._high.take(node)
                )
                node = self._children.take(2 * node + right_mask)
            totals = totals + self._values.take(node)
        return totals

    def _leaves(self, root: int, node: int, goes_right: Callable) -> np.ndarray:
        """Return the index, relative to ``root``, of the leaf each row reaches from ``node``."""
        children = self._children[2 * node : 2 * node + 2].tolist()
        if children[0] == node:
            return np.array(node - root, np.uint8)
        left_leaves, right_leaves = (
            self._leaves(root, child, goes_right) for child in children
        )
        right_mask = goes_right(
            self._reading.item(node), self._low.item(node), self._high.item(node)
        )
        # uint8 arithmetic wraps around, so this also works when the right leaf has the lower index.
        return left_leaves + right_mask * np.subtract(right_leaves, left_leaves)

    def _flatten(self, node: Node, root: int, node_index: int) -> tuple:
        if node.input_name is None:
            return 0, 0, node.leaf_value, 0, node_index, node_index
        input_key = node.input_name, bool(node.missing_left)
        low, high = -np.inf, node.threshold
        if node.match_level is not None:
            levels = self._levels.setdefault(node.input_name, {})
            low = high = levels.setdefault(node.match_level, len(levels))
        input_index = self._readings.setdefault(input_key, len(self._readings))
        return low, high, 0, input_index, root + node.left_at, root + node.right_at

    def _read(self, column: pa.Array, name: str, missing_left: bool) -> np.ndarray:
        if name in self._levels:
            level_indices = pc.index_in(
                column, pa.array(list(self._levels[name]), column.type)
            )
            column = pc.if_else(column.is_valid(), level_indices.fill_null(-1), None)
        values = finite_or_nan(column)
        return values if missing_left else np.where(np.isnan(values), np.inf, values)


def _depth(tree: Tree) -> int:
    depth, level = 0, [tree[0]]
    while level := [
        tree[child] for n in level if n.input_name for child in (n.left_at, n.right_at)
    ]:
        depth += 1
    return depth


class InputBatch:
    """A batch of model inputs that caches the result of each distinct split condition."""

    def __init__(self, columns: Mapping[str, pa.Array]):
        self.size = len(next(iter(columns.values())))
        self._columns = columns
        self._numbers: dict[str, np.ndarray] = {}
        self._tests: dict[tuple, np.ndarray] = {}

    def goes_left(self, split: Node) -> np.ndarray:
        condition = split[:4]
        if condition not in self._tests:
            self._tests[condition] = self._evaluate(*condition)
        return self._tests[condition]

    def _evaluate(
        self,
        name: str,
        threshold: float | None,
        level: str | None,
        missing_left: bool | None,
    ) -> np.ndarray:
        if level is not None:
            matches = pc.equal(self._columns[name], level).fill_null(bool(missing_left))
            return matches.to_numpy(zero_copy_only=False)
        if name not in self._numbers:
            self._numbers[name] = finite_or_nan(self._columns[name])
        values = self._numbers[name]
        return ~(values > threshold) if missing_left else values <= threshold
