"""Suffix array construction over the word ids in one task's partition of the corpus."""

from __future__ import annotations

import numpy as np

from holdfast.llm import ragged


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, which holds the rank of each suffix.

    The last symbol must be unique. Uses prefix doubling, re-sorting only the suffixes that are
    still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    keys = symbols.astype(np.int64) * (int(symbols.max()) + 1) + np.append(
        symbols[1:], 0
    )
    prefix_length = 2
    while len(positions):
        keys, sort_idx = _sort_with_indices(keys)
        suffixes = suffixes[sort_idx]
        is_group_start = ragged.run_start_mask(keys)
        group_ranks = np.maximum.accumulate(positions * is_group_start)
        suffix_array[positions], rank[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array, rank


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices, bit-packing them for speed when they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        sort_idx = np.argsort(keys)
        return keys[sort_idx], sort_idx
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
