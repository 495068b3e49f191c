"""An FM-index over word ids for batched phrase search (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from holdfast.llm import ragged
from holdfast.llm.suffixes import build_suffix_array

SUFFIX_SAMPLE_INTERVAL = 8


class BitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = ragged.lengths_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            == 1
        )


class WaveletTree:
    """A wavelet tree in matrix layout (Claude and Navarro, 2012), with one bit vector per level.

    Levels partition on the least significant bit first, so symbols end up stably sorted. A
    traversal's final position is therefore the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << bit) != 0
            zero_symbols = symbols.compress(~is_one)
            self._levels.append((BitVector(is_one), len(zero_symbols)))
            symbols = np.concatenate([zero_symbols, symbols.compress(is_one)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for bit, (bit_vector, num_zeros) in enumerate(self._levels):
            is_one = (
                bit_vector.get(positions)
                if symbols is None
                else symbols & (1 << bit) != 0
            )
            ones_before = bit_vector.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A phrase search index over a symbol sequence that ends with a unique 0 sentinel.

    Stores the Burrows-Wheeler transform as a wavelet tree, and samples the suffix array every
    ``SUFFIX_SAMPLE_INTERVAL`` text positions.
    """

    def __init__(self, symbols: np.ndarray):
        suffix_array, _ = build_suffix_array(symbols)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find each phrase's suffix array range by backward search, as two rows: start and stop.

        Phrase ``i`` is the ``lengths[i]`` symbols before ``ends[i]``. If absent, its range is empty.
        """
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        active = np.arange(len(ends))
        for depth in range(1, int(lengths.max(initial=0)) + 1):
            active = active[
                (lengths[active] >= depth) & (bounds[0, active] < bounds[1, active])
            ]
            query_symbols = symbols[ends[active] - depth]
            in_alphabet = (query_symbols >= 0) & (query_symbols <= self._largest)
            bounds[:, active[~in_alphabet]], active = 0, active[in_alphabet]
            bounds[:, active] = self._transform.sorted_rank(
                bounds[:, active], query_symbols[in_alphabet]
            )
        return bounds

    def locate(self, ranks: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix rank by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(ranks), np.int64)
        pending = np.arange(len(ranks))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(ranks)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(ranks[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            ranks = self._transform.sorted_rank(ranks[~is_sampled])
        return positions
