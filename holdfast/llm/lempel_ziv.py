"""Relative Lempel-Ziv parsing of passages against a reference block (Kuruppu et al., 2010)."""

from __future__ import annotations

import numpy as np

from holdfast.llm import ragged
from holdfast.llm.suffixes import build_suffix_array


class ReferenceBlock:
    """Passages of word ids indexed by one suffix array, each parsed against the rest of the block.

    Every passage is followed by a unique separator, so no match extends past its end. Passage ``p``
    occupies positions ``starts[p]`` (inclusive) to ``stops[p]`` (exclusive).
    """

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray):
        passage_ids = np.arange(len(offsets) - 1)
        self.starts = offsets[:-1] + passage_ids
        self.stops = offsets[1:] + passage_ids
        self._symbols = np.insert(word_ids + len(passage_ids), offsets[1:], passage_ids)
        suffix_array, self._rank = build_suffix_array(self._symbols)
        # A separator matches nothing, so it serves as a sentinel neighbour after the last suffix.
        self._order = np.append(suffix_array, len(suffix_array) - 1)

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        return np.maximum(
            self.shared_with_neighbour(positions, -1),
            self.shared_with_neighbour(positions, 1),
        )

    def shared_with_neighbour(
        self, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the longest common prefix length with the previous (-1) or next (1) sorted suffix."""
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        neighbours = self._order[self._rank[positions] + direction]
        while len(active):
            match_idx = np.flatnonzero(
                self._symbols[positions] == self._symbols[neighbours]
            )
            active = active[match_idx]
            positions = positions[match_idx] + 1
            neighbours = neighbours[match_idx] + 1
            lengths[active] += 1
        return lengths

    def greedy_factors(self, min_words: int = 1) -> np.ndarray:
        """Greedily factorize each passage while at least ``min_words`` words remain.

        Returns three rows: the passage, start and stop of each factor. A factor is the longest
        match starting where the previous factor ended, or a single word if there is no match.
        """
        factors = [np.zeros((3, 0), np.int64)]
        passage_ids = np.arange(len(self.starts))
        positions = self.starts
        while (is_active := self.stops[passage_ids] - positions >= min_words).any():
            passage_ids = passage_ids[is_active]
            positions = positions[is_active]
            stops = positions + np.maximum(self.longest_matches(positions), 1)
            factors.append(np.stack([passage_ids, positions, stops]))
            positions = stops
        return np.hstack(factors)

    def duplicate_spans(
        self, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage, start and stop of spans covered by matches of at least ``min_words``.

        Sufficiently long factors qualify directly. Any other match starts inside a factor and
        crosses its end, so the positions just before each factor boundary are also checked.
        """
        passage_ids, starts, stops = factors = self.greedy_factors(min_words)
        probe_starts = np.maximum(starts + 1, stops - min_words + 1)
        probe_counts = np.maximum(
            np.minimum(stops, self.stops[passage_ids] - min_words + 1) - probe_starts, 0
        )
        positions = ragged.concat_ranges(probe_starts, probe_counts)
        boundary_matches = np.stack(
            [
                passage_ids.repeat(probe_counts),
                positions,
                positions + self.longest_matches(positions),
            ]
        )
        matches = np.hstack([factors, boundary_matches])
        return ragged.merge_spans(*matches[:, matches[2] - matches[1] >= min_words])
