"""Batched Viterbi decoding of variable-length sequences."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from holdfast.llm import ragged

UNKNOWN = -1

# Maps path scores of shape (sequence, label) to each label's best incoming score and backpointer.
TransitionStep = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def decode_paths(
    scores: np.ndarray, lengths: np.ndarray, step: TransitionStep
) -> np.ndarray:
    """Return the Viterbi label for each row of ``scores``, which concatenates the sequences.

    ``lengths`` gives each sequence's length. Sequences are sorted longest first and decoded in
    lockstep, so the active ones always form a prefix.
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    starts = ragged.lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    row_order = starts[ragged.concat_ranges(0, active_counts)] + ragged.parent_indices(
        active_counts
    )
    path_scores = scores.take(row_order, axis=0)
    backpointers = np.empty(path_scores.shape, np.int16)
    counts, offset = active_counts.tolist(), 0
    for prev_count, count in pairwise(counts):
        incoming_scores, prev_labels = step(path_scores[offset : offset + count])
        offset += prev_count
        path_scores[offset : offset + count] += incoming_scores
        backpointers[offset : offset + count] = prev_labels

    labels = path_scores.argmax(axis=1)
    row_indices = np.arange(len(path_scores))
    for count, prev_count in pairwise(reversed(counts)):
        current = slice(offset, offset + count)
        offset -= prev_count
        labels[offset : offset + count] = backpointers[
            row_indices[current], labels[current]
        ]
    paths = np.empty_like(labels)
    paths[row_order] = labels
    return paths


def decode_unknown_labels(
    known_labels: np.ndarray,
    scores: np.ndarray,
    lengths: np.ndarray,
    step: TransitionStep,
) -> np.ndarray:
    """Fill in the ``UNKNOWN`` labels with ``decode_paths``; ``scores`` has one row for each of them.

    Known labels split the sequences into independent segments, so only unknown positions and their
    neighbours are decoded, and a very long sequence takes no more steps than its longest segment.
    """
    is_unknown = known_labels == UNKNOWN
    decode_mask = is_unknown.copy()
    decode_mask[1:] |= is_unknown[:-1]
    decode_mask[:-1] |= is_unknown[1:]
    positions = np.flatnonzero(decode_mask)
    sequence_ids = ragged.lengths_to_offsets(lengths).searchsorted(positions, "right")
    is_segment_start = ragged.run_start_mask(
        positions - np.arange(len(positions))
    ) | ragged.run_start_mask(sequence_ids)
    emissions = np.where(
        known_labels[positions, None] == np.arange(scores.shape[1]), 0, -np.inf
    )
    emissions[is_unknown[positions]] = scores
    labels = known_labels.copy()
    labels[positions] = decode_paths(
        emissions,
        np.diff(np.flatnonzero(is_segment_start), append=len(positions)),
        step,
    )
    return labels


def make_transition_step(transitions: np.ndarray) -> TransitionStep:
    """Build a step where moving from label ``a`` to label ``b`` adds ``transitions[a, b]``."""

    def step(path_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidate_scores = path_scores[:, None, :] + transitions.T
        return candidate_scores.max(axis=2), candidate_scores.argmax(axis=2)

    return step


def make_switch_penalty_step(penalty: float, num_labels: int) -> TransitionStep:
    """Build a step with a fixed penalty per label change, making it linear in ``num_labels``."""
    label_ids = np.arange(num_labels)

    def step(path_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        relative_scores = path_scores - path_scores.max(axis=1, keepdims=True)
        best_labels = path_scores.argmax(axis=1, keepdims=True)
        return np.maximum(relative_scores, -penalty), np.where(
            relative_scores >= -penalty, label_ids, best_labels
        )

    return step
