"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu, 2015).

Arrays are laid out as (position, direction, feature, window), so that one matrix product advances
both directions of many windows. Tag 0 means outside any span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm import ragged, viterbi
from holdfast.llm.texts import character_start_mask, get_bytes_and_offsets

PADDING = 0xFF
WINDOW = 192
MARGIN = 20

_WINDOW_STRIDE = WINDOW - 2 * MARGIN
_WINDOWS_PER_BATCH = 768
_TRAINING_WINDOW = 96
_TRAINING_BATCH_SIZE = 48
_MAX_TRANSITION = 1.25


class Network(NamedTuple):
    """Model weights. Gate rows are input, forget, output and candidate, in that order."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per code point, and the number of symbols in each text.

    The symbol is the first UTF-8 byte: the character itself in ASCII, else its Unicode range.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_start = character_start_mask(data)
    return data[is_start], np.diff(
        offsets - np.flatnonzero(~is_start).searchsorted(offsets)
    )


def predict_tags(
    network: Network, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Predict the tag of each symbol in a batch of texts."""
    return decode(tag_scores(network, symbols, lengths), lengths, network.transitions)


def tag_scores(
    network: Network, symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield consecutive batches of (tag, symbol) emission scores from overlapping windows.

    Each symbol is scored in the window that gives it ``MARGIN`` symbols of context on both sides.
    Windows are aligned to the start of each text, so results do not depend on batching.
    """
    counts = -(-lengths // _WINDOW_STRIDE)
    sections = np.column_stack(
        [np.full_like(lengths, MARGIN), lengths, -lengths % _WINDOW_STRIDE]
    )
    is_text = np.tile([False, True, False], len(lengths)).repeat(sections.ravel())
    padded = np.full(len(is_text) + WINDOW, PADDING, np.uint8)
    padded[: len(is_text)][is_text] = symbols
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)

    window_offsets = ragged.concat_ranges(0, counts) * _WINDOW_STRIDE
    starts = (
        ragged.lengths_to_offsets(sections.sum(axis=1))[:-1].repeat(counts)
        + window_offsets
    )
    remaining = lengths.repeat(counts) - window_offsets
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        emissions = compute_emissions(network, windows[starts[batch]].T)[MARGIN:-MARGIN]
        in_text = np.arange(_WINDOW_STRIDE) < remaining[batch, None]
        yield np.stack([scores[in_text] for scores in emissions.transpose(1, 2, 0)])


def decode(
    scores: Iterable[np.ndarray], lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode each full text, so that tags are consistent across window boundaries.

    Where tag 0 leads by more than any two transitions could offset, the best path must use it.
    Only the scores of the remaining, ambiguous symbols are stored and decoded.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    pruning_threshold = (two_step_scores[:, 1:] - two_step_scores[:, :1]).max()
    labels = [np.zeros(0, np.int8)]
    ambiguous = [np.zeros((0, len(transitions)))]
    for batch in scores:
        is_ambiguous = batch[0] - batch[1:].max(axis=0) <= pruning_threshold
        labels.append(is_ambiguous * np.int8(viterbi.UNKNOWN))
        ambiguous.append(batch[:, is_ambiguous].T)
    step = viterbi.make_transition_step(transitions)
    return viterbi.decode_unknown_labels(
        np.concatenate(labels), np.concatenate(ambiguous), lengths, step
    )


def compute_emissions(
    network: Network, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute (position, tag, window) emission scores for symbols of shape (position, window).

    If given, ``cache`` collects each step's activations for ``compute_gradients``. Gates use
    (1 + tanh(x)) / 2, which equals sigmoid(2x).
    """
    (seq_len, batch_size), units = windows.shape, network.output.shape[2]
    embedded = network.embedding.take(windows, axis=1)
    inputs = np.zeros((2, network.gates.shape[2], batch_size), embedded.dtype)
    inputs[:, -1] = 1
    hidden = inputs[:, :units]
    cell = np.zeros((2, units, batch_size), embedded.dtype)
    gates = np.empty((2, 4 * units, batch_size), embedded.dtype)
    (in_gate, forget_gate, out_gate, candidate), sigmoid = (
        np.split(gates, 4, axis=1),
        gates[:, : 3 * units],
    )
    scores = np.empty((seq_len, 2, len(network.bias), batch_size), embedded.dtype)
    for t in range(seq_len):
        inputs[0, units:-1], inputs[1, units:-1] = embedded[:, t], embedded[:, -1 - t]
        step_inputs = None if cache is None else inputs.copy()
        np.tanh(np.matmul(network.gates, inputs, out=gates), out=gates)
        sigmoid += 1
        sigmoid *= 0.5
        cell *= forget_gate
        cell += np.multiply(in_gate, candidate, out=hidden)
        np.tanh(cell, out=hidden)
        hidden *= out_gate
        np.matmul(network.output, hidden, out=scores[t])
        if cache is not None:
            cache.append((step_inputs, gates.copy(), cell.copy()))
    return scores[:, 0] + scores[::-1, 1] + network.bias[:, None]


def compute_gradients(
    network: Network, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Return the loss and its gradients for ``tags`` of shape (position, window).

    The loss is the CRF's negative log-likelihood plus per-symbol cross-entropy. The second term
    makes the scores confident on plain text, which lets ``decode`` skip the search there.
    """
    cache: list = []
    scores = compute_emissions(network, windows, cache)
    loss, d_scores, d_transitions = _crf_gradients(scores, tags, network.transitions)
    aux_loss, d_aux_scores, _ = _crf_gradients(
        scores, tags, np.zeros_like(network.transitions)
    )
    loss = loss + aux_loss
    d_scores = d_scores + d_aux_scores
    inputs, gates, cells = map(np.stack, zip(*cache))
    in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
    units, tanh_cells = cells.shape[2], np.tanh(cells)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])

    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_outputs = network.output.mT @ d_direction_scores
    dh_dc = out_gate * (1 - tanh_cells**2)
    d_gates = np.stack(
        [
            candidate * 2 * in_gate * (1 - in_gate),
            prev_cells * 2 * forget_gate * (1 - forget_gate),
            tanh_cells * 2 * out_gate * (1 - out_gate),
            in_gate * (1 - candidate**2),
        ],
        axis=2,
    )
    recurrent_weights = np.ascontiguousarray(network.gates[:, :, :units].mT)
    d_cell = d_hidden_next = np.zeros_like(cells[0])
    for t in reversed(range(len(windows))):
        d_hidden = d_outputs[t] + d_hidden_next
        d_cell = d_cell + d_hidden * dh_dc[t]
        d_gates[t, :, :2] *= d_cell[:, None]
        d_gates[t, :, 2] *= d_hidden
        d_gates[t, :, 3] *= d_cell
        d_hidden_next = recurrent_weights @ d_gates[t].reshape(gates.shape[1:])
        d_cell = d_cell * forget_gate[t]

    d_gates = d_gates.reshape(gates.shape)
    d_embedded = network.gates[:, :, units:-1].mT @ d_gates
    d_embedded = (d_embedded[:, 0] + d_embedded[::-1, 1]).swapaxes(0, 1)
    return loss, Network(
        np.stack(
            [np.bincount(windows.ravel(), row.ravel(), 256) for row in d_embedded]
        ),
        (d_gates @ inputs.mT).sum(axis=0),
        (d_direction_scores @ (out_gate * tanh_cells).mT).sum(axis=0),
        d_scores.sum(axis=(0, 2)),
        d_transitions,
    )


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    num_tags: int,
    steps: int,
    hidden_size: int = 12,
    embed_dim: int = 8,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Network:
    """Train with Adam on windows of a tagged stream, half of them sampled around a span."""
    rng = np.random.default_rng(seed)
    network = init_network(rng, num_tags, hidden_size, embed_dim)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    tagged_positions = np.flatnonzero(tags) if tags.any() else np.arange(len(tags))
    for step in range(1, steps + 1):
        starts = rng.integers(len(symbols), size=_TRAINING_BATCH_SIZE)
        starts[::2] = rng.choice(tagged_positions, len(starts[::2]))
        starts -= rng.integers(_TRAINING_WINDOW, size=len(starts))
        positions = (np.arange(_TRAINING_WINDOW)[:, None] + starts) % len(symbols)
        _, grads = compute_gradients(network, symbols[positions], tags[positions])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads)) + 1e-12
        step_size = learning_rate * min(1.0, 2 * (1 - step / (steps + 1)))
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / grad_norm - m)
            v += 0.01 * ((grad / grad_norm) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
        network.transitions.clip(
            -_MAX_TRANSITION, _MAX_TRANSITION, out=network.transitions
        )
    return network


def init_network(
    rng: np.random.Generator, num_tags: int, hidden_size: int, embed_dim: int
) -> Network:
    """Initialize small random weights.

    All digits start with similar embeddings, as do all letters, including non-ASCII ones.
    """
    classes = [
        1 if chr(b).isalpha() or 0x80 <= b < PADDING else b + 2 for b in range(256)
    ]
    classes[ord("0") : ord("9") + 1] = [0] * 10
    gates = rng.normal(0, 0.15, (2, 4 * hidden_size, hidden_size + embed_dim + 1))
    gates[:, hidden_size : 2 * hidden_size, -1] = 0.8
    weights = (
        rng.normal(0, 1, (embed_dim, 258))[:, classes]
        + rng.normal(0, 0.1, (embed_dim, 256)),
        gates,
        rng.normal(0, 0.2, (2, num_tags, hidden_size)),
        np.zeros(num_tags),
        2 * np.eye(num_tags) - 1,
    )
    return Network(*(array.astype(np.float32) for array in weights))


def _crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients by forward-backward.

    Each gradient is the expected counts minus the observed counts.
    """
    max_score = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp((scores - max_score).astype(np.float64))
    exp_trans = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_trans.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    exp_scores /= scale
    for t in reversed(range(1, len(exp_scores))):
        backward[t - 1] = exp_trans @ (exp_scores[t] * backward[t])

    observed = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(np.float64)
    observed_trans = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    expected_trans = exp_trans * (forward[:-1] @ (exp_scores * backward)[1:].mT).sum(
        axis=0
    )
    gold_score = (observed * (scores - max_score)).sum() + (
        observed_trans * transitions
    ).sum()
    d_scores = (forward * backward - observed).astype(scores.dtype)
    return np.log(scale).sum() - gold_score, d_scores, expected_trans - observed_trans
