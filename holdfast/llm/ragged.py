"""Ragged array helpers. Sequences are stored in one flat array to avoid per-row loops in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element of the flat array belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merge_spans(
    parents: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per parent. The result is sorted by parent and start."""
    stride = int(ends.max(initial=0)) + 1
    starts = starts + parents * stride
    ends = ends + parents * stride
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > max_ends[:-1]
    return (
        starts[is_first] // stride,
        starts[is_first] % stride,
        max_ends[np.roll(is_first, -1)] % stride,
    )


def slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences with at most ``max_elements`` elements in total.

    A sequence that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_by_parent(
    parents: np.ndarray, num_parents: int, values: pa.Array
) -> pa.ListArray:
    """Group ``values``, which must be sorted by ``parents``, into ``num_parents`` lists."""
    offsets = lengths_to_offsets(np.bincount(parents, minlength=num_parents))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows, never splitting a key."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        starts = np.flatnonzero(run_start_mask(buffer[key].to_numpy()))
        *complete, last = [*slices(np.append(starts, len(buffer)), target_rows)] or [
            None
        ]
        for key_slice in complete:
            yield buffer[starts[key_slice.start] : starts[key_slice.stop]]
        buffer = buffer[starts[last.start] :] if last else None
    if buffer is not None:
        yield buffer
