"""Vectorised access to the bytes and words of an Arrow batch of texts."""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from holdfast.functions.columns import ColumnOrName, as_column
from holdfast.llm import ragged

SPACE = 0x20
CHUNK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    The JVM and Python each hold several copies of a batch outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS so that a reused worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def text_or_empty(text: ColumnOrName) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def text_key(text: ColumnOrName) -> Column:
    """Return a non-null, content-based join key: the first 128 bits of the text's SHA-256."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that passes it whole texts in chunks of about ``chunk_bytes``.

    The first argument is the text, with null treated as empty; additional columns are sliced to
    match. Memory usage therefore scales with ``chunk_bytes`` or the longest text, and only the
    argument columns are sent to Python.
    """

    def evaluate(*columns: pa.Array) -> pa.Array:
        texts = columns[0].cast(pa.large_string())
        chunks = ragged.slices(get_bytes_and_offsets(texts)[1], chunk_bytes)
        results = [
            func(texts[chunk], *(col[chunk] for col in columns[1:])) for chunk in chunks
        ]
        release_memory()
        return pa.concat_arrays(results)

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    udf = arrow_udf(evaluate, return_type).asNondeterministic()
    return lambda text, *other_cols: udf(text_or_empty(text), *other_cols)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a large-string or large-binary array."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from ``data`` and 64-bit byte ``offsets``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def character_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that begin a code point."""
    return data & 0xC0 != 0x80


def byte_to_character_positions(
    texts: pa.Array, text_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions within the texts at ``text_idx`` to code point positions."""
    data, offsets = get_bytes_and_offsets(texts)
    continuations = np.flatnonzero(~character_start_mask(data))
    start = offsets[text_idx]
    return (
        positions
        - continuations.searchsorted(start + positions)
        + continuations.searchsorted(start)
    )


def make_word_byte_table(separator_pattern: bytes, fold_case: bool = False) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally A-Z to a-z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``i`` and its trailing space are ``packed[bounds[i]:bounds[i + 1]]``, so consecutive words
    form one slice. Text ``t`` contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    packed: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    _word_starts: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_table: bytes) -> TokenizedTexts:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_starts = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, space)
        )
        data = np.frombuffer(data.tobytes().translate(byte_table), np.uint8)
        word_mask = data != SPACE
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = edges[::2].copy(), edges[1::2]
        word_mask[ends] = True
        bounds = ragged.lengths_to_offsets(ends - starts + 1)
        return cls(
            data[word_mask],
            bounds,
            starts.searchsorted(text_starts),
            starts,
            text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Return dictionary-encoded word ids and the vocabulary, whose entries end in a space."""
        dict_array = make_binary_array(self.packed, self.bounds).dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(word_idx, "right") - 1

    def phrases(self, first: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the words in each non-empty range ``[first, stop)``, joined by single spaces."""
        starts = self.bounds[first]
        ends = self.bounds[stop] - 1
        base = starts.min(initial=len(self.packed))
        packed = self.packed[base : ends.max(initial=0)].tobytes()
        return [
            packed[a:b]
            for a, b in zip((starts - base).tolist(), (ends - base).tolist())
        ]

    def byte_spans(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return ``[starts, ends]`` byte offsets of non-empty word ranges in their source texts."""
        last_length = self.bounds[stop] - self.bounds[stop - 1] - 1
        spans = np.stack(
            [self._word_starts[first], self._word_starts[stop - 1] + last_length]
        )
        return spans - self._text_starts[self.text_of(first)]
