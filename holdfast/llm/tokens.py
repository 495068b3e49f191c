"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from holdfast.llm import ragged
from holdfast.llm.texts import (
    BATCH_BYTES,
    SPACE,
    make_binary_array,
    limit_arrow_batch_size,
    get_bytes_and_offsets,
    release_memory,
    text_or_empty,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 300_000
_OUTPUT_BYTES = 1 << 19
_PIECE = "start long, length long, doc_tokens long, ids binary"


def tokenize_documents(
    docs: DataFrame,
    max_tokens: int,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into chunks of ``max_tokens``.

    A document's last chunk may be shorter. Each output row has the document id, ``start``,
    ``length``, ``doc_tokens`` and ``ids`` (token ids packed as little-endian uint32).
    ``tokenizer_file`` is a ``tokenizers`` file that only needs to exist on the driver; it defaults
    to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Null or empty text yields only ``eos_token_id``, and text is never truncated. Each input row is
    a separate document, even if its id is null or duplicated. Other columns are not read.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    tokenizer = _PieceTokenizer(
        definition,
        _is_byte_level_bpe(json.loads(definition.value)),
        max_tokens,
        eos_token_id,
    )
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    chunks_df = texts_df.mapInArrow(
        tokenizer.pieces,
        StructType([texts_df.schema["id"], *StructType.fromDDL(_PIECE)]),
    )
    return chunks_df.withColumnRenamed("id", id_col)


def _is_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where no token spans a word boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition.get("added_tokens", ())
        )
    )


class _PieceTokenizer:
    """Loads the tokenizer once per task. With byte-level BPE it encodes each distinct word once."""

    def __init__(
        self, definition: Broadcast, by_word: bool, max_tokens: int, eos_token_id: int
    ):
        self._definition = definition
        self._by_word = by_word
        self._max_tokens = max_tokens
        self._end_id = eos_token_id
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._first = np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_texts = batch["text"].cast(pa.large_string())
            for input_slice in ragged.slices(
                get_bytes_and_offsets(batch_texts)[1], BATCH_BYTES
            ):
                texts, doc_ids = batch_texts[input_slice], batch["id"][input_slice]
                encode = (
                    self._word_encoder(texts)
                    if self._by_word
                    else lambda s: self._encode(texts[s])
                )
                for output_slice in ragged.slices(
                    get_bytes_and_offsets(texts)[1], _OUTPUT_BYTES
                ):
                    yield self._cut(doc_ids[output_slice], *encode(output_slice))
            release_memory()

    def _cut(
        self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        ids = np.insert(ids, offsets[1:], self._end_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // self._max_tokens)
        doc_indices = ragged.parent_indices(chunk_counts)
        start = ragged.concat_ranges(0, chunk_counts) * self._max_tokens
        length = np.minimum(doc_tokens[doc_indices] - start, self._max_tokens)
        packed_ids = make_binary_array(
            ids.view(np.uint8), ID_BYTES * ragged.lengths_to_offsets(length)
        )
        columns = [
            doc_ids.take(doc_indices),
            start,
            length,
            doc_tokens[doc_indices],
            packed_ids.cast(pa.binary()),
        ]
        return pa.record_batch(columns, ["id", "start", "length", "doc_tokens", "ids"])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        ids = [np.zeros(0, "<u4")]
        for text_slice in ragged.slices(get_bytes_and_offsets(texts)[1], 1 << 18):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            ids += [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(ids), np.cumsum([len(token_ids) for token_ids in ids])

    def _word_encoder(
        self, texts: pa.Array
    ) -> Callable[[slice], tuple[np.ndarray, np.ndarray]]:
        """Return an equivalent of ``_encode`` for slices of ``texts`` that looks up ids by word."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.concat_arrays(
            [self._words, make_binary_array(data, boundaries)]
        ).dictionary_encode()
        word_indices = words.indices.to_numpy()[len(self._words) :]
        ids, token_offsets = self._extend_vocabulary(words.dictionary)
        tokens_per_word = np.diff(token_offsets)
        text_word_offsets = boundaries.searchsorted(offsets)

        def encode(text_slice: slice) -> tuple[np.ndarray, np.ndarray]:
            word_offsets = text_word_offsets[text_slice.start : text_slice.stop + 1]
            indices = word_indices[word_offsets[0] : word_offsets[-1]]
            counts = tokens_per_word[indices]
            return (
                ids[ragged.concat_ranges(token_offsets[indices], counts)],
                ragged.lengths_to_offsets(counts)[word_offsets - word_offsets[0]],
            )

        return encode

    def _extend_vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for distinct ``words``, encoding only the uncached ones.

        ``words`` must start with the cached words. The first ``_REMEMBERED_WORDS`` stay cached.
        """
        word_bytes, byte_offsets = get_bytes_and_offsets(words[len(self._words) :])
        # Encode many new words per call by concatenating them wherever a word boundary is preserved.
        is_split = ~_word_boundary_mask(word_bytes)[byte_offsets] | (
            np.arange(len(byte_offsets)) % _WORDS_PER_CALL == 0
        )
        new_ids, _ = self._encode(
            make_binary_array(word_bytes, byte_offsets[is_split]).view(
                pa.large_string()
            )
        )
        new_token_offsets = ragged.lengths_to_offsets(
            self._token_bytes[new_ids]
        ).searchsorted(byte_offsets)
        ids = np.append(self._ids, new_ids)
        token_offsets = np.append(self._first[:-1], len(self._ids) + new_token_offsets)
        self._words, self._first = (
            words[:_REMEMBERED_WORDS],
            token_offsets[: _REMEMBERED_WORDS + 1],
        )
        self._ids = ids[: self._first[-1]]
        return ids, token_offsets


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, true where byte-level BPE must start a token.

    A token always starts at a space or line feed after non-whitespace, and at a period or comma
    after an ASCII letter. Characters whose UTF-8 lead byte is C2, E1, E2 or E3 may be whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > SPACE) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[3:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_boundary &= np.append((data == SPACE) | (data == ord("\n")), False)
    prev_lower, current = data[:-1] | 0x20, data[1:]
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary
