"""Exact substring deduplication using relative Lempel-Ziv parsing against reference blocks.

Parsing every document against every block would be quadratic, so blocks are partitioned by content.
A window's anchor is the minimum hash of its word n-grams (Schleimer et al., 2003), and consecutive
windows with the same anchor form a passage. Identical windows have identical anchors, so:

1. A passage whose anchor occurs only once has no duplicates and is never sent to a block.
2. The remaining passages are shuffled to their anchor's block, the only one that can contain their
   matches, and are parsed there using the actual words.
3. A heavily skewed anchor is salted across several blocks. Each block also emits a 128-bit digest
   per distinct window, and the digests are counted to find matches across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    inline_outer,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from holdfast.functions.columns import unique_column_name
from holdfast.llm import ragged
from holdfast.llm.frames import stored, with_struct_fields
from holdfast.llm.lempel_ziv import ReferenceBlock
from holdfast.llm.texts import (
    TokenizedTexts,
    make_binary_array,
    text_key,
    text_udf,
    make_word_byte_table,
)
from holdfast.operators.skew import salted_join

ANCHOR_WORDS = 8

_WORD_BYTE_TABLE = make_word_byte_table(rb"[\x09-\x0d]")
_PASSAGES_PER_BLOCK = 4_000
_RESULT_SCHEMA = (
    "n_words long, n_removed long, kept_text string,"
    " removed_spans array<struct<first_word:int,stop_word:int>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    text_col: str = "text",
    window_words: int = 35,
    passages_per_anchor: int = 1_000,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_text`` and ``removed_spans``.

    Words are split on ASCII whitespace. A word is removed if it falls in a window of
    ``window_words`` words that also occurs elsewhere, including in the same document. All
    occurrences are removed. ``kept_text`` holds the remaining words joined by single spaces.

    Null and empty texts have no words, and long texts are not truncated. Each row is a separate
    document, so duplicate rows match each other. Other columns are preserved, including nulls, but
    any named like the four output columns are overwritten. ``passages_per_anchor`` bounds the
    passages that one anchor contributes to a block and does not affect the result.
    """
    texts = docs.select(text_key(text_col).alias("key"), col(text_col).alias("text"))
    anchors = _extract_anchored_passages(texts, window_words)
    passages = _find_candidate_passages(
        texts, anchors.dropna(subset="anchor"), passages_per_anchor
    )
    spans = _find_duplicate_spans(passages, window_words).groupBy("key")
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_spans")
    spans = stored(
        spans.agg(collect_list(struct("first", "stop"))).toDF(key_col, spans_col)
    )
    # Use each document's first passage to detect skewed join keys without rescanning the texts.
    doc_keys = stored(
        anchors.filter("nvl(first, 0) = 0").select(col("key").alias(key_col))
    )
    joined_df = salted_join(
        docs.withColumn(key_col, text_key(text_col)), spans, key_col, fact_keys=doc_keys
    )
    remove_udf = text_udf(_remove_spans, _RESULT_SCHEMA)
    return with_struct_fields(joined_df, remove_udf(text_col, spans_col)).drop(
        key_col, spans_col
    )


def _extract_anchored_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return each passage's anchor and word range, or nulls for a text shorter than ``window``."""
    anchors_udf = text_udf(
        partial(_find_anchors, window),
        "array<struct<anchor:long,uses:int,first:int,stop:int>>",
    )
    return stored(
        texts.select("key", anchors_udf("text").alias("a")).select(
            "key", inline_outer("a")
        )
    )


def _find_candidate_passages(
    texts: DataFrame, anchors: DataFrame, passages_per_anchor: int
) -> DataFrame:
    """Return the text and assigned ``block`` of each passage whose anchor occurs more than once."""
    counts = anchors.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), count("*").alias("count")
    )
    num_salts = ceil(col("count") / passages_per_anchor).alias("ways")
    repeated_anchors = stored(counts.filter("uses > 1").select("anchor", num_salts))
    block = xxhash64("anchor", pmod(xxhash64("key", "first"), "ways")).alias("block")
    passage = struct("first", "stop", block, (col("ways") > 1).alias("is_split"))
    candidates = (
        salted_join(anchors, repeated_anchors, "anchor", "inner")
        .groupBy("key")
        .agg(collect_set(passage).alias("wanted"))
    )

    # Two copies of a text are enough for a full match, and all copies share one key and result.
    row_num = row_number().over(Window.partitionBy("key").orderBy("key"))
    sources = (
        texts.withColumn("copy", row_num)
        .filter("copy <= 2")
        .join(stored(candidates), "key")
    )
    return (
        sources.withColumn("text", text_udf(_cut, "array<string>")("text", "wanted"))
        .select("key", inline(arrays_zip("wanted", "text")))
        .select("key", "wanted.*", "text")
    )


def _find_duplicate_spans(passages: DataFrame, window: int) -> DataFrame:
    """Return the ``key``, ``first`` and ``stop`` of each word range that also occurs elsewhere."""
    schema_df = passages.select(
        "key", "first", "stop", lit(None).cast("binary").alias("digest")
    )
    blocks = passages.repartition("block").sortWithinPartitions("block")
    schema = schema_df.schema.toNullable()
    parsed_df = stored(blocks.mapInArrow(partial(_parse_blocks, window), schema))
    digests = parsed_df.filter("digest IS NOT NULL")
    repeated_digests = stored(digests.groupBy("digest").count().filter("count > 1"))
    cross_block_spans = salted_join(
        digests, repeated_digests.select("digest"), "digest", "inner"
    )
    return (
        parsed_df.filter("digest IS NULL").unionByName(cross_block_spans).drop("digest")
    )


def _find_anchors(window: int, texts: pa.Array) -> pa.Array:
    """Return each text's passages, with the anchor n-gram's occurrence count in each passage."""
    words = TokenizedTexts.split(texts, _WORD_BYTE_TABLE)
    word_ids, vocabulary = words.encoded()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
    )
    hashes = hashes.view(np.int64)[word_ids]
    ngram_size = min(ANCHOR_WORDS, window)
    ngrams_per_window = window - ngram_size + 1
    ngram_hashes = hashes
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * 0x2545F4914F6CDD1D + hashes[offset:]
    min_hashes, width = ngram_hashes, 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    positions = ragged.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
    )
    min_hashes = min_hashes[positions]
    is_start = ragged.run_start_mask(min_hashes)
    is_start[positions.searchsorted(words.offsets[:-1][words.counts >= window])] = True
    # The anchor never changes in periodic text, so split runs to keep passages under two windows.
    lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
    is_start = ragged.concat_ranges(0, lengths) % ngrams_per_window == 0
    anchor = min_hashes[is_start]
    start = positions[is_start]
    stop = positions[np.roll(is_start, -1)] + window
    counts = stop - start - ngram_size + 1
    is_anchor = ngram_hashes[ragged.concat_ranges(start, counts)] == anchor.repeat(
        counts
    )
    text_idx = words.text_of(start)
    passages = ragged.make_struct_array(
        anchor=anchor,
        uses=np.add.reduceat(
            is_anchor, ragged.lengths_to_offsets(counts)[:-1], dtype=np.int32
        ),
        first=(start - words.offsets[text_idx]).astype(np.int32),
        stop=(stop - words.offsets[text_idx]).astype(np.int32),
    )
    return ragged.group_by_parent(text_idx, len(texts), passages)


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into row index, ``first`` and ``stop`` arrays."""
    row_idx = ragged.parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    flat = spans.flatten()
    return row_idx, flat.field("first").to_numpy(), flat.field("stop").to_numpy()


def _cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts, _WORD_BYTE_TABLE)
    text_idx, start, stop = _flatten_spans(wanted)
    passages = words.phrases(
        words.offsets[text_idx] + start, words.offsets[text_idx] + stop
    )
    return ragged.group_by_parent(
        text_idx, len(texts), pa.array(passages, pa.binary()).view(pa.string())
    )


def _parse_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's duplicate spans, and digests of the distinct windows of salted anchors."""
    for batch in ragged.rebatch_by_key(batches, "block", _PASSAGES_PER_BLOCK):
        words = TokenizedTexts.split(
            batch["text"].cast(pa.large_string()), _WORD_BYTE_TABLE
        )
        block = ReferenceBlock(words.encoded()[0], words.offsets)
        passage_idx, start, stop = block.duplicate_spans(window)
        yield _to_document_ranges(
            batch, block, passage_idx, start, stop, [None] * len(passage_idx)
        )

        counts = (words.counts - window + 1) * batch["is_split"].to_numpy(False)
        passage_idx = ragged.parent_indices(counts)
        start = ragged.concat_ranges(block.starts, counts)
        is_distinct = block.shared_with_neighbour(start, -1) < window
        passage_idx = passage_idx[is_distinct]
        start = start[is_distinct]
        first_word = words.offsets[passage_idx] + start - block.starts[passage_idx]
        digests = list(
            map(xxhash.xxh3_128_digest, words.phrases(first_word, first_word + window))
        )
        yield _to_document_ranges(
            batch, block, passage_idx, start, start + window, digests
        )


def _to_document_ranges(
    batch: pa.RecordBatch,
    block: ReferenceBlock,
    passage_idx: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    digests: list,
) -> pa.RecordBatch:
    """Convert block-relative ranges to word ranges in the source documents."""
    shift = (batch["first"].to_numpy() - block.starts)[passage_idx]
    return pa.record_batch(
        {
            "key": batch["key"].take(passage_idx),
            "first": (start + shift).astype(np.int32),
            "stop": (stop + shift).astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts, _WORD_BYTE_TABLE)
    text_idx, start, stop = ragged.merge_spans(*_flatten_spans(spans))
    byte_start, byte_end = (
        words.bounds[words.offsets[text_idx] + word] for word in (start, stop)
    )
    keep_mask = np.ones(len(words.packed), bool)
    keep_mask[ragged.concat_ranges(byte_start, byte_end - byte_start)] = False
    removed_bytes = np.bincount(text_idx, byte_end - byte_start, len(texts)).astype(
        np.int64
    )
    remaining = make_binary_array(
        words.packed[keep_mask],
        words.bounds[words.offsets] - ragged.lengths_to_offsets(removed_bytes),
    )
    removed = ragged.make_struct_array(
        first_word=start.astype(np.int32), stop_word=stop.astype(np.int32)
    )
    return ragged.make_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(text_idx, stop - start, len(texts)).astype(np.int64),
        kept_text=pc.ascii_rtrim(remaining.view(pa.large_string()), " ").cast(
            pa.string()
        ),
        removed_spans=ragged.group_by_parent(text_idx, len(texts), removed),
    )
