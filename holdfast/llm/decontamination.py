"""Benchmark decontamination: find passages from benchmark items in training documents.

Each task builds an FM-index over one shard of its documents at a time and searches it for every
benchmark window (word n-gram), so the corpus is never shuffled. The benchmark is broadcast in
size-limited blocks. One block is usually enough; each additional block costs another corpus scan,
from which only the hits are kept.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    floor,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from holdfast.functions.columns import unique_column_name
from holdfast.llm import ragged
from holdfast.llm.fm_index import FmIndex
from holdfast.llm.frames import with_struct_fields
from holdfast.llm.spans import replace_spans
from holdfast.llm.texts import (
    TokenizedTexts,
    byte_to_character_positions,
    text_key,
    text_or_empty,
    text_udf,
    make_word_byte_table,
)
from holdfast.operators.keys import union_all
from holdfast.operators.ordering import RangePartitionedOrdering
from holdfast.operators.skew import salted_join
from holdfast.session import materialize

SHARD_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20
SEED_WORDS = 4

_WORD_BYTE_TABLE = make_word_byte_table(rb"[^0-9A-Za-z\x80-\xff]", fold_case=True)
_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = range(3)
_SPANS_SCHEMA = "array<struct<first_word:int,stop_word:int,start:int,end:int>>"
_HITS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_SCHEMA}"
)


class _WindowIndex(NamedTuple):
    """Index of the distinct windows in a benchmark block and the items that contain each one.

    Windows are stored as ranges of ``words``. Adjacent windows share a ``seed``, a short phrase
    contained in all of them.
    """

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    seed: np.ndarray
    seed_ends: np.ndarray
    seed_lengths: np.ndarray
    items: pa.ListArray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = 13,
    words_per_hit: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a run of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. Every word inside a matched window is a
    hit, and a document is contaminated if it has at least one hit per ``words_per_hit`` words.
    ``item_ids`` are sorted as strings. ``hit_spans`` are merged and include both word and code
    point offsets.

    In both inputs, null and empty texts have no words and long texts are not truncated. An item
    with a null id produces hits but is omitted from ``item_ids``; duplicate ids are listed once.
    Each document row is evaluated independently. Existing columns are preserved unless they share
    a name with one of the five output columns.
    """
    hits_col = unique_column_name(docs, "_hits")
    annotated_df = _search_blocks(
        docs, benchmark, text_col, window_words, block_bytes, hits_col
    )
    hits = col(hits_col).withField(
        "contaminated", _is_contaminated(col(hits_col), words_per_hit)
    )
    return with_struct_fields(annotated_df, hits).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = 13,
    words_per_hit: int = 20,
    cut_spans: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input columns.

    If ``cut_spans`` is set, also remove any matched spans from the remaining documents.
    """
    hits_col = unique_column_name(docs, "_hits")
    annotated_df = _search_blocks(
        docs, benchmark, text_col, window_words, block_bytes, hits_col
    )
    clean_df = annotated_df.filter(~_is_contaminated(col(hits_col), words_per_hit))
    if cut_spans:
        clean_df = clean_df.withColumn(
            text_col, replace_spans(text_col, col(hits_col)["hit_spans"])
        )
    return clean_df.drop(hits_col)


def _is_contaminated(hits: Column, words_per_hit: int) -> Column:
    return (hits["n_hit"] > 0) & (words_per_hit * hits["n_hit"] >= hits["n_words"])


def _search_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str,
    window_words: int,
    block_bytes: int,
    hits_col: str,
) -> DataFrame:
    """Add the struct column ``hits_col``. The final pass merges in hits from earlier blocks."""

    def search_block(block: DataFrame, item_ids: Column, spans: Column) -> Column:
        items = block.toArrow()
        broadcast_windows = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_window_index(items, window_words))
        )
        # Every shard is searched for every seed, so scale the shard size with the block size.
        shard_bytes = max(SHARD_BYTES, min(items.nbytes, block_bytes) // 2)
        search_udf = text_udf(
            partial(_search_shard, broadcast_windows), _HITS_SCHEMA, shard_bytes
        )
        return search_udf(text_col, item_ids, spans)

    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    empty_hits = F.array().cast("array<string>"), F.array().cast(_SPANS_SCHEMA)
    if not earlier_blocks:
        return docs.withColumn(hits_col, search_block(last_block, *empty_hits))
    join_key = unique_column_name(docs, "_key")
    fields = ("item_ids", "hit_spans")
    keyed_df = docs.withColumn(join_key, text_key(text_col))
    hits_df = union_all(
        materialize(
            keyed_df.select(
                join_key, search_block(block, *empty_hits).alias("hits")
            ).filter("hits.n_hit > 0")
        )
        for block in earlier_blocks
    )
    merged_hits = struct(
        *(flatten(collect_set(f"hits.{field}")).alias(field) for field in fields)
    )
    joined_df = salted_join(
        keyed_df,
        materialize(hits_df.groupBy(join_key).agg(merged_hits.alias(hits_col))),
        join_key,
    )
    earlier_hits = (
        coalesce(col(hits_col)[field], empty)
        for field, empty in zip(fields, empty_hits)
    )
    return joined_df.withColumn(hits_col, search_block(last_block, *earlier_hits)).drop(
        join_key
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more blocks, each at most ``block_bytes`` plus one item."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    sized_df = items_df.withColumn(
        "size", octet_length(concat_ws(" ", "item_id", "text")) + 8
    )
    if (sized_df.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        return [items_df]
    sized_df = materialize(sized_df.withColumn("place", monotonically_increasing_id()))
    offsets_df = RangePartitionedOrdering.balanced(
        sized_df, [], ["place"]
    ).running_sums(sized_df, size=())
    offsets_df = materialize(
        offsets_df.withColumn("block", floor(col("size_before") / block_bytes))
    )
    block_ids = sorted(offsets_df.select("block").distinct().collect())
    return [
        offsets_df.filter(col("block") == block_id).select(items_df.columns)
        for (block_id,) in block_ids
    ]


def _build_window_index(block: pa.Table, window_words: int) -> _WindowIndex:
    words = TokenizedTexts.split(
        block["text"].cast(pa.large_string()).combine_chunks(), _WORD_BYTE_TABLE
    )
    word_ids, vocabulary = words.encoded()
    widths = np.minimum(words.counts, window_words)
    window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    item_idx, starts = ragged.parent_indices(window_counts), ragged.concat_ranges(
        words.offsets[:-1], window_counts
    )
    phrases = pa.array(
        words.phrases(starts, starts + widths[item_idx]), pa.large_binary()
    )
    phrase_ids = phrases.dictionary_encode().indices.to_numpy().astype(np.int64)
    pair_phrase_ids, pair_item_idx = _distinct_pairs(phrase_ids, item_idx)

    _, unique_idx = np.unique(phrase_ids, return_index=True)
    item_idx, starts = item_idx[unique_idx], starts[unique_idx]
    seed_widths = np.minimum(widths[item_idx], SEED_WORDS)
    seed_starts = starts + (words.offsets[item_idx] - starts) % (
        widths[item_idx] - seed_widths + 1
    )
    is_new_seed = ragged.run_start_mask(seed_starts)
    seeds = (
        np.cumsum(is_new_seed) - 1,
        (seed_starts + seed_widths)[is_new_seed],
        seed_widths[is_new_seed],
    )
    return _WindowIndex(
        vocabulary,
        *(
            array.astype(np.int32)
            for array in (word_ids, starts + widths[item_idx], widths[item_idx], *seeds)
        ),
        ragged.group_by_parent(
            pair_phrase_ids, len(unique_idx), pa.array(pair_item_idx, pa.int32())
        ),
        block["item_id"].combine_chunks(),
    )


def _search_shard(
    shipped: Broadcast, texts: pa.Array, earlier_ids: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    windows = _WindowIndex(*shipped.value)
    words = TokenizedTexts.split(texts, _WORD_BYTE_TABLE)
    window_idx, text_idx, word_starts = _find_occurrences(windows, words)
    flat_earlier_spans = earlier_spans.flatten()
    span_text_idx, word_starts, word_ends = ragged.merge_spans(
        np.append(
            text_idx, ragged.parent_indices(earlier_spans.value_lengths().to_numpy())
        ),
        np.append(word_starts, flat_earlier_spans.field("first_word")),
        np.append(
            word_starts + windows.lengths[window_idx],
            flat_earlier_spans.field("stop_word"),
        ),
    )
    text_offsets = words.offsets[span_text_idx]
    byte_spans = words.byte_spans(text_offsets + word_starts, text_offsets + word_ends)
    char_starts, char_ends = byte_to_character_positions(
        texts, span_text_idx, byte_spans
    ).astype(np.int32)
    spans = ragged.make_struct_array(
        first_word=word_starts.astype(np.int32),
        stop_word=word_ends.astype(np.int32),
        start=char_starts,
        end=char_ends,
    )
    return ragged.make_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_text_idx, word_ends - word_starts, len(texts)).astype(
            np.int64
        ),
        item_ids=_merge_item_ids(windows, window_idx, text_idx, earlier_ids),
        hit_spans=ragged.group_by_parent(span_text_idx, len(texts), spans),
    )


def _find_occurrences(
    windows: _WindowIndex, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index the shard and return each match's window index, text index and in-text word offset."""
    word_ids, vocabulary = words.encoded()
    shard = np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
    shard[-1] = _END_OF_SHARD
    index = FmIndex(shard)
    symbols = pc.add(
        pc.index_in(windows.vocabulary, vocabulary), _FIRST_WORD
    ).fill_null(-1)
    phrases = symbols.to_numpy()[windows.words]
    low, high = index.search(phrases, windows.seed_ends, windows.seed_lengths)
    candidates = np.flatnonzero((low < high)[windows.seed])
    low, high = index.search(
        phrases, windows.ends[candidates], windows.lengths[candidates]
    )
    positions = index.locate(ragged.concat_ranges(low, high - low))
    text_starts = words.offsets + np.arange(len(words.offsets))
    text_idx = text_starts.searchsorted(positions, "right") - 1
    return candidates.repeat(high - low), text_idx, positions - text_starts[text_idx]


def _merge_item_ids(
    windows: _WindowIndex,
    window_idx: np.ndarray,
    text_idx: np.ndarray,
    earlier_ids: pa.Array,
) -> pa.Array:
    """Merge each text's matched item ids with its ``earlier_ids``, deduplicated and sorted."""
    text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
    items = windows.items.take(window_idx)
    text_idx, item_idx = _distinct_pairs(
        text_idx.repeat(items.value_lengths().to_numpy()), items.flatten().to_numpy()
    )
    pairs = pa.table(
        {
            "owner": np.append(
                text_idx, ragged.parent_indices(earlier_ids.value_lengths().to_numpy())
            ),
            "id": pa.concat_arrays(
                [windows.item_ids.take(item_idx), earlier_ids.flatten()]
            ),
        }
    )
    pairs = pairs.drop_null().group_by(["owner", "id"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("owner", "ascending"), ("id", "ascending")])
    return ragged.group_by_parent(
        pairs["owner"].to_numpy(), len(earlier_ids), pairs["id"].combine_chunks()
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
