"""Near-duplicate detection using SimHash (Charikar, 2002) and a Gray-order index.

Texts are read once and only 64-bit fingerprints are shuffled. Fingerprints are deduplicated before
the search, which is exact, and each task emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    row_number,
    struct,
)

from holdfast.functions.columns import ColumnOrName, unique_column_name
from holdfast.llm import ragged
from holdfast.llm.components import connected_components, union_components
from holdfast.llm.frames import row_key
from holdfast.llm.gray_index import GrayIndex
from holdfast.llm.texts import TokenizedTexts, text_udf, make_word_byte_table
from holdfast.operators.skew import salted_join
from holdfast.session import materialize

SEED = 42

_WORD_BYTE_TABLE = make_word_byte_table(rb"[\x09-\x0d]", fold_case=True)
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
_TARGET_BUCKET_SIZE = 512
_INDEX_ROWS = 200_000
_SHINGLES_PER_BATCH = 100_000


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the SimHash as a signed long: the bits set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words``
    is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words), "long", chunk_bytes=1 << 19
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 100_000,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of documents whose fingerprints are within Hamming distance
    ``max_distance``. Long texts are not truncated; null and empty texts are grouped together.
    Duplicate rows and ids are preserved. Null ids are ignored when choosing ``component_id``. Other
    columns are not read. ``max_bucket_size`` bounds a task's index and does not affect the result.
    """
    members, groups = _group(
        docs, id_col, text_col, shingle_words, max_distance, max_bucket_size
    )
    return salted_join(members, groups, "fingerprint").select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 100_000,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept (nulls last). If it has duplicates, only one copy is kept.
    """
    _, groups = _group(
        docs, id_col, text_col, shingle_words, max_distance, max_bucket_size
    )
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_copy")
    canonical_keys = groups.filter("fingerprint = root").select(
        col("leader.key").alias(key_col)
    )
    ranked_df = docs.withColumn(key_col, row_key(id_col, text_col)).withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        ranked_df.filter(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    With the bits split into ``max_distance + 1`` bands, any two such values match on at least one
    band. Each value is therefore assigned to one bucket per band, using just enough of the band's
    bits to distribute the work. Buckets larger than ``max_bucket_size`` are split again on their
    unused bits. Each bucket is then searched with its own index.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and max_bucket at least 2**max_distance"
        )
    pending_df = fingerprints.withColumn("free", lit(-1).cast("long"))
    masks = [-1]
    bucket_dfs = []
    initial_bits = max((fingerprints.count() // _TARGET_BUCKET_SIZE).bit_length(), 2)
    while masks:
        banded_df = _explode_bands(
            pending_df, masks, max_distance + 1, 64 if bucket_dfs else initial_bits
        )
        bucket_sizes = banded_df.groupBy("bucket", "free").count()
        oversized_df = materialize(bucket_sizes.filter(col("count") > max_bucket_size))
        masks = [row.free for row in oversized_df.select("free").distinct().collect()]
        if masks:
            pending_df = materialize(
                banded_df.join(oversized_df, ["bucket", "free"], "left_semi")
            )
            banded_df = banded_df.join(oversized_df, ["bucket", "free"], "left_anti")
        bucket_dfs.append(banded_df.select("bucket", "fingerprint"))
    buckets = (
        reduce(DataFrame.union, bucket_dfs)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_search_buckets, max_distance), "one long, other long"
    )


def _group(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    max_bucket_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's root and canonical row."""
    members = materialize(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    canonical_row = F.min(struct(col("key.id").isNull().alias("unnamed"), "key")).alias(
        "leader"
    )
    vertices = materialize(members.groupBy("fingerprint").agg(canonical_row))
    edges = find_fingerprint_edges(
        vertices.select("fingerprint"), max_distance, max_bucket_size
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    components = materialize(
        vertices.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    canonical_rows = components.groupBy("root").agg(F.min("leader").alias("leader"))
    return members, salted_join(
        components.drop("leader"), materialize(canonical_rows), "root"
    )


def _explode_bands(
    df: DataFrame, masks: Sequence[int], num_bands: int, max_bits: int
) -> DataFrame:
    """Emit one row per band of the ``free`` bits, bucketed on up to ``max_bits`` of that band."""
    entries = []
    for mask in masks:
        bits = np.int64(1) << np.flatnonzero(mask >> np.arange(64) & 1)
        remaining = [
            mask & ~int(band[:max_bits].sum())
            for band in np.array_split(bits, num_bands)
        ]
        entries += [lit(mask).cast("long"), lit(remaining).cast("array<long>")]
    banded_df = df.select(
        "fingerprint", explode(create_map(*entries)[col("free")]).alias("free")
    )
    return banded_df.withColumn("bucket", expr("xxhash64(free, fingerprint & ~free)"))


def _search_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in ragged.rebatch_by_key(batches, "bucket", _INDEX_ROWS):
        index = GrayIndex(
            batch["fingerprint"].to_numpy().view(np.uint64), batch["bucket"].to_numpy()
        )
        roots = np.arange(len(batch))
        for src, dst in index.close_pairs(max_distance):
            roots = union_components(roots, src, dst)
        leaves = index.leaves.view(np.int64)
        is_non_root = roots != np.arange(len(batch))
        yield pa.record_batch(
            {"one": leaves[is_non_root], "other": leaves[roots[is_non_root]]}
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts, _WORD_BYTE_TABLE)
    width = np.minimum(words.counts, shingle_words)
    counts = np.where(width > 0, words.counts - width + 1, 0)
    all_starts = ragged.concat_ranges(words.offsets[:-1], counts)
    all_text_idx = ragged.parent_indices(counts)
    bit_counts = np.zeros((len(texts), 64))
    for i in range(0, len(all_starts), _SHINGLES_PER_BATCH):
        starts = all_starts[i : i + _SHINGLES_PER_BATCH]
        text_idx = all_text_idx[i : i + _SHINGLES_PER_BATCH]
        shingles = words.phrases(starts, starts + width[text_idx])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_idx)
        )
        # Counting byte values first takes eight passes over the hashes instead of sixty-four.
        for byte_idx, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(text_idx * 256 + byte, minlength=256 * len(texts))
            bit_counts[:, 8 * byte_idx : 8 * byte_idx + 8] += (
                histogram.reshape(-1, 256) @ _BYTE_BITS
            )
    majority = 2 * bit_counts > counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
