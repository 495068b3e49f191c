"""Sequence packing by shortest-pack-first histogram packing (Krell et al., 2021).

The plan is built from the histogram of piece lengths alone, so its size depends on the sequence
length and not on the corpus. Pieces are then assigned to slots by their rank within each length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from holdfast.functions.columns import unique_column_name
from holdfast.llm.frames import with_group_row_number
from holdfast.llm.tokens import ID_BYTES
from holdfast.session import materialize
from holdfast.sources.inputs import create_literal_df

# The run-length encoded pieces of one sequence, as ordered (length, count) pairs.
PackingPattern = tuple[tuple[int, int], ...]

_SLOT_FIELDS = dict.fromkeys(
    ("length", "first_rank", "stop_rank", "copies", "sequence", "offset"), "bigint"
)


def plan_patterns(
    histogram: Mapping[int, int], max_tokens: int
) -> list[tuple[PackingPattern, int]]:
    """Return (packing pattern, sequence count) pairs for a histogram of piece lengths.

    Lengths are placed longest first, always into the shortest packs so far. When those have no
    room, new packs are opened and take as many pieces of the length as fit. Each length adds at
    most two patterns.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= max_tokens:
                used_tokens, pattern, available = heapq.heappop(packs)
                copies, count = 1, min(available, remaining)
                if count < available:
                    heapq.heappush(packs, (used_tokens, pattern, available - count))
            else:
                used_tokens, pattern, copies = (
                    0,
                    (),
                    min(max_tokens // length, remaining),
                )
                count = remaining // copies
            new_pattern = tuple(
                (Counter(dict(pattern)) + Counter({length: copies})).items()
            )
            heapq.heappush(packs, (used_tokens + copies * length, new_pattern, count))
            remaining -= copies * count
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def pack_pieces(
    pieces: DataFrame, max_tokens: int, identity: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is from 1 to ``max_tokens``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are ordered by the hash of the ``identity`` columns, which may hold nulls or duplicates,
    so the layout is independent of partitioning. Empty input returns no rows. Existing
    ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved. Omit
    ``ids`` to compute the layout without shuffling the tokens.
    """
    pieces = materialize(pieces)
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {max_tokens} tokens long"
        )
    rank_col = unique_column_name(pieces, "_rank")
    slot_col = unique_column_name(pieces, "_slot")
    ranked = with_group_row_number(
        pieces, "length", identity, rank_col, max(histogram.values(), default=0)
    )

    # Safe to broadcast: at most 2 * max_tokens patterns, each with fewer than
    # sqrt(2 * max_tokens) distinct lengths.
    slots = create_literal_df(
        pieces.sparkSession, _slots(plan_patterns(histogram, max_tokens)), _SLOT_FIELDS
    )
    slots = broadcast(slots.select(struct("*").alias(slot_col)))
    slot = col(slot_col)
    rank_in_slot = col(rank_col) - slot["first_rank"]
    join_cond = (
        (col("length") == slot["length"])
        & (rank_in_slot >= 0)
        & (col(rank_col) < slot["stop_rank"])
    )
    placement_cols = {
        "sequence_id": slot["sequence"]
        + call_function("div", rank_in_slot, slot["copies"]),
        "offset": slot["offset"] + rank_in_slot % slot["copies"] * slot["length"],
    }
    return (
        ranked.join(slots, join_cond)
        .withColumns(placement_cols)
        .drop(rank_col, slot_col)
    )


def assemble_sequences(
    packed: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``max_tokens``, unless the token count is already a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_tokens
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        call_function(
            "rpad", ids, (padded_length * ID_BYTES).cast("int"), padding
        ).alias("ids"),
    )


def _slots(patterns: Sequence[tuple[PackingPattern, int]]) -> Iterator[dict]:
    """Yield the rank range, first sequence id and offset for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, copies in pattern:
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + copies * count,
            )
            yield dict(
                zip(
                    _SLOT_FIELDS,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        copies,
                        sequence_id,
                        offset,
                    ),
                )
            )
            offset += copies * length
        sequence_id += count
