"""Character span utilities. Positions are zero-based code point offsets with an exclusive end."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, size, transform, when

from holdfast.functions.columns import ColumnOrName, as_column
from holdfast.llm.texts import text_udf

FINDINGS_SCHEMA = "array<struct<kind:string,start:int,end:int,by_rule:boolean>>"

_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
    )
)


class Finding(NamedTuple):
    """A span of sensitive text, detected by a fixed rule or a trained model."""

    kind: str
    start: int
    end: int
    by_rule: bool = False


def findings_array(
    findings: Mapping[int, Sequence[Finding]], num_texts: int
) -> pa.Array:
    """Convert findings keyed by text index to an Arrow array, with empty lists for missing keys."""
    return pa.array(
        [[tuple(f) for f in findings.get(i, ())] for i in range(num_texts)],
        _FINDINGS_ARROW_TYPE,
    )


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for texts matching ``pattern``, using Arrow's linear-time regex."""
    matches = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return ((i, texts[i].as_py()) for i in np.flatnonzero(matches).tolist())


def format_findings(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])),
        ",",
    )


def replace_spans(text: ColumnOrName, spans: ColumnOrName, marker: str = "") -> Column:
    """Replace each span with ``marker``, which may reference span fields, e.g. ``<{kind}>``.

    Overlapping spans are merged and use the first span's marker. Texts without spans, including
    nulls, are returned unchanged and never leave the JVM.
    """
    text, spans = as_column(text), as_column(spans)
    has_spans = size(spans) > 0
    replaced = text_udf(partial(replaced_texts, marker), "string")(
        when(has_spans, text), spans
    )
    return when(has_spans, replaced).otherwise(text)


def replaced_texts(marker: str, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Implement ``replace_spans`` for one Arrow batch, returning null for texts without spans."""
    results = []
    for value, text_spans in zip(texts, spans.to_pylist()):
        text = value.as_py() if text_spans else None
        parts = []
        cursor = 0
        for span in sorted(text_spans or (), key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], marker.format(**span)]
            cursor = max(cursor, span["end"])
        results.append(text and "".join(parts) + text[cursor:])
    return pa.array(results, pa.string())
