"""PII detection and redaction: fixed rules, plus a BiLSTM-CRF tagger for formats the rules miss.

The tagger processes every character of every text. It has a few thousand weights, is trained on a
bounded sample and is serialized with the tasks. Detection and redaction need no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    pmod,
    size,
    substring,
)

from holdfast.llm import lstm_crf, ragged
from holdfast.llm.frames import bounded_sample
from holdfast.llm.lstm_crf import Network
from holdfast.llm.pii_examples import Example, generate_weak_examples
from holdfast.llm.pii_rules import KINDS, PREFILTER_PATTERN, match_rules
from holdfast.llm.spans import (
    FINDINGS_SCHEMA,
    Finding,
    findings_array,
    replaced_texts,
    iter_matching_texts,
)
from holdfast.llm.texts import text_or_empty, text_udf

EXCERPT_CHARS = 160

_CHUNK_BYTES = 1 << 20

# Loose patterns that a tagged span must match to be reported as each kind.
_CANDIDATE_PATTERNS = {
    "email": re.compile(r"\S.{0,80}(@|[\[(]at[\])]).{1,80}(\.|dot).{1,80}", re.I),
    "ip": re.compile(
        r"((25[0-5]|2[0-4]\d|1?\d?\d)(\[?\.\]?|$)){4}|([0-9a-f]{0,4}:){4,7}\w+", re.I
    ),
    "card": re.compile(r"\d([ .-]?\d){13,18}"),
    "phone": re.compile(r"([+ ()./-]{0,2}\d){9,15}"),
}


def fit_tagger(
    labelled: DataFrame,
    text_col: str = "text",
    spans_col: str = "spans",
    max_examples: int = 20_000,
    steps: int = 700,
) -> Network:
    """Train on annotated texts, whose spans are structs of ``kind``, ``start`` and ``end``.

    At most ``max_examples`` texts are sampled, each contributing an excerpt around one of its
    spans. Null texts and spans are treated as empty, and kinds not in ``KINDS`` are ignored.
    """
    text = text_or_empty(text_col)
    spans = col(spans_col)
    anchor_span = get(spans, pmod(F.hash(text), greatest(size(spans), lit(1))))
    offset = greatest(anchor_span["start"] - EXCERPT_CHARS // 2, lit(0)).cast("int")
    overlapping = F.filter(
        spans, lambda s: (s["end"] > offset) & (s["start"] < offset + EXCERPT_CHARS)
    )
    columns = _excerpt(text, offset), offset.alias("first"), overlapping.alias("spans")
    examples = [
        (
            excerpt,
            [
                Finding(s.kind, max(s.start - offset, 0), s.end - offset)
                for s in spans or ()
            ],
        )
        for excerpt, offset, spans in bounded_sample(
            labelled, max_examples, text, *columns
        )
    ]
    return train_tagger(examples, steps)


def bootstrap_tagger(
    docs: DataFrame, text_col: str = "text", max_excerpts: int = 4_000, steps: int = 700
) -> Network:
    """Train without annotations, on weakly labelled excerpts of at most ``max_excerpts`` texts."""
    text = text_or_empty(text_col)
    offset = pmod(F.hash(text), greatest(length(text) - EXCERPT_CHARS, lit(1)))
    excerpts = [
        row.excerpt
        for row in bounded_sample(docs, max_excerpts, text, _excerpt(text, offset))
    ]
    return train_tagger(generate_weak_examples(excerpts, 2 * max_excerpts), steps)


def train_tagger(examples: Sequence[Example], steps: int = 700) -> Network:
    """Train the tagger on in-memory examples."""
    symbols, lengths = lstm_crf.encode_texts(
        pa.array([t for t, _ in examples], pa.large_string())
    )
    starts = ragged.lengths_to_offsets(lengths + lstm_crf.MARGIN)
    stream = np.full(starts[-1] + 1, lstm_crf.PADDING, np.uint8)
    stream[ragged.concat_ranges(starts[:-1], lengths)] = symbols
    tags = np.zeros(len(stream), np.int8)
    for (text, spans), start in zip(examples, starts):
        for span in spans:
            if span.kind in KINDS:
                tags[start : start + len(text)][span.start : span.end] = (
                    KINDS.index(span.kind) + 1
                )
    return lstm_crf.train(stream, tags, len(KINDS) + 1, steps)


def find_pii(
    docs: DataFrame,
    tagger: Network,
    text_col: str = "text",
    output_col: str = "findings",
) -> DataFrame:
    """Add ``output_col`` with each text's findings, sorted by kind (``KINDS`` order) and start.

    All rule matches are kept; the tagger only adds spans that do not overlap them. Null and empty
    texts have no findings, and long texts are not truncated. Rows are processed independently,
    including duplicates. An existing ``output_col`` is overwritten; other columns are preserved.
    """
    findings_udf = text_udf(partial(_findings, tagger), FINDINGS_SCHEMA, _CHUNK_BYTES)
    return docs.withColumn(output_col, findings_udf(text_col))


def redact_pii(docs: DataFrame, tagger: Network, text_col: str = "text") -> DataFrame:
    """Replace findings with placeholders such as ``<email>``, preserving other text and nulls."""
    redacted = text_udf(partial(_redact_batch, tagger), "string", _CHUNK_BYTES)(
        text_col
    )
    return docs.withColumn(text_col, coalesce(redacted, text_col))


def _excerpt(text: Column, offset: Column) -> Column:
    return substring(text, offset + 1, EXCERPT_CHARS).alias("excerpt")


def _findings(tagger: Network, texts: pa.Array) -> pa.Array:
    findings = {
        i: match_rules(text)
        for i, text in iter_matching_texts(texts, PREFILTER_PATTERN)
    }
    symbols, lengths = lstm_crf.encode_texts(texts)
    tags = lstm_crf.predict_tags(tagger, symbols, lengths)
    offsets = ragged.lengths_to_offsets(lengths)
    for i in np.unique(
        offsets.searchsorted(np.flatnonzero(tags), "right") - 1
    ).tolist():
        rule_spans = findings.get(i, [])
        predicted = _tagged_spans(
            texts[i].as_py(), tags[offsets[i] : offsets[i + 1]], rule_spans
        )
        findings[i] = sorted(
            [*rule_spans, *predicted], key=lambda f: (KINDS.index(f.kind), f.start)
        )
    return findings_array(findings, len(texts))


def _redact_batch(tagger: Network, texts: pa.Array) -> pa.Array:
    return replaced_texts("<{kind}>", texts, _findings(tagger, texts))


def _tagged_spans(
    text: str, tags: np.ndarray, rule_spans: Sequence[Finding]
) -> Iterator[Finding]:
    """Yield tagged spans, expanded to word boundaries, that do not overlap a rule match.

    Each span gets its most frequently predicted kind among those whose candidate pattern matches.
    """
    rule_mask = np.zeros(len(text), bool)
    for finding in rule_spans:
        rule_mask[finding.start : finding.end] = True
    prev_end = 0
    boundaries = np.flatnonzero(
        np.diff((tags > 0) & ~rule_mask, prepend=False, append=False)
    )
    for start, end in boundaries.reshape(-1, 2).tolist():
        if start < prev_end:
            continue
        votes = np.bincount(tags[start:end])
        while start > prev_end and text[start - 1 : start + 1].encode().isalnum():
            start -= 1
        while end < len(text) and text[end - 1 : end + 1].encode().isalnum():
            end += 1
        prev_end = end
        while start < end and not text[end - 1].isalnum():
            end -= 1
        while start < end and not text[start].isalnum():
            start += 1
        for prefix in "+(" if ")" in text[start:end] else "+":
            start -= text.endswith(prefix, 0, start)
        ranked = [
            KINDS[tag - 1] for tag in np.argsort(-votes, kind="stable") if votes[tag]
        ]
        kinds = [
            kind
            for kind in ranked
            if _CANDIDATE_PATTERNS[kind].fullmatch(text, start, end)
        ]
        if kinds and not rule_mask[start:end].any():
            yield Finding(kinds[0], start, end)
