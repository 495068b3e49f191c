"""Language identification that labels the spans of mixed-language text.

A word's scripts determine its candidate languages. Candidates are scored by naive Bayes over
character n-grams, and Viterbi decoding assigns each word a language with a fixed switch penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, size

from holdfast.functions.columns import unique_column_name
from holdfast.llm import ragged, viterbi
from holdfast.llm.frames import hash_fraction, with_struct_fields
from holdfast.llm.texts import (
    SPACE,
    TokenizedTexts,
    limit_arrow_batch_size,
    byte_to_character_positions,
    get_bytes_and_offsets,
    text_or_empty,
    text_udf,
    make_word_byte_table,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Maps the first code point of each Unicode range to the script of its letters.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Syriac",
    0x0750: "Arabic",
    0x0780: "Thaana",
    0x07C0: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Mongolian",
    0x18B0: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3130: "Hangul",
    0x3190: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "Armenian",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "Hangul",
    0x10000: "Other",
    0x20000: "Han",
}

_SCRIPTS = sorted(set(SCRIPT_RANGES.values()))
_RANGE_STARTS = np.array(list(SCRIPT_RANGES))
_RANGE_SCRIPTS = np.array([_SCRIPTS.index(script) for script in SCRIPT_RANGES.values()])

_WORD_BYTE_TABLE = make_word_byte_table(rb"[^A-Za-z\x80-\xff]", fold_case=True)
_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.02
_MIN_SCRIPT_SHARE = 0.02
# Caps a word's score margin regardless of its length, except over languages excluded by script.
_MAX_SCORE_MARGIN = 10.0
_EXCLUDED_SCORE = -1e6
_CHUNK_BYTES = 3 << 20
_VOCABULARY_BATCH_SIZE = 16_384
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang:string,start:int,end:int>>"


class LanguageModel(NamedTuple):
    """Log-ratio ``weights`` indexed by (hashed n-gram, language), and a script bitmask per language."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 10_000,
) -> LanguageModel:
    """Fit a model on n-gram and script counts from about ``texts_per_language`` texts per language.

    Texts are deduplicated so that repeats neither inflate the sample nor dominate the counts. Rows
    with a null language are ignored. Counting runs on the executors, and the model takes half a
    megabyte per language, for up to ``MAX_LANGUAGES`` languages.
    """
    train_df = labelled_df.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    feature_counts = np.zeros((_NGRAM_BUCKETS + len(_SCRIPTS), len(languages)))
    if languages:
        limit_arrow_batch_size(train_df.sparkSession)
        language_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
        sample_fractions = lit(
            [texts_per_language / doc_counts[language] for language in languages]
        )
        sample_df = train_df.filter(
            hash_fraction("text") < get(sample_fractions, language_idx)
        )
        sample_df = sample_df.select(language_idx.alias("language"), "text").distinct()
        partial_counts = sample_df.mapInArrow(
            _count_features, "feature long, language long, count double"
        )
        totals = partial_counts.groupBy("feature", "language").sum("count").toArrow()
        feature, language, total = (column.to_numpy() for column in totals.columns)
        feature_counts[feature, language] = total

    ngram_freqs, script_freqs = (
        counts / np.maximum(counts.sum(axis=0), 1)
        for counts in np.split(feature_counts, [_NGRAM_BUCKETS])
    )
    mean_freqs = ngram_freqs.sum(axis=1, keepdims=True) / max(len(languages), 1)
    ratios = np.divide(
        ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
    )
    weights = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING).astype(np.float32)
    script_masks = (1 << np.arange(len(_SCRIPTS))) @ (script_freqs >= _MIN_SCRIPT_SHARE)
    return LanguageModel(languages, weights, script_masks)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = 15.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, computed from the full text only.

    The prediction is the language whose spans contain the most letters, with ties broken by name.
    The score is its share of the letters times its posterior on those spans. Letters in a script
    that no language uses are not attributed to any language. Null texts, texts without letters, and
    all texts under a model with no languages get ``und`` with score 0 and no spans. Rows are
    classified independently, including duplicates. Existing columns with the three output names
    are overwritten; all others pass through.
    """
    return with_struct_fields(
        docs, _make_language_udf(docs, model, switch_penalty)(text_col)
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.25,
    switch_penalty: float = 15.0,
) -> DataFrame:
    """Drop documents that are ``und`` or score below ``min_score``, leaving the rest unchanged.

    A model with no languages cannot classify anything, so it only drops texts without letters.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "_language")
    scored_df = docs.withColumn(
        prediction_col, _make_language_udf(docs, model, switch_penalty)(text_col)
    )
    is_identified = (size(col(prediction_col)["lang_spans"]) > 0) & (
        col(prediction_col)["score"] >= min_score
    )
    return scored_df.filter(is_identified).drop(prediction_col)


def label_words(
    scores: np.ndarray, word_ids: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Viterbi-decode each word's language in a batch of texts. ``word_ids`` index rows of ``scores``.

    A run of words with the same top-scoring language is labelled directly when its total margin
    exceeds two switch penalties, as that label is certain. Only words between such runs are decoded.
    """
    margins = np.ptp(np.sort(scores, axis=1)[:, -2:], axis=1)[word_ids]
    top_labels = scores.argmax(axis=1)[word_ids]
    run_starts = np.flatnonzero(
        ragged.run_start_mask(
            ragged.parent_indices(lengths) * scores.shape[1] + top_labels
        )
    )
    run_labels = np.where(
        np.add.reduceat(margins, run_starts) > 2 * switch_penalty,
        top_labels[run_starts],
        viterbi.UNKNOWN,
    )
    known_labels = run_labels.repeat(np.diff(run_starts, append=len(word_ids)))
    step = viterbi.make_switch_penalty_step(switch_penalty, scores.shape[1])
    return viterbi.decode_unknown_labels(
        known_labels, scores[word_ids[known_labels == viterbi.UNKNOWN]], lengths, step
    )


def _make_language_udf(docs: DataFrame, model: LanguageModel, switch_penalty: float):
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    # The score matrix is words x languages, so use smaller chunks when there are more languages.
    chunk_bytes = _CHUNK_BYTES * 4 // max(len(model.languages), 4)
    return text_udf(
        partial(_identify_batch, broadcast_model, switch_penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )


class _VocabularyFeatures:
    """The letter and n-gram features of a vocabulary, each paired with its word id."""

    def __init__(self, vocabulary: pa.Array):
        joined = " " + get_bytes_and_offsets(vocabulary)[0].tobytes().decode().lower()
        self._points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._word = np.cumsum(self._points == SPACE) - 1
        is_letter = np.strings.isalpha(self._points.view("U1"))
        self.letter_word = self._word[is_letter]
        range_idx = _RANGE_STARTS.searchsorted(self._points[is_letter], "right") - 1
        self.letter_script = _RANGE_SCRIPTS[range_idx]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and hashes for each n-gram length, with words space-padded at both ends."""
        hashes = np.zeros(len(self._points) + 1, np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + self._points[offset:]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            word_ids = self._word[: len(hashes)]
            within_word = (
                word_ids == self._word[offset - 1 : -1]
                if offset
                else self._points != SPACE
            )
            yield word_ids[within_word], (
                hashes[within_word] >> np.uint64(64 - _NGRAM_HASH_BITS)
            ).astype(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams and scripts per language. Script ids follow the n-gram ids."""
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            counts = counts_by_language.setdefault(
                language, np.zeros(_NGRAM_BUCKETS + len(_SCRIPTS))
            )
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            texts = texts.cast(pa.large_string())
            for chunk in ragged.slices(get_bytes_and_offsets(texts)[1], _CHUNK_BYTES):
                word_ids, vocabulary = TokenizedTexts.split(
                    texts[chunk], _WORD_BYTE_TABLE
                ).encoded()
                word_counts = np.bincount(word_ids).astype(float)
                features = _VocabularyFeatures(vocabulary)
                np.add.at(
                    counts,
                    _NGRAM_BUCKETS + features.letter_script,
                    word_counts[features.letter_word],
                )
                for ngram_word_ids, ngram_hashes in features.grams():
                    np.add.at(counts, ngram_hashes, word_counts[ngram_word_ids])
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "feature": feature_ids,
                "language": np.full(len(feature_ids), language),
                "count": counts[feature_ids],
            }
        )


def _score_vocabulary(
    model: LanguageModel, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's per-language scores, its letter count, and whether its script is known."""
    features = _VocabularyFeatures(vocabulary)
    vocab_size = len(vocabulary)
    scores = np.zeros((vocab_size, len(model.languages)), np.float32)
    for ngram_word_ids, ngram_hashes in features.grams():
        word_starts = np.flatnonzero(ragged.run_start_mask(ngram_word_ids))
        scores[ngram_word_ids[word_starts]] += np.add.reduceat(
            model.weights.take(ngram_hashes, axis=0), word_starts
        )
    script_masks = np.zeros(vocab_size, np.int64)
    np.bitwise_or.at(script_masks, features.letter_word, 1 << features.letter_script)
    script_overlap = np.bitwise_count(script_masks[:, None] & model.scripts)
    is_candidate = script_overlap == script_overlap.max(axis=1, keepdims=True)
    best_scores = np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
    scores = np.where(
        is_candidate,
        np.maximum((scores - best_scores) / _MAX_NGRAM_LENGTH, -_MAX_SCORE_MARGIN),
        _EXCLUDED_SCORE,
    )
    return (
        scores,
        np.bincount(features.letter_word, minlength=vocab_size),
        script_overlap.any(axis=1),
    )


def _identify_batch(
    shipped: Broadcast, switch_penalty: float, texts: pa.Array
) -> pa.Array:
    model = LanguageModel(*shipped.value)
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED], np.zeros((_NGRAM_BUCKETS, 1), np.float32), np.zeros(1, int)
        )
        texts = pa.repeat(pa.scalar("", texts.type), len(texts))
    num_languages = len(model.languages)
    language_names = pa.array([*model.languages, UNDETERMINED])
    tokens = TokenizedTexts.split(texts, _WORD_BYTE_TABLE)
    word_ids, vocabulary = tokens.encoded()
    batch_starts = range(0, len(vocabulary) + 1, _VOCABULARY_BATCH_SIZE)
    scored_batches = (
        _score_vocabulary(model, vocabulary[i : i + _VOCABULARY_BATCH_SIZE])
        for i in batch_starts
    )
    scores, letter_counts, has_known_script = map(np.concatenate, zip(*scored_batches))
    alpha_token_idx = np.flatnonzero((letter_counts > 0)[word_ids])
    word_ids = word_ids[alpha_token_idx]
    lengths = np.diff(alpha_token_idx.searchsorted(tokens.offsets))
    labels = label_words(scores, word_ids, lengths, switch_penalty)
    scores = scores.take(word_ids, axis=0)
    text_idx = ragged.parent_indices(lengths)

    is_span_start = ragged.run_start_mask(text_idx * num_languages + labels)
    span_first = np.flatnonzero(is_span_start)
    span_last = np.flatnonzero(np.roll(is_span_start, -1))
    span_text_idx = text_idx[span_first]
    span_labels = labels[span_first]
    letters_by_language = np.zeros((len(texts), num_languages))
    np.add.at(
        letters_by_language,
        (span_text_idx, span_labels),
        np.add.reduceat((letter_counts * has_known_script)[word_ids], span_first),
    )
    predictions = letters_by_language.argmax(axis=1)
    letter_share = letters_by_language.max(axis=1) / np.maximum(
        np.bincount(text_idx, letter_counts[word_ids], len(texts)), 1
    )
    logits = np.zeros_like(letters_by_language)
    matches_prediction = span_labels == predictions[span_text_idx]
    np.add.at(
        logits,
        span_text_idx[matches_prediction],
        np.add.reduceat(scores, span_first)[matches_prediction],
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))

    byte_spans = tokens.byte_spans(
        alpha_token_idx[span_first], alpha_token_idx[span_last] + 1
    )
    start, end = byte_to_character_positions(texts, span_text_idx, byte_spans).astype(
        np.int32
    )
    spans = ragged.make_struct_array(
        lang=language_names.take(span_labels), start=start, end=end
    )
    return ragged.make_struct_array(
        lang_pred=language_names.take(
            np.where(lengths > 0, predictions, num_languages)
        ),
        score=letter_share
        * odds[np.arange(len(texts)), predictions]
        / odds.sum(axis=1),
        lang_spans=ragged.group_by_parent(span_text_idx, len(texts), spans),
    )
