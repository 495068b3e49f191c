"""Secret detection using regex rules and character-level Markov models.

Two first-order models, one for random strings and one for identifiers, are fitted on labelled
samples. A token's score is the log-likelihood ratio between them, so a key is flagged while a long
word or ``camelCaseName`` of the same length is not.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    split,
    substring,
)

from holdfast.llm import ragged
from holdfast.llm.frames import bounded_sample
from holdfast.llm.spans import (
    FINDINGS_SCHEMA,
    Finding,
    findings_array,
    iter_matching_texts,
)
from holdfast.llm.texts import (
    SPACE,
    TokenizedTexts,
    byte_to_character_positions,
    text_or_empty,
    text_udf,
    make_word_byte_table,
)
from holdfast.sources.inputs import create_literal_df

# Maps each finding kind to a regex and the minimum length of its capture group.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*RULES, "random")

# Common key alphabets: hex, base32, base36, base62 and both base64 variants.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Words common in program identifiers, which a corpus of prose may lack.
CODE_WORDS = """
    abstract access account add application array async attribute authentication backup batch
    buffer build byte cache callback check class client column command config connection context
    controller copy count create current data debug default delete deploy directory display
    document element error event exception execute export factory field file filter format function
    get global group handler header http index input instance item job json key layout length level
    library list load lock manager max message method module name network next number object offset
    option output package parameter parse path policy process project provider proxy public query
    queue read request resource response result row schema security service session set size source
    stream string system table task test text thread timeout type update user value version view
    window worker write zone
""".split()

_TOKEN_SEPARATOR_PATTERN = "[^A-Za-z0-9+/_-]"
_TOKEN_BYTE_TABLE = make_word_byte_table(_TOKEN_SEPARATOR_PATTERN.encode())
_EXCERPT_CHARS = 400
_BACKOFF_WEIGHT = 0.2


def generate_labelled_samples(
    docs: DataFrame,
    text_col: str = "text",
    max_texts: int = 2_000,
    samples_per_class: int = 10_000,
) -> DataFrame:
    """Generate ``sample`` and ``is_random`` training rows for a corpus without labelled secrets.

    Negative samples are identifiers built from ``CODE_WORDS`` and from words in excerpts of at most
    ``max_texts`` documents. Positive samples are random strings drawn from ``KEY_ALPHABETS``.
    """
    text = text_or_empty(text_col)
    offset = pmod(F.hash(text), greatest(length(text) - _EXCERPT_CHARS, lit(1)))
    rows = bounded_sample(
        docs, max_texts, text, substring(text, offset + 1, _EXCERPT_CHARS).alias("t")
    )
    words = [
        word.lower()
        for row in rows
        for word in re.findall(r"\b[A-Za-z][a-z]+\b", row.t)
    ]
    rng, samples = random.Random(0), []
    for _ in range(samples_per_class):
        key = "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48)))
        identifier = _generate_identifier(
            rng.choice([CODE_WORDS, words or CODE_WORDS]), rng
        )
        samples += [
            {"sample": key, "is_random": True},
            {"sample": identifier, "is_random": False},
        ]
    return create_literal_df(
        docs.sparkSession, samples, {"sample": "string", "is_random": "boolean"}
    )


def fit_log_ratios(
    labelled_df: DataFrame, sample_col: str = "sample", label_col: str = "is_random"
) -> np.ndarray:
    """Return the log2 likelihood ratio (random vs. identifier) of each ASCII character transition.

    Transitions are counted over all rows, skipping those with a null sample or label. A space marks
    the start and end of a token. If either class has no samples, every ratio is 0.
    """
    token = regexp_replace(col(sample_col), _TOKEN_SEPARATOR_PATTERN, " ")
    chars_df = labelled_df.select(
        col(label_col).cast("boolean").cast("int").alias("label"),
        split(concat(lit(" "), token, lit(" ")), "").alias("letters"),
    ).dropna()
    bigrams = chars_df.selectExpr(
        "label",
        "inline(arrays_zip(letters, slice(letters, 2, size(letters)))) AS (this, next)",
    )
    counts = np.zeros((2, 128, 128))
    totals = (
        bigrams.filter("next != ''")
        .groupBy("label", F.ascii("this"), F.ascii("next"))
        .count()
    )
    for label, current_code, next_code, count in totals.collect():
        counts[label, current_code, next_code] = count
    counts[:, SPACE, SPACE] = 0
    if not counts.any(axis=(1, 2)).all():
        return np.zeros((128, 128))
    identifier_probs, random_probs = map(_transition_probabilities, counts)
    return np.log2(random_probs / identifier_probs)


def find_secrets(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text_col: str = "text",
    output_col: str = "findings",
    min_length: int = 16,
    min_bits: float = 12.0,
) -> DataFrame:
    """Add ``output_col`` with each text's findings, sorted by start and then in ``KINDS`` order.

    Every match of ``RULES`` is reported; an assignment's span includes its keyword. A token not
    covered by a rule is reported as ``random`` if it has at least ``min_length`` characters,
    contains a letter and scores at least ``min_bits``. Null and empty texts have no findings, and
    long texts are not truncated. Rows are scanned independently, including duplicates. Other
    columns are preserved, but an existing ``output_col`` is overwritten.
    """
    scan_udf = text_udf(
        partial(_findings, log_ratios, min_length, min_bits), FINDINGS_SCHEMA
    )
    return docs.withColumn(output_col, scan_udf(text_col))


def _generate_identifier(words: Sequence[str], rng: random.Random) -> str:
    parts = rng.choices(words, k=rng.randint(1, 5))
    if rng.random() < 0.15:
        number = rng.choice(
            [rng.randrange(10), rng.randrange(300), rng.randrange(1990, 2030)]
        )
        parts.insert(rng.randint(1, len(parts)), str(number))
    separator, convert_case = rng.choice(
        [
            ("", str.lower),
            ("", str.title),
            ("", str.title),
            ("", str.upper),
            ("_", str.upper),
        ]
        + [(separator, str.lower) for separator in "_-/"]
    )
    return separator.join(map(convert_case, parts))


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return character transition probabilities, smoothed with the unigram distribution."""
    unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    bigram_probs = (counts + unigram_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _BACKOFF_WEIGHT) * bigram_probs + _BACKOFF_WEIGHT * unigram_probs


def _findings(
    log_ratios: np.ndarray, min_length: int, min_bits: float, texts: pa.Array
) -> pa.Array:
    by_text: dict[int, list[Finding]] = {}
    for kind, (pattern, min_chars) in RULES.items():
        for i, text in iter_matching_texts(texts, pattern):
            matches = (
                m
                for m in re.finditer(pattern, text, re.ASCII)
                if len(m[1]) >= min_chars
            )
            by_text.setdefault(i, []).extend(
                Finding(kind, *m.span(), True) for m in matches
            )

    words = TokenizedTexts.split(texts, _TOKEN_BYTE_TABLE)
    tokens = np.flatnonzero(np.diff(words.bounds) > min_length)
    transition_counts = words.bounds[tokens + 1] - words.bounds[tokens]
    # A space precedes every packed word; for the first word, index -1 wraps to the final space.
    positions = ragged.concat_ranges(words.bounds[tokens], transition_counts)
    token_idx = ragged.parent_indices(transition_counts)
    characters = words.packed[positions]
    scores = np.bincount(token_idx, log_ratios[words.packed[positions - 1], characters])
    letter_counts = np.bincount(token_idx, np.strings.isalpha(characters.view("S1")))
    tokens = tokens[(scores >= min_bits) & (letter_counts > 0)]
    text_idx = words.text_of(tokens)
    spans = byte_to_character_positions(
        texts, text_idx, words.byte_spans(tokens, tokens + 1)
    )
    for i, start, end in zip(text_idx.tolist(), *spans.tolist()):
        by_text.setdefault(i, []).append(Finding("random", start, end))
    return findings_array(
        {i: _sort_and_deduplicate(findings) for i, findings in by_text.items()},
        len(texts),
    )


def _sort_and_deduplicate(findings: Sequence[Finding]) -> list[Finding]:
    """Sort the findings and drop model findings already covered by a rule match."""
    deduplicated, max_end = [], 0
    for finding in sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind))):
        if finding.by_rule or finding.end > max_end:
            deduplicated.append(finding)
        max_end = max(max_end, finding.end)
    return deduplicated
