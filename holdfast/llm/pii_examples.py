"""Weakly labelled training examples for the PII tagger, for corpora without annotations.

The fixed rules label real excerpts. Surrogate values are then inserted in many more formats than
the rules cover, along with hard negatives that the tagger must learn to ignore.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from holdfast.llm.pii_rules import match_rules
from holdfast.llm.spans import Finding

Example = tuple[str, Sequence[Finding]]

# Templates by kind. # is a digit, N a digit from 2 to 9, O a number up to 255, H a hex digit,
# W a word, T a top-level domain, Y a year and M a two-digit month or day.
SURROGATE_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W#@W-W.T",
        "W+W@W.W.T",
        "W [at] W [dot] T",
        "W.W(at)W(dot)T",
        "W[at]W.T",
        "W (at) W.T",
        "W @ W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "10.#.#.O",
        "192.168.#.O",
        "O[.]O[.]O[.]O",
        "2001:HHH:HHHH::HHHH:HHH",
        "HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "################",
        "4###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+N# ## #### ####",
        "+N###########",
        "+1-###-###-####",
        "+N# # ## ## ## ##",
        "(###) ###-####",
        "N##-###-####",
        "N##.###.####",
        "N## ### ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
# Non-PII templates: dates, times, amounts, versions, references, hashes and long character runs.
HARD_NEGATIVE_TEMPLATES = (
    "Y",
    "Y-M-M",
    "M/M/Y",
    "M.M.Y",
    "Y-Y",
    "(Y)",
    "Y-M-M M:M:M",
    "M:M",
    "#",
    "##",
    "###",
    "#####",
    "N######",
    "N#######",
    "#.#",
    "#.##.#",
    "v#.#.#",
    "$#,###.##",
    "#,###,###",
    "##.#%",
    "+#.#",
    "#.######",
    "pp. ###-###",
    "#, ##, ###",
    "@W",
    "W-####",
    "[W]",
    "(W)",
    "W.T",
    "at W",
    "https://W.T/W/###",
    "H" * 8,
    "H" * 32,
    'W = "' + "H" * 40 + '"',
    "H" * 96,
    "W" * 6,
    "W" * 24,
    "a" * 96,
    "x" * 96,
    "#" * 96,
)

_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
_PLAIN_TEXT = (
    "Please write to the office, or call us. We keep your account and address on file."
)


def generate_surrogate(template: str, words: Sequence[str], rng: random.Random) -> str:
    """Generate a synthetic value from the given template."""
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "O": lambda: rng.randrange(256),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_DOMAINS),
        "Y": lambda: rng.randrange(1900, 2040),
        "M": lambda: f"{rng.randrange(1, 29):02d}",
    }
    value = "".join(
        str(generators[char]()) if char in generators else char for char in template
    )
    return value.upper() if rng.random() < 0.1 else value


def generate_weak_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, inserting a surrogate and a hard negative into each excerpt."""
    rng = random.Random(seed)
    excerpts = [*excerpts, _PLAIN_TEXT]
    words = sorted(
        {word for text in excerpts for word in re.findall(r"\b[a-z]{2,10}\b", text)}
    )
    examples = []
    for i in range(count):
        excerpt, kind = excerpts[i % len(excerpts)], rng.choice(
            list(SURROGATE_TEMPLATES)
        )
        inserts = [
            (kind, rng.choice(SURROGATE_TEMPLATES[kind])),
            (None, rng.choice(HARD_NEGATIVE_TEMPLATES)),
        ]
        rng.shuffle(inserts)
        boundaries = [
            0,
            *(m.end() for m in re.finditer(r"[^\W\d]\S?\s", excerpt)),
            len(excerpt),
        ]
        offsets = sorted(rng.choices(boundaries, k=len(inserts)))
        example = _append_plain_text(("", []), excerpt[: offsets[0]])
        for (kind, template), offset, next_offset in zip(
            inserts, offsets, [*offsets[1:], None]
        ):
            prefix, suffix = rng.choice(
                [("", "")] * 6 + [("", "."), ("", ","), '""', "()"]
            )
            text, spans = example
            text += ("" if text[-1:].isspace() or not text else " ") + prefix
            value = generate_surrogate(template, words, rng)
            new_spans = (
                [Finding(kind, len(text), len(text) + len(value))] if kind else []
            )
            trailing_text = f"{suffix} {excerpt[offset:next_offset]}".rstrip(" ")
            example = _append_plain_text(
                (text + value, [*spans, *new_spans]), trailing_text
            )
        examples.append(example)
    return examples


def _append_plain_text(example: Example, suffix: str) -> Example:
    text, spans = example
    matches = [
        Finding(f.kind, f.start + len(text), f.end + len(text))
        for f in match_rules(suffix)
    ]
    return text + suffix, [*spans, *matches]
