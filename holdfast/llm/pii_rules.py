"""Regex rules for PII detection. Each runs in time linear in the length of the text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from holdfast.llm.spans import Finding

KINDS = ("email", "ip", "card", "phone")

# Every rule match contains this pattern, so texts without it can be skipped.
PREFILTER_PATTERN = r"@|[0-9][ .-]?[0-9]|\+[0-9]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def match_rules(text: str) -> list[Finding]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by kind and start.

    IP octets must be at most 255, cards need 16 to 19 digits that pass the Luhn check, and phone
    numbers need a plus sign and 8 to 15 digits. Substrings of an invalid match are not retried.
    """
    spans = (
        _find_emails(text),
        (
            m.span()
            for m in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, m[0].split(".")))
        ),
        (
            m.span()
            for m in _CARD_PATTERN.finditer(text)
            if _is_card(extract_digits(m[0]))
        ),
        (
            m.span()
            for m in _PHONE_PATTERN.finditer(text)
            if 8 <= len(extract_digits(m[0])) <= 15
        ),
    )
    return [
        Finding(kind, *span, True)
        for kind, matches in zip(KINDS, spans)
        for span in matches
    ]


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by searching outwards from each ``@``.

    Matching from the left would take quadratic time on long words.
    """
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if match[1] and start < match.start():
            yield start, match.end()
            min_start = match.end()
        else:
            min_start = match.start() + 1


def _is_octet(digits: str) -> bool:
    return int("0" + digits.lstrip("0")[:4]) <= 255


def _is_card(digits: str) -> bool:
    terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(term // 10 + term % 10 for term in terms) % 10 == 0
    )
