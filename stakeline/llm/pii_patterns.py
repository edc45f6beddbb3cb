"""Rule-based PII detection using regex patterns and validation checks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *PATTERN_KINDS,
    "name",
    "address",
    "birth_date",
    "national_id",
    "iban",
    "secret",
)
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# The lookbehind gives the same matches but avoids rescanning a long run from every character.
_NEXT_EMAIL = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """Code point offsets (end exclusive) and an index into ``KINDS``. Sorts by start, then kind."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation."""
    matches_by_kind = (
        _find_emails(text),
        (
            match
            for match in _IP.finditer(text)
            if all(map(is_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return [
        Span(m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    ]


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    doubled_sum = sum(LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10


def is_octet(digits: str) -> bool:
    """Return whether a digit string of any length has a value of at most 255."""
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _find_emails(text: str) -> Iterator[re.Match]:
    position, last_at_sign = 0, text.rfind("@")
    while position < last_at_sign:
        match = _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position)
        if not match:
            return
        yield match
        position = match.end()


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and luhn_sum(digits) == 0
