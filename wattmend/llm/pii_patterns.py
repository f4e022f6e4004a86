"""Regex patterns and validators for PII: email and IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import regex


class PiiPattern(NamedTuple):
    """Detection rule for one PII kind. ``clue`` is a prefilter regex, and ``check`` validates each match."""

    kind: str
    clue: str
    expression: regex.Pattern
    check: Callable[[str], bool]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the leftmost non-overlapping match spans. Invalid matches are dropped without trying a substring."""
        return [
            match.span()
            for match in self.expression.finditer(text)
            if self.check(match[0])
        ]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (part.lstrip("0") for part in text.split("."))
    )


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * n - 9 * (n > 4) for n in digits[1::2])) % 10
        == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# (*SKIP) does not affect the results. It avoids retrying a failed match at every character of a very long run.
PATTERNS = (
    PiiPattern(
        "email",
        "@",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    PiiPattern(
        "ip",
        r"\.[0-9]+\.[0-9]",
        regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++"),
        _is_ip,
    ),
    PiiPattern(
        "card", "[0-9][0-9 -]{11}", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    PiiPattern(
        "phone", r"\+[0-9]", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone
    ),
)
