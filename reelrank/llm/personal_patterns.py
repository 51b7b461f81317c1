"""Regex-based detection of personal data: e-mail and IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

# The capture group is optional so that runs that cannot start an address are consumed, keeping the search linear.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP_PATTERN = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PATTERN_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A span of personal data from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation. Substrings of a rejected match are not retried."""
    detectors = zip(
        PATTERN_KINDS,
        (EMAIL_PATTERN, IP_PATTERN, CARD_PATTERN, PHONE_PATTERN),
        (_is_email, _is_ip, _is_card, _is_phone),
    )
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        if kind != "email" or "@" in text
        for match in filter(is_valid, pattern.finditer(text))
    ]


def _is_email(match: re.Match) -> bool:
    return match.lastindex is not None


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_checksum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]
