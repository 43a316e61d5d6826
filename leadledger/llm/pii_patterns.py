"""Regex-based detection and validation of emails, IPv4 addresses, card numbers and phone numbers.

Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped
without retrying shorter substrings. Every search runs in linear time, regardless of word length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, end exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    return 14 <= len(digits := extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= len(extract_digits(found)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    # Match the domain first: starting from the local part takes quadratic time on long words.
    prev_domain_start = last_email_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_domain_start, last_email_end)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            last_email_end = domain.end()
            yield Span("email", start, last_email_end)


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, sorted by start offset and then in ``PATTERN_KINDS`` order."""
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )
    return sorted(spans, key=lambda span: span.start)
