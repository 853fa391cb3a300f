"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in UTF-8 text in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Every identifier matches this pattern. Most texts do not, so they can skip the full scan.
PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9][ ().-]*[0-9][ ().-]*[0-9]"

_LOCAL_PART_CHARS = (string.ascii_letters + string.digits + "._%+-").encode()
_MAIL_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text range with an exclusive end offset."""

    kind: str
    start: int
    end: int


def find_identifiers(text: bytes) -> list[Span]:
    """Return the leftmost non-overlapping byte spans of each kind, dropping matches that fail validation."""
    spans = list(_find_emails(text))
    numeric_rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: bytes) -> Iterator[Span]:
    """Yield email spans by scanning back from each domain; matching the local part first takes quadratic time."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(match: bytes) -> bytes:
    return match.translate(None, b"+ ().-")


def _is_ip(match: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in match.split(b"."))


def _is_card(match: bytes) -> bool:
    digits = _extract_digits(match)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_terms = (
        (digit - ord("0")) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15
