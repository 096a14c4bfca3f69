"""Regex patterns for standard PII formats, and validation rules for each kind of PII."""

from __future__ import annotations

import ipaddress
import re
import string

from shelfcast.llm.tagger import Span

# Group 1 captures the value. The non-capturing alternatives consume runs that cannot start a match,
# which leaves the results unchanged but keeps the search linear in the length of the text.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# A pattern can only match if the text contains at least one of these characters.
PREFILTER_CHARS = {
    "email": "@",
    "ip": string.digits,
    "card": string.digits,
    "phone": "+",
}
OBFUSCATED_EMAIL = re.compile(
    r"\w ?(?:@|[\[({]at[\])}]| AT ) ?[\w-]+ ?(?:\.|[\[({]dot[\])}]| DOT ) ?\w"
)
NOT_A_DIGIT = re.compile(r"[^0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches for each kind. Invalid matches are not retried."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if any(char in text for char in PREFILTER_CHARS[kind])
        for match in pattern.finditer(text)
        if match[1] and is_valid(kind, match[1])
    ]


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` is valid for ``kind``. Kinds without a validation rule accept any value."""
    digits = NOT_A_DIGIT.sub("", value)
    match kind:
        case "email":
            email_match = PATTERNS["email"].fullmatch(value)
            return bool(
                email_match and email_match[1] or OBFUSCATED_EMAIL.search(value)
            )
        case "ip":
            return _is_ip_address(value.replace("[.]", "."))
        case "card":
            return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "secret":
            return (
                len(value) >= 20
                and 0 < len(digits) < len(value)
                and len(value.split()) == 1
            )
    return True


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )


def _is_ip_address(value: str) -> bool:
    unpadded = re.sub(r"(?<![^.])0+(?=[0-9])", "", value)
    try:
        ipaddress.ip_address(unpadded)
    except ValueError:
        return False
    return True
