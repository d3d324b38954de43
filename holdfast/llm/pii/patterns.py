"""Base PII regex patterns and checksum validators."""

from __future__ import annotations

from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")


class Span(NamedTuple):
    """A text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def is_ipv4(value: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in value.split(".")]
    return len(parts) == 4 and all(
        len(p) <= 3 and p.isdigit() and int(p) <= 255 for p in parts
    )


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


# Pattern and validator for each kind. A match that fails at the start of a character run fails
# anywhere in it, so (*SKIP) skips the rest of the run to avoid quadratic time on long runs.
_BASE_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), is_ipv4),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]+)+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
