"""High-recall generation of candidate PII spans, and feature extraction for classifying them."""

from __future__ import annotations

import ipaddress
import math
import re
import string
from collections import Counter
from collections.abc import Iterator

from holdfast.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

CONTEXT_CHARACTERS = 24
MAX_DIGIT_GROUPS = 6
# Minimum and maximum digit count for a window of digit groups to be a candidate of each kind.
DIGIT_KINDS = {"phone": (7, 15), "card": (13, 19), "national_id": (9, 9)}
# Access key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII value.
CUES = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|host|address|server",
    "card": "card|visa|amex|payment",
    "phone": r"phone|\btel\b|call|mobile|fax",
    "iban": "iban|account|bank",
    "national_id": r"\bssn\b|social security|taxpayer",
    "secret": "password|passwd|pwd|secret|token|key|bearer",
}
NON_PII_CUES = (
    r"order|invoice|isbn|version|build|commit|checksum|serial|\bsha|\bref\b|\bid\b"
)

_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        ("email", rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++)+)"),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        ("secret", r"""[:=] ?["']?([^\s"',;]{6,})"""),
        (
            "secret",
            r"(?<![\w+/-])(?![A-Z]?[a-z-]*+(?![\w+/]))([A-Za-z0-9_+/-]{16,}+)(?!\w)",
        ),
    ]
]
_DIGIT_RUN = re.compile(r"[+(]?[0-9][0-9 ().-]*")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_CUE_PATTERNS = {kind: re.compile(keywords) for kind, keywords in CUES.items()}
_NON_PII_PATTERN = re.compile(NON_PII_CUES)
_TRIGGER_CHARS = string.digits + "@:=[(_+/"
_CHAR_CLASS_TABLE = bytes.maketrans(
    (_TRIGGER_CHARS + string.ascii_uppercase + string.ascii_lowercase + "-").encode(),
    b"0" * len(_TRIGGER_CHARS) + b"A" * 26 + b"a" * 27,
)


def is_plain_prose(text: bytes) -> bool:
    """Return True if a fast pre-filter rules out any base pattern or candidate match."""
    char_classes = text.translate(_CHAR_CLASS_TABLE)
    return (
        b"0" not in char_classes
        and b"aA" not in char_classes
        and b"AA" not in char_classes
    )


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield every span that might be PII. Spans may overlap, and most are false positives."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(text):
            yield Span(kind, *match.span(1))
    for run in _DIGIT_RUN.finditer(text):
        groups = list(_DIGIT_GROUP.finditer(text, *run.span()))
        for i, first in enumerate(groups):
            n_digits = 0
            for last in groups[i : i + MAX_DIGIT_GROUPS]:
                n_digits += len(last[1])
                for kind, (min_digits, max_digits) in DIGIT_KINDS.items():
                    if min_digits <= n_digits <= max_digits:
                        yield Span(kind, first.start(), last.end())


def features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, value format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start].lower()
    right_context = text[span.end : span.end + 2]
    digits = extract_digits(value)
    part_lengths = [len(part) for part in re.findall(r"[^\W_]+", value)] or [0]
    char_probabilities = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        digits[0] if digits else -1,
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(p * math.log2(p) for p in char_probabilities),
        len(part_lengths),
        part_lengths[0],
        part_lengths[len(part_lengths) // 2],
        part_lengths[-1],
        min(part_lengths),
        max(part_lengths),
        *(value.count(separator) for separator in " -.+/"),
        value.count("(") + value.count(")"),
        _passes_validation(span.kind, value),
        _cue_proximity(_CUE_PATTERNS[span.kind], left_context),
        _cue_proximity(_NON_PII_PATTERN, left_context),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        _boundary_attachment_score(left_context[:-3:-1]),
        _boundary_attachment_score(right_context),
    ]


def _passes_validation(kind: str, value: str) -> bool:
    """Return whether the value passes the standard validation check for its kind."""
    match kind:
        case "card":
            return passes_luhn(extract_digits(value))
        case "iban":
            return iban_remainder(value) == 1
        case "secret":
            return value.startswith(KEY_PREFIXES)
        case "ip":
            try:
                return bool(ipaddress.ip_address(value))
            except ValueError:
                return False
    return False


def _cue_proximity(cue_pattern: re.Pattern, left_context: str) -> int:
    """Score the nearest preceding context keyword: higher if closer, and 0 if there is none."""
    distances = [
        len(left_context) - match.end() for match in cue_pattern.finditer(left_context)
    ]
    return CONTEXT_CHARACTERS - min(distances, default=CONTEXT_CHARACTERS)


def _boundary_attachment_score(adjacent_chars: str) -> int:
    """Score how strongly a span's two adjacent characters (nearest first) suggest a longer token."""
    if adjacent_chars[:1].isalnum() or adjacent_chars[:2] in (" )", " ("):
        return 3
    if adjacent_chars[1:2].isalnum() and adjacent_chars[0] in "-./:_":
        return 2
    return int(adjacent_chars[1:2].isdigit())
