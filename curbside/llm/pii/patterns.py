"""Regex patterns for standard PII formats, and validation rules that apply to every format."""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]
"""A tuple of (start, index into ``KINDS``, end), so spans sort by start offset and then by kind."""

# The email pattern also consumes a local part with no domain, and the IP pattern only matches from the start of a
# number. This finds the same spans as the naive patterns without rescanning a long token from every character.
_PATTERNS = (
    re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    re.compile(r"[0-9](?:[ -]?[0-9])++"),
    re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
)
_CANDIDATE_PATTERN = re.compile(r"[0-9@][^\n]*")
_NUMBER_PATTERN = re.compile(r"[0-9]+")

# Permissive patterns that every format of a kind must match. "@" and "." may be spelled out, and card and phone numbers
# cannot contain letters. A digits-only string does not count as a phone number.
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(](?:\.|dot)[\])] ?| dot )"
_LOOSE_PATTERNS = (
    re.compile(rf"[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE),
    re.compile(rf"[0-9]++(?:{_DOT}[0-9]++){{3}}", re.IGNORECASE),
    re.compile(r"[0-9][\W0-9]+[0-9]"),
    re.compile(r"(?![0-9]*+\Z|\s)[\W0-9]++(?<!\s)"),
)


def match_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    spans = []
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        line_start = text.rfind("\n", 0, candidate.start()) + 1
        for kind, pattern in enumerate(_PATTERNS):
            if KINDS[kind] != "email" or "@" in candidate[0]:
                matches = pattern.finditer(text, line_start, candidate.end())
                spans += [
                    (match.start(), kind, match.end())
                    for match in matches
                    if _passes_checks(kind, match[0])
                ]
    return sorted(spans)


def is_plausible(text: str, span: Span) -> bool:
    """Check that a candidate span does not split a word, matches its kind's loose pattern and passes validation."""
    start, kind, end = span
    if any(
        0 < boundary < len(text) and text[boundary - 1 : boundary + 1].isalnum()
        for boundary in (start, end)
    ):
        return False
    return _LOOSE_PATTERNS[kind].fullmatch(
        text, start, end
    ) is not None and _passes_checks(kind, text[start:end])


def _passes_checks(kind: int, span_text: str) -> bool:
    """Validate the email separator, IP octet range, digit count or Luhn checksum, depending on the kind."""
    if KINDS[kind] == "email":
        return re.search(_AT, span_text, re.IGNORECASE) is not None
    numbers = _NUMBER_PATTERN.findall(span_text)
    if KINDS[kind] == "ip":
        return all(
            len(octet := number.lstrip("0")) < 4 and int(octet or 0) < 256
            for number in numbers
        )
    digits = "".join(numbers)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0
