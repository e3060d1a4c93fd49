"""Commit instants: UTC timestamps formatted as ``yyyyMMddHHmmssSSS`` so that they sort chronologically as strings."""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

EPOCH = "19700101000000000"
"""An instant before any real commit."""

_INSTANT_PATTERNS = (
    re.compile(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{3})", re.ASCII),
    re.compile(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)\.(\d{3})", re.ASCII),
)


def format_instant(timestamp: datetime) -> str:
    """Format a timezone-aware datetime as an instant."""
    utc = timestamp.astimezone(UTC)
    return f"{utc.year:04d}{utc:%m%d%H%M%S}{utc.microsecond // 1000:03d}"


def parse_instant(text: str) -> str:
    """Accept ``20220405111356850`` or ``2022-04-05 11:13:56.850`` and return the first spelling."""
    return format_instant(_parse_datetime(text))


def shift_instant(instant: str, millis: int) -> str:
    """Offset an instant by ``millis`` milliseconds."""
    return format_instant(_parse_datetime(instant) + timedelta(milliseconds=millis))


def next_instant(previous: str | None) -> str:
    """Return the current instant, or ``previous`` plus one millisecond if the clock has not passed it."""
    now = format_instant(datetime.now(UTC))
    return now if previous is None else max(now, shift_instant(previous, 1))


def _parse_datetime(text: str) -> datetime:
    for pattern in _INSTANT_PATTERNS:
        if match := pattern.fullmatch(text):
            *fields, millis = map(int, match.groups())
            try:
                return datetime(*fields, millis * 1000, tzinfo=UTC)
            except ValueError as error:
                raise ValueError(f"{text!r} is not an instant: {error}") from None
    raise ValueError(
        f"{text!r} is not an instant: use yyyyMMddHHmmssSSS or yyyy-MM-dd HH:mm:ss.SSS"
    )
