"""Date and time expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    substring_index,
    timestamp_add,
    translate,
    try_make_timestamp_ntz,
    unix_seconds,
    weekday,
    when,
)

from curbside.functions.text import matches_fully

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_SECONDS_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_MILLIS_PATTERN = _SECONDS_PATTERN + r"\.[0-9]{3}"


def parse_timestamp(text: Column, millis: bool = False) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` (with ``.SSS`` if ``millis``), returning null for invalid timestamps."""
    is_well_formed = matches_fully(
        text, _MILLIS_PATTERN if millis else _SECONDS_PATTERN
    )
    # Appending a zone suffix doubles the cost of the cast. The optimizer prunes that branch in a UTC session.
    utc_text = when(current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        concat(text, lit("Z"))
    )
    return when(is_well_formed, utc_text.try_cast("timestamp"))


def epoch_seconds(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as epoch seconds, or return null if it is invalid."""
    return unix_seconds(parse_timestamp(text))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to days since 1970-01-01."""
    return floor(seconds / SECONDS_PER_DAY)


def date_of(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(epoch_day(seconds).cast("int"))


def hour_of(seconds: Column) -> Column:
    """Extract the hour of day (0 to 23) from epoch seconds."""
    return floor(pmod(seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def weekday_of(seconds: Column) -> Column:
    """Extract the ISO weekday (1 for Monday to 7 for Sunday) from epoch seconds."""
    return weekday(date_of(seconds)) + 1


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day, returning null if any part is null or the date is invalid."""
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(year.between(1, 9999), midnight.cast("date"))


def format_millis(millis: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    timestamp = timestamp_add(
        "MILLISECOND", millis, lit("1970-01-01").cast("timestamp_ntz")
    )
    fraction = lpad(pmod(millis, 1000).cast("string"), 3, "0")
    return concat(substring_index(timestamp.cast("string"), ".", 1), lit("."), fraction)


def to_compact_timestamp(text: Column) -> Column:
    """Convert ``yyyy-MM-dd HH:mm:ss.SSS`` to ``yyyyMMddHHmmssSSS``."""
    return translate(text, "-: .", "")
