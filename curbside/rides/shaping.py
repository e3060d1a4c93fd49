"""Parse raw ride orders and transform them into ride table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, split_part, when

from curbside.functions.numbers import zero_pad
from curbside.functions.text import empty_to_null, is_filled, matches_fully
from curbside.functions.times import epoch_seconds, try_make_date
from curbside.operators.frames import with_column_computed_once
from curbside.operators.latest import latest_per_key
from curbside.sources.datasets import RIDE_FIELDS
from curbside.sources.parsing import with_csv_fields

RIDE_KEY_COLUMNS = ("order_id", "partitionpath")
RIDE_ORDERING_COLUMNS = ("ts", "line_no")


def parse_ride_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse ride CSV lines into typed columns and validate them. Blank lines are skipped unless ``keep_blank`` is set.

    ``reason`` is null for a valid line, otherwise the first failed check: ``field_count``, ``bad_number``
    (``bad_column`` names the leftmost) or ``missing_key``. Invalid timestamps and unknown codes are not rejected.
    Only rejected lines retain ``line_text``.
    """
    filtered_df = lines if keep_blank else lines.filter(is_filled(col("line_text")))
    parsed_df = with_csv_fields(filtered_df, col("line_text"), RIDE_FIELDS)
    reason = (
        when(~col("is_complete"), "field_count")
        .when(col("bad_column").isNotNull(), "bad_number")
        .when(col("order_id").isNull(), "missing_key")
    )
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    return (
        with_column_computed_once(parsed_df, "reason", reason)
        .withColumn("line_text", rejected_text)
        .drop("is_complete")
    )


def add_partition_and_timestamp(orders: DataFrame, pad: bool = False) -> DataFrame:
    """Replace year, month and day with ``partitionpath``, and add ``ts``, the departure time in epoch seconds.

    The path concatenates the non-null date parts without validation, unpadded (``2022-3-5``) unless ``pad`` is set.
    ``ts`` is null if the departure time is invalid.
    """
    date_parts = [
        zero_pad(col(name), 2) if pad else col(name)
        for name in ("year", "month", "day")
    ]
    derived_columns = {
        "partitionpath": empty_to_null(concat_ws("-", *date_parts)),
        "ts": epoch_seconds(col("departure_time").cast("string")),
    }
    return orders.withColumns(derived_columns).drop("year", "month", "day")


def deduplicate_rides(orders: DataFrame) -> DataFrame:
    """Keep the latest record per order and date, as the ride table does: by departure time, then line number."""
    return latest_per_key(
        add_partition_and_timestamp(orders.dropna(subset="order_id")),
        RIDE_KEY_COLUMNS,
        RIDE_ORDERING_COLUMNS,
    )


def partition_date(path: Column) -> Column:
    """Parse a partition path as a date; null unless it is three numbers that form a valid date."""
    date_parts = (
        split_part(path, lit("-"), lit(position)).try_cast("int")
        for position in (1, 2, 3)
    )
    return when(matches_fully(path, "[0-9]+-[0-9]+-[0-9]+"), try_make_date(*date_parts))


def duration_minutes() -> Column:
    """Return a ride's duration in minutes; null unless ``normal_time`` is one to four digits and greater than 0."""
    minutes = col("normal_time").try_cast("int")
    return when(
        matches_fully(col("normal_time"), "[0-9]{1,4}") & (minutes > 0), minutes
    )
