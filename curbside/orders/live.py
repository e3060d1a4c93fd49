"""Real-time metrics from the order topic as streaming DataFrames, and the specs of their result tables.

Late data is never dropped, so there are no watermarks: a message that arrives days late still updates its window.
An *event* is a distinct message value with a valid order time; retries and duplicate deliveries count once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    floor,
    inline,
    lag,
    lit,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
    window,
)

from curbside.functions.addresses import address_number, to_unsigned_int32
from curbside.functions.numbers import text_cents, sum_cents
from curbside.functions.times import SECONDS_PER_HOUR, date_of
from curbside.operators.ranges import index_ranges, with_narrowest_range
from curbside.orders.messages import (
    CANCELLED,
    DONE,
    MESSAGE_ID_COLUMNS,
    OPEN,
    has_key,
    decode_key,
    timed_events,
    with_body_fields,
)
from curbside.streaming.dedupe import deduplicate_stream
from curbside.table import Storage, TableSpec

SESSION_GAP_SECONDS = 30 * 60

# A frequent-items sketch with this many counters has an error below 0.03% of the total row count.
_MAX_TRACKED_IPS = 10_000


def _result_table_spec(
    name: str, *key_cols: str, partition: str | None = None
) -> TableSpec:
    return TableSpec(
        name,
        key_cols,
        partition=partition,
        storage=Storage.MERGE_ON_READ,
        nullable_key=True,
    )


RECEIPTS = _result_table_spec("receipts", *MESSAGE_ID_COLUMNS, partition="day")
STATUS_TOTALS = _result_table_spec("status_totals", "order_status")
HOURLY_REVENUE = _result_table_spec("hourly_revenue", "window_start")
AREA_REVENUE = _result_table_spec("area_revenue", "order_date", "area")
ACTIVITY_SLOTS = _result_table_spec(
    "activity_slots", "user_id", "slot", partition="day"
)
BURST_ALERTS = _result_table_spec(
    "burst_alerts", "user_id", "window_start", partition="day"
)
FREQUENT_IPS = _result_table_spec("frequent_addresses", "ip")


def decode_keyed_messages(messages: DataFrame) -> DataFrame:
    """Return ``key`` and ``value`` as strings for messages that have a key. The value is not parsed or validated."""
    return messages.filter(has_key()).select(*_key_and_value())


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by key and value, returning both as strings with the partition and offset of one copy."""
    dedupe_cols = ["msg_key", "msg_value"]
    return deduplicate_stream(
        messages, dedupe_cols, [*dedupe_cols, *MESSAGE_ID_COLUMNS]
    ).select(*_key_and_value(), *MESSAGE_ID_COLUMNS)


def receipts(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset, key and arrival day. :data:`RECEIPTS` deduplicates redeliveries."""
    return messages.select(
        *MESSAGE_ID_COLUMNS,
        decode_key().alias("order_id"),
        _day_partition(col("msg_time")),
    )


def status_totals(messages: DataFrame) -> DataFrame:
    """Count deliveries by order status, including duplicates, with the latest arrival time."""
    by_status = with_body_fields(messages, "order_status").groupBy("order_status")
    return by_status.agg(
        count("*").alias("deliveries"), F.max("msg_time").alias("last_arrival")
    )


def hourly_revenue(messages: DataFrame) -> DataFrame:
    """Aggregate event counts by status and completed-order revenue for each hour of order time."""
    status = col("order_status")
    revenue_cents = text_cents(when(status == DONE, col("order_money")))
    revenue_df = timed_events(messages, "order_status", "order_money").withColumn(
        "cents", revenue_cents
    )
    events = deduplicate_stream(
        revenue_df, ["msg_value"], ["ts", "order_status", "cents"]
    )
    return events.groupBy(_window_start(SECONDS_PER_HOUR).alias("window_start")).agg(
        count("*").alias("events"),
        count_if(status == OPEN).alias("opened"),
        count_if(status == CANCELLED).alias("cancelled"),
        count_if(status == DONE).alias("done"),
        sum_cents(col("cents")).alias("revenue_cents"),
    )


def index_areas(ip_ranges: DataFrame) -> DataFrame:
    """Build the lookup index for :func:`area_revenue` from IP ranges whose bounds are stored as signed integers."""
    bounds = [
        to_unsigned_int32(col(f"{bound}_ip")).alias(bound)
        for bound in ("first", "last")
    ]
    return index_ranges(
        ip_ranges.select(*bounds, "range_id", col("area").alias("value"))
    )


def area_revenue(messages: DataFrame, areas: DataFrame) -> DataFrame:
    """Count completed orders and sum their revenue by date and area, using the narrowest matching IP range."""
    completed_df = timed_events(messages, "ip", "order_money", "order_status").filter(
        col("order_status") == DONE
    )
    enriched_df = with_narrowest_range(
        completed_df, address_number(col("ip")), areas, "area"
    )
    events = deduplicate_stream(
        enriched_df, ["msg_value"], ["ts", "area", "order_money"]
    )
    return events.groupBy(date_of(unix_seconds("ts")).alias("order_date"), "area").agg(
        count("*").alias("done"),
        sum_cents(text_cents(col("order_money"))).alias("revenue_cents"),
    )


def activity_slots(messages: DataFrame) -> DataFrame:
    """Aggregate each user's events into tumbling windows (slots) for :func:`sessionize`.

    A slot is as long as the session gap, so its events always share a session. Spark's session windows would send
    all events of a high-volume user to one task; slots are partially aggregated before the shuffle, and a late
    event updates only one row.
    """
    user_events = timed_events(messages, "user_id", "order_status").dropna(
        subset="user_id"
    )
    events = deduplicate_stream(
        user_events, ["msg_value"], ["user_id", "ts", "order_status"]
    )
    slots = events.groupBy(
        "user_id", _window_start(SESSION_GAP_SECONDS).alias("slot")
    ).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        count("*").alias("events"),
        count_if(col("order_status") == OPEN).alias("opened"),
    )
    return slots.select("*", _day_partition(col("slot")))


def sessionize(slots: DataFrame) -> DataFrame:
    """Merge stored :func:`activity_slots` into sessions, which end after more than 30 minutes of inactivity.

    Each user's window partition has at most 48 rows per day, regardless of event volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_ms = unix_millis("first") - unix_millis(lag("last").over(user_window))
    flagged_slots = slots.withColumn("after_gap", gap_ms > SESSION_GAP_SECONDS * 1000)
    session_slots = flagged_slots.withColumn(
        "session", count_if("after_gap").over(user_window)
    )
    sessions = session_slots.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("opened").alias("opened"),
    )
    return sessions.drop("session")


def burst_alerts(messages: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find users who open at least ``min_orders`` distinct orders in a 10-minute window sliding every 5 minutes.

    Counts only increase, so an alert never has to be retracted.
    """
    events = timed_events(messages, "body_id", "user_id", "order_status")
    open_events = events.filter(col("order_status") == OPEN).dropna(
        subset=["user_id", "body_id"]
    )
    windowed_df = open_events.select(
        "user_id", "body_id", window("ts", "10 minutes", "5 minutes").alias("span")
    )
    dedupe_cols = ["user_id", "body_id", "start"]
    orders = deduplicate_stream(
        windowed_df.withColumn("start", unix_seconds("span.start")),
        dedupe_cols,
        ["user_id", "start"],
    )
    counts = orders.groupBy(
        "user_id", timestamp_seconds("start").alias("window_start")
    ).agg(count("*").alias("orders"))
    return counts.filter(col("orders") >= min_orders).select(
        "*", _day_partition(col("window_start"))
    )


def frequent_addresses(messages: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Estimate delivery counts for IP addresses that account for at least ``min_share`` of all rows with an IP.

    The streaming state is just the exact total and one fixed-size sketch, regardless of IP cardinality.
    """
    top_k = math.ceil(2 / min_share)
    summary = (
        with_body_fields(messages, "ip")
        .dropna(subset="ip")
        .agg(
            call_function(
                "approx_top_k", col("ip"), lit(top_k), lit(_MAX_TRACKED_IPS)
            ).alias("top"),
            count("*").alias("total"),
        )
    )
    ip_counts = summary.select(inline("top").alias("ip", "deliveries"), "total")
    return ip_counts.filter(col("deliveries") >= col("total") * min_share)


def _key_and_value() -> tuple[Column, Column]:
    return decode_key().alias("key"), col("msg_value").cast("string").alias("value")


def _window_start(window_seconds: int) -> Column:
    return timestamp_seconds(
        floor(unix_seconds("ts") / window_seconds) * window_seconds
    )


def _day_partition(timestamp: Column) -> Column:
    return date_of(unix_seconds(timestamp)).cast("string").alias("day")
