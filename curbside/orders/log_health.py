"""Message log health metrics: offset gaps, late arrivals and out-of-order events, for log partitions of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    struct,
    unix_millis,
    unix_seconds,
)

from curbside.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_of,
    epoch_day,
)
from curbside.operators.prefix import with_prefix_max
from curbside.orders.messages import MESSAGE_ID_COLUMNS, timed_events
from curbside.workspace import materialize


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets within a partition, with the arrival times before and after the gap."""
    offsets = messages.select(*MESSAGE_ID_COLUMNS, "msg_time").distinct()
    lagged_df = with_prefix_max(
        offsets,
        ["msg_partition"],
        "msg_offset",
        struct("msg_offset", "msg_time"),
        "before",
    )
    prev_offset = col("before.msg_offset")
    offset = col("msg_offset")
    return lagged_df.filter(offset - prev_offset > 1).select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        col("before.msg_time").alias("time_before"),
        col("msg_time").alias("time_after"),
    )


def lateness(messages: DataFrame) -> DataFrame:
    """Summarize, per partition, arrival delay and event-time lag behind the high-water mark of earlier offsets."""
    events = materialize(
        timed_events(messages).select(*MESSAGE_ID_COLUMNS, "msg_time", "ts").distinct(),
        "order-times",
    )
    high_water_df = with_prefix_max(
        events, ["msg_partition"], "msg_offset", unix_millis("ts"), "high_water"
    )
    lag_ms = greatest(col("high_water") - unix_millis("ts"), lit(0))
    after_midnight = epoch_day(unix_seconds("msg_time")) > epoch_day(unix_seconds("ts"))
    return high_water_df.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        count_if(lag_ms > 0).alias("out_of_order"),
        count_if(after_midnight).alias("after_midnight"),
        F.max(lag_ms).alias("max_behind_ms"),
        F.max(unix_millis("msg_time") - unix_millis("ts")).alias("max_delay_ms"),
    )


def measure_completeness(
    messages: DataFrame, cutoff_hours: Sequence[int] = (0, 1, 6, 24, 48, 72)
) -> DataFrame:
    """Count each order date's deliveries still outstanding at each cutoff, given in hours after the end of the day."""
    order_day = epoch_day(unix_seconds("ts"))
    seconds_late = unix_seconds("msg_time") - (order_day + 1) * SECONDS_PER_DAY
    outstanding = array(
        *(count_if(seconds_late >= hours * SECONDS_PER_HOUR) for hours in cutoff_hours)
    )
    by_date = timed_events(messages).groupBy(
        date_of(unix_seconds("ts")).alias("order_date")
    )
    counts = by_date.agg(count("*").alias("deliveries"), outstanding.alias("counts"))
    by_cutoff = explode(map_from_arrays(lit(list(cutoff_hours)), "counts")).alias(
        "wait_hours", "outstanding"
    )
    return counts.select("order_date", "deliveries", by_cutoff)
