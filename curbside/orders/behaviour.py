"""Order and user behaviour analytics over the full message history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    shiftright,
    unix_millis,
    unix_seconds,
    when,
)

from curbside.functions.addresses import address_number
from curbside.functions.times import date_of
from curbside.operators.components import connected_components
from curbside.operators.joins import salted_join
from curbside.operators.prefix import BLOCK_BITS
from curbside.operators.runs import HOT_KEY_THRESHOLD, hot_keys, state_changes
from curbside.orders.messages import (
    MESSAGE_ID_COLUMNS,
    has_key,
    decode_key,
    timed_events,
    with_body_fields,
)
from curbside.workspace import materialize

# 2**14 registers give HyperLogLog a standard error below 1%.
_SKETCH_BITS = 14


def status_transitions(
    messages: DataFrame, hot_key_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Count transitions between each pair of statuses within a key's messages, with their mean and max duration."""
    keyed_df = messages.filter(has_key()).withColumn("key", decode_key())
    states = (
        timed_events(keyed_df, "order_status")
        .withColumnRenamed("order_status", "state")
        .dropna(subset="state")
    )
    offset_block = [
        col("ts"),
        col("msg_partition"),
        shiftright("msg_offset", BLOCK_BITS),
    ]
    minute_block = [floor(unix_seconds("ts") / 60)]
    transitions = state_changes(
        states,
        ["ts", *MESSAGE_ID_COLUMNS],
        hot_keys(keyed_df, hot_key_rows),
        [offset_block, minute_block],
    )
    duration_ms = unix_millis("ts") - unix_millis("previous.ts")
    return transitions.groupBy(
        col("previous.state").alias("from_status"), col("state").alias("to_status")
    ).agg(
        count("*").alias("moves"),
        avg(duration_ms).alias("mean_ms"),
        F.max(duration_ms).alias("max_ms"),
    )


def linked_accounts(messages: DataFrame) -> DataFrame:
    """Group users into connected components by shared IP address, using the minimum user id as the group id.

    Each user of an address is linked only to that address's minimum user id. This gives the same components as
    linking all pairs, with one edge per user even for a gateway shared by millions.
    """
    user_ips = (
        with_body_fields(messages, "user_id", "ip")
        .dropna(subset="user_id")
        .select("user_id", "ip")
        .distinct()
    )
    user_ips = materialize(
        user_ips.select("user_id", address_number(col("ip")).alias("address")),
        "sightings",
    )
    valid_user_ips = user_ips.dropna(subset="address")
    min_user_per_ip = valid_user_ips.groupBy("address").agg(F.min("user_id").alias("b"))
    edges = salted_join(valid_user_ips, min_user_per_ip, ["address"], "user_id").select(
        col("user_id").alias("a"), "b"
    )
    labels = connected_components(edges)
    users = (
        user_ips.select("user_id")
        .distinct()
        .join(labels.withColumnRenamed("node", "user_id"), "user_id", "left")
    )
    members = materialize(
        users.withColumn("component", coalesce("component", "user_id")),
        "account-groups",
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], "user_id").drop("component")


def approximate_users(messages: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users per order date, from one HyperLogLog sketch per day."""
    events = timed_events(messages, "user_id").dropna(subset="user_id")
    by_date = events.groupBy(date_of(unix_seconds("ts")).alias("seen"))
    sketches = by_date.agg(hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"))
    exploded_df = sketches.withColumn("days_later", explode(lit(list(range(7)))))
    daily_users = when(col("days_later") == 0, hll_sketch_estimate("sketch"))
    estimates = exploded_df.groupBy(
        date_add("seen", "days_later").alias("order_date")
    ).agg(
        F.max(daily_users).alias("users"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users_7d"),
    )
    return estimates.dropna(subset="users")
