"""Publish, stream and report on order messages."""

from __future__ import annotations

from pyspark.sql import SparkSession

from curbside.cli.options import get_job, deliver
from curbside.cli.subscription import Subscription, open_topic
from curbside.orders import behaviour, live, log_health
from curbside.orders.cancellations import CancellationModel, order_outcomes
from curbside.orders.loading import ORDER_TABLE, load_messages, start_ingest
from curbside.orders.messages import decode_messages, encode_records, faulty_messages
from curbside.orders.reports import daily_revenue
from curbside.orders.timeouts import OverdueOrders
from curbside.sources.datasets import IP_RANGES, ORDER_MESSAGES, ORDER_RECORDS
from curbside.streaming.monitor import await_and_log
from curbside.streaming.runner import start_parquet
from curbside.streaming.sinks import start_complete, start_preview, start_upserts
from curbside.table import VersionedTable

_ANALYSES = {
    "decode": decode_messages,
    "faults": faulty_messages,
    "offset-gaps": log_health.offset_gaps,
    "lateness": log_health.lateness,
    "transitions": behaviour.status_transitions,
    "linked-accounts": behaviour.linked_accounts,
    "users": behaviour.approximate_users,
}


def send(
    spark: SparkSession, source: str, topic: str, kafka: str | None = None
) -> None:
    """Serialize Parquet order records as keyed JSON messages and publish them to a topic."""
    open_topic(spark, topic, kafka).send(
        encode_records(ORDER_RECORDS.read_files(spark, source))
    )


def backfill(
    spark: SparkSession, source: str, table: str, recover_keys: bool = False
) -> None:
    """Upsert archived Parquet messages into the order table in a single commit."""
    load_messages(
        VersionedTable(spark, table, ORDER_TABLE),
        ORDER_MESSAGES.read_files(spark, source),
        recover_keys,
    )


def revenue(
    spark: SparkSession, table: str, as_of: str | None = None, output: str | None = None
) -> None:
    """Report orders, users and revenue by day and status from the order table. Safe to run during streaming writes."""
    deliver(daily_revenue(VersionedTable(spark, table).snapshot(as_of)), output)


def analyse(
    spark: SparkSession, analysis: str, source: str, output: str | None = None
) -> None:
    """Run an analysis on archived Parquet messages.

    Available analyses: decode, faults, offset-gaps, lateness, transitions, linked-accounts and users.
    """
    deliver(
        get_job(analysis, _ANALYSES)(ORDER_MESSAGES.read_files(spark, source)), output
    )


def train(spark: SparkSession, source: str, model: str) -> None:
    """Train an order cancellation model on archived Parquet messages and save it to a new directory."""
    CancellationModel.train(
        order_outcomes(ORDER_MESSAGES.read_files(spark, source)), model
    )


def score(
    spark: SparkSession, source: str, model: str, output: str | None = None
) -> None:
    """Predict the cancellation probability of each order in the given Parquet messages."""
    deliver(
        CancellationModel.load(model).score(
            order_outcomes(ORDER_MESSAGES.read_files(spark, source))
        ),
        output,
    )


def sessions(spark: SparkSession, table: str, output: str | None = None) -> None:
    """Sessionize a user activity table."""
    deliver(live.sessionize(VersionedTable(spark, table).snapshot()), output)


def ingest(
    orders: Subscription,
    table: str,
    name: str = "order-ingest",
    start: str = "latest",
    recover_keys: bool = False,
    keep: int | None = None,
) -> None:
    """Stream a topic into the order table as a named query and await termination."""
    target_table = VersionedTable(orders.spark, table, ORDER_TABLE, keep)
    await_and_log(
        start_ingest(
            orders.messages(start), orders.settings(name), target_table, recover_keys
        )
    )


def watch(orders: Subscription) -> None:
    """Consume a topic from the earliest offset, printing ten keyed messages per micro-batch."""
    await_and_log(
        start_preview(
            live.decode_keyed_messages(orders.messages()),
            orders.settings("order-console"),
        )
    )


def dedupe(orders: Subscription, output: str) -> None:
    """Deduplicate a topic's messages and append them to a Parquet directory exactly once."""
    await_and_log(
        start_parquet(
            live.deduplicate_messages(orders.messages()),
            output,
            orders.settings("order-dedupe"),
        )
    )


def status_totals(orders: Subscription, table: str, keep: int | None = None) -> None:
    """Maintain a table of running totals by status and print the full result after each micro-batch."""
    target_table = VersionedTable(orders.spark, table, live.STATUS_TOTALS, keep)
    totals_df = live.status_totals(orders.messages())
    await_and_log(
        start_complete(
            totals_df, target_table, orders.settings("status-totals"), show=True
        )
    )


def frequent_addresses(
    orders: Subscription, table: str, keep: int | None = None
) -> None:
    """Maintain a table of the top IP addresses by message count."""
    target_table = VersionedTable(orders.spark, table, live.FREQUENT_IPS, keep)
    await_and_log(
        start_complete(
            live.frequent_addresses(orders.messages()),
            target_table,
            orders.settings("addresses"),
        )
    )


def hourly_revenue(orders: Subscription, table: str, keep: int | None = None) -> None:
    """Maintain a table of opened, cancelled and finished order counts and revenue by hour."""
    target_table = VersionedTable(orders.spark, table, live.HOURLY_REVENUE, keep)
    await_and_log(
        start_upserts(
            live.hourly_revenue(orders.messages()),
            target_table,
            orders.settings("hourly-revenue"),
        )
    )


def area_revenue(
    orders: Subscription, ranges: str, table: str, keep: int | None = None
) -> None:
    """Maintain a table of daily revenue by service area."""
    target_table = VersionedTable(orders.spark, table, live.AREA_REVENUE, keep)
    areas = live.index_areas(IP_RANGES.read_files(orders.spark, ranges))
    await_and_log(
        start_upserts(
            live.area_revenue(orders.messages(), areas),
            target_table,
            orders.settings("area-revenue"),
        )
    )


def activity(orders: Subscription, table: str, keep: int | None = None) -> None:
    """Maintain the user activity table read by the 'sessions' command."""
    target_table = VersionedTable(orders.spark, table, live.ACTIVITY_SLOTS, keep)
    await_and_log(
        start_upserts(
            live.activity_slots(orders.messages()),
            target_table,
            orders.settings("activity"),
        )
    )


def bursts(orders: Subscription, table: str, keep: int | None = None) -> None:
    """Maintain a table of alerts for users who open five or more orders within ten minutes."""
    target_table = VersionedTable(orders.spark, table, live.BURST_ALERTS, keep)
    await_and_log(
        start_upserts(
            live.burst_alerts(orders.messages()),
            target_table,
            orders.settings("bursts"),
        )
    )


def timeouts(orders: Subscription, table: str, keep: int | None = None) -> None:
    """Track orders that stay open for more than thirty minutes. Use 'overdue' to list them."""
    tracker = OverdueOrders(orders.spark, table, keep_versions=keep)
    await_and_log(tracker.start(orders.messages(), orders.settings("order-timeouts")))


def overdue(spark: SparkSession, table: str, output: str | None = None) -> None:
    """List the overdue orders detected so far."""
    deliver(OverdueOrders(spark, table).read(), output)


COMMANDS = (
    send,
    backfill,
    revenue,
    analyse,
    train,
    score,
    sessions,
    ingest,
    watch,
    dedupe,
    status_totals,
    frequent_addresses,
    hourly_revenue,
    area_revenue,
    activity,
    bursts,
    timeouts,
    overdue,
)
