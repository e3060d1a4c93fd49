"""Batch jobs on the archived order messages."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    left,
    lit,
    to_date,
    unix_seconds,
    when,
)

from curbside.functions.times import (
    SECONDS_PER_HOUR,
    to_compact_timestamp,
    date_of,
    format_millis,
)
from curbside.operators.frames import split_by_boundaries
from curbside.orders import behaviour, log_health
from curbside.orders.cancellations import CancellationModel, order_outcomes
from curbside.orders.loading import ORDER_TABLE, get_latest_orders, load_messages
from curbside.orders.messages import (
    MESSAGE_ID_COLUMNS,
    decode_messages,
    encode_records,
    faulty_messages,
)
from curbside.orders.reports import daily_revenue, superseded_orders
from curbside.sources.datasets import ORDER_MESSAGES, ORDER_RECORDS
from curbside.table import COMMIT_TIME, VersionedTable
from curbside.table.changes import pull_recent
from curbside.table.export import PULLED_AT, Export
from curbside.table.instants import format_instant, shift_instant
from curbside.table.maintenance import compact
from curbside.workspace import materialize, create_scratch_folder, write_and_read


def order_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived messages into order rows for a backfill, without merging."""
    return decode_messages(ORDER_MESSAGES.read(spark, data_dir))


def order_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode pending order records as messages, write them to an output folder, and read them back as strings."""
    messages = encode_records(ORDER_RECORDS.read(spark, data_dir))
    written = write_and_read(
        messages, create_scratch_folder(spark, "order-encode") / "outgoing"
    )
    return written.select(
        "record_id", col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def order_message_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages (e.g. bad key, timestamp or amount), and return each one's first validation error."""
    invalid = faulty_messages(ORDER_MESSAGES.read(spark, data_dir))
    quarantined = write_and_read(
        invalid, create_scratch_folder(spark, "order-faults") / "quarantine"
    )
    return quarantined.select(*MESSAGE_ID_COLUMNS, "fault")


def order_key_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the order table, falling back to the payload's order id when a message has no key."""
    table = _create_order_table(spark)
    load_messages(table, ORDER_MESSAGES.read(spark, data_dir), recover_keys=True)
    return table.snapshot().select(
        "order_id", "day", "recovered", *MESSAGE_ID_COLUMNS, "order_status"
    )


def order_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, users and revenue by day and current status from the stored order table."""
    table = _create_order_table(spark)
    load_messages(table, ORDER_MESSAGES.read(spark, data_dir))
    return daily_revenue(table.snapshot())


def order_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the double counting in each day's report caused by orders updated after midnight."""
    return superseded_orders(get_latest_orders(ORDER_MESSAGES.read(spark, data_dir)))


def order_table_compaction(
    spark: SparkSession,
    data_dir: str,
    compact_at: datetime = datetime(2022, 4, 7, tzinfo=UTC),
) -> DataFrame:
    """Load messages before ``compact_at`` in three commits, compact, load the rest, and return the snapshot."""
    table = _create_order_table(spark)
    earlier, later = split_by_boundaries(
        ORDER_MESSAGES.read(spark, data_dir), col("msg_time"), [compact_at]
    )
    cutoffs = [compact_at - timedelta(days=days) for days in (6, 3, 0)]
    next_cutoff = coalesce(
        *(when(col("msg_time") < cutoff, format_instant(cutoff)) for cutoff in cutoffs)
    )
    load_messages(table, earlier, commit_time=next_cutoff)
    compact(table)
    load_messages(table, later)
    return table.snapshot().select(
        "order_id", "day", *MESSAGE_ID_COLUMNS, "order_time", "order_status"
    )


def order_incremental_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order table with one commit per arrival hour, and run an incremental query over the last 50 commits."""
    table = _create_order_table(spark)
    load_messages(
        table, ORDER_MESSAGES.read(spark, data_dir), commit_time=_arrival_hour_instant()
    )
    return pull_recent(table).select(*_incremental_pull_columns())


def order_incremental_export(
    spark: SparkSession,
    data_dir: str,
    outage: tuple[date, date] = (date(2022, 4, 2), date(2022, 4, 4)),
) -> DataFrame:
    """Load messages in hourly commits, and export the changes at the end of each day, except during ``outage``.

    The table is compacted before each export. Each export uses a new instance, whose only state is the output folder.
    """
    messages = ORDER_MESSAGES.read(spark, data_dir)
    table = _create_order_table(spark)
    output = create_scratch_folder(spark, "order-export").path
    msg_date = date_of(unix_seconds("msg_time"))
    days = sorted(
        day
        for (day,) in messages.select(msg_date).distinct().collect()
        if not outage[0] <= day <= outage[1]
    )
    cutoffs = [datetime.combine(day + timedelta(days=1), time(), UTC) for day in days]
    *chunks, remaining = split_by_boundaries(messages, col("msg_time"), cutoffs)
    for chunk, cutoff in zip(chunks, cutoffs, strict=True):
        load_messages(table, chunk, commit_time=_arrival_hour_instant())
        compact(table)
        Export(table, output).pull(shift_instant(format_instant(cutoff), -1))
    load_messages(table, remaining, commit_time=_arrival_hour_instant())
    pull_date = to_date(left(PULLED_AT, lit(8)), "yyyyMMdd").alias("pull_date")
    return Export(table, output).read().select(pull_date, *_incremental_pull_columns())


def order_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the message log, which consumers skip silently."""
    return log_health.offset_gaps(ORDER_MESSAGES.read(spark, data_dir))


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order messages arrive in each partition."""
    return log_health.lateness(ORDER_MESSAGES.read(spark, data_dir))


def order_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages still outstanding at several delays after each day ends, to help schedule the daily report."""
    return log_health.measure_completeness(ORDER_MESSAGES.read(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and measure their durations."""
    return behaviour.status_transitions(ORDER_MESSAGES.read(spark, data_dir))


def order_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared IP addresses."""
    return behaviour.linked_accounts(ORDER_MESSAGES.read(spark, data_dir))


def order_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and over a rolling seven-day window."""
    return behaviour.approximate_users(ORDER_MESSAGES.read(spark, data_dir))


def order_cancel_model(
    spark: SparkSession,
    data_dir: str,
    score_from: datetime = datetime(2022, 4, 7, tzinfo=UTC),
    model_path: str | None = None,
) -> DataFrame:
    """Train a cancellation model on orders before ``score_from``, and score the remaining orders."""
    outcomes = materialize(
        order_outcomes(ORDER_MESSAGES.read(spark, data_dir)), "order-outcomes"
    )
    is_holdout = col("ts") >= score_from
    model = CancellationModel.train(
        outcomes.filter(~is_holdout),
        model_path or create_scratch_folder(spark, "cancel-model") / "model",
    )
    return model.score(outcomes.filter(is_holdout)).select(
        "order_id", "probability", "cancelled"
    )


def _create_order_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(
        spark, create_scratch_folder(spark, "orders").path, ORDER_TABLE
    )


def _arrival_hour_instant() -> Column:
    hour = floor(unix_seconds("msg_time") / SECONDS_PER_HOUR)
    return to_compact_timestamp(format_millis(hour * SECONDS_PER_HOUR * 1000))


def _incremental_pull_columns() -> list[Column | str]:
    return [
        "order_id",
        "day",
        col(COMMIT_TIME).alias("commit_time"),
        *MESSAGE_ID_COLUMNS,
        "order_status",
    ]
