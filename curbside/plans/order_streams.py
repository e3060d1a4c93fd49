"""Streaming order jobs, run by replaying archived messages through a file-based topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from curbside.operators.frames import local_frame, split_by_boundaries
from curbside.orders import live
from curbside.orders.loading import ORDER_TABLE, start_ingest
from curbside.orders.messages import MESSAGE_ID_COLUMNS, encode_records
from curbside.orders.reports import daily_orders, publish_daily_revenue
from curbside.orders.timeouts import OverdueOrders
from curbside.sources.batches import BatchFolder
from curbside.sources.datasets import IP_RANGES, ORDER_MESSAGES, ORDER_RECORDS
from curbside.sources.topics import MAX_BATCH_MESSAGES, FolderTopic
from curbside.streaming.monitor import REPORT_SCHEMA, StreamMonitor
from curbside.streaming.replay import Replay
from curbside.streaming.runner import Batch, StreamSettings, await_stream, start_parquet
from curbside.streaming.sinks import start_complete, start_preview, start_upserts
from curbside.table import COMMIT_TIME, TableSpec, VersionedTable
from curbside.workspace import create_scratch_folder

_PLANNED_CRASH = "planned crash between the table commit and the checkpoint"


def order_stream_upsert(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Upsert the message stream into the order table, restarting halfway, and return the final snapshot."""
    replay = _build_replay(spark, data_dir, "order-ingest", max_messages)
    table = replay.table(ORDER_TABLE)
    replay.run(partial(start_ingest, table=table))
    return table.snapshot().drop(COMMIT_TIME)


def order_send_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending order records to a topic, ingest them into the order table, and count orders per day."""
    folder = create_scratch_folder(spark, "order-sending")
    topic = FolderTopic(spark, folder / "topic")
    table = VersionedTable(spark, folder / "orders", ORDER_TABLE)
    topic.send(encode_records(ORDER_RECORDS.read(spark, data_dir)))
    settings = StreamSettings("sent-orders", folder / "checkpoint", drain=True)
    await_stream(start_ingest(topic.from_earliest(), settings, table))
    by_day = table.snapshot().groupBy("day")
    return by_day.agg(
        count("*").alias("orders"),
        F.min("ts").alias("first_order"),
        F.max("ts").alias("last_order"),
    )


def order_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between a table commit and its checkpoint, recover, and return daily order counts.

    The stream is restarted once with new messages available and once with none. The job fails unless each batch
    produced exactly one commit.
    """

    def inject_failure(_: Batch) -> None:
        raise RuntimeError(_PLANNED_CRASH)

    replay = _build_replay(spark, data_dir, "order-recovery")
    table = replay.table(ORDER_TABLE)
    start_query = partial(start_ingest, replay.stream(), replay.settings, table)
    before_crash, during_downtime = replay.waves()
    replay.topic.publish(before_crash)
    try:
        await_stream(start_query(after_batch=inject_failure))
    except StreamingQueryException as error:
        if _PLANNED_CRASH not in str(error):
            raise
    replay.topic.publish(during_downtime)
    batches: list[Batch] = []
    for _ in range(2):
        await_stream(start_query(after_batch=batches.append))
    if len(table.timeline.instants()) != len(batches):
        raise RuntimeError(
            f"{len(batches)} batches made the commits {table.timeline.instants()}"
        )
    return daily_orders(table.snapshot())


def order_stream_console(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Consume the topic from the earliest offset and return all keyed messages, printing ten per batch."""
    replay = _build_replay(spark, data_dir, "order-console", max_messages)
    sink = BatchFolder(spark, replay.folder / "seen")
    replay.run(
        lambda messages, settings: start_preview(
            live.decode_keyed_messages(messages), settings, sink
        ),
        restarts=0,
    )
    return sink.read("key string, value string")


def order_stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the running totals by status after every batch, and return the final totals."""
    replay = _build_replay(spark, data_dir, "status-totals", min_batches=2)
    table = replay.table(live.STATUS_TOTALS)
    replay.run(
        lambda df, settings: start_complete(
            live.status_totals(df), table, settings, show=True
        ),
        restarts=0,
    )
    return table.snapshot().drop(COMMIT_TIME)


def order_stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = datetime(2022, 4, 4, tzinfo=UTC),
    stop: datetime = datetime(2022, 4, 7, tzinfo=UTC),
    max_messages: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Start a consumer at the latest offsets, stop and resume it once, and return the consumed messages."""
    replay = _build_replay(spark, data_dir, "new-consumer", max_messages)
    table = replay.table(live.RECEIPTS)
    backlog, *chunks = split_by_boundaries(
        ORDER_MESSAGES.read(spark, data_dir), col("msg_time"), [first_start, stop]
    )
    subscribe = partial(
        replay.topic.from_latest, replay.settings.checkpoint, max_messages
    )
    replay.topic.publish(backlog)
    subscribe()
    for messages in chunks:
        replay.topic.publish(messages)
        await_stream(start_upserts(live.receipts(subscribe()), table, replay.settings))
    return table.snapshot().select(*MESSAGE_ID_COLUMNS, "order_id")


def order_stream_monitor(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Run order ingestion and status totals concurrently, and report each batch's input rows, duration and backlog.

    All active queries in the session are monitored until the first one terminates. The other then finishes unmonitored.
    """
    replay = _build_replay(spark, data_dir, "monitored-ingest", min_batches=batches)
    replay.topic.publish(ORDER_MESSAGES.read(spark, data_dir))
    totals_settings = StreamSettings(
        "monitored-totals", replay.folder / "totals-checkpoint", drain=True
    )
    queries = [
        start_ingest(replay.stream(), replay.settings, replay.table(ORDER_TABLE)),
        start_complete(
            live.status_totals(replay.stream()),
            replay.table(live.STATUS_TOTALS),
            totals_settings,
        ),
    ]
    try:
        source_size_fns = {query.name: lambda: replay.size for query in queries}
        # A query with little input may have already terminated and be missing from spark.streams.active.
        reports = sorted(
            StreamMonitor([*spark.streams.active, *queries], source_size_fns).watch()
        )
        for query in queries:
            await_stream(query)
        return local_frame(spark, reports, REPORT_SCHEMA)
    finally:
        for query in queries:
            query.stop()


def order_reports_during_ingest(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Publish daily revenue from the latest commit while the stream writes the next one, and return all reports."""
    replay = _build_replay(spark, data_dir, "reported-ingest")
    table = replay.table(ORDER_TABLE)
    reports = BatchFolder(spark, replay.folder / "reports")
    query = start_ingest(replay.stream(), replace(replay.settings, drain=False), table)
    try:
        for messages in replay.waves(waves):
            latest_commit = table.timeline.head()
            replay.topic.publish(messages)
            if latest_commit:
                publish_daily_revenue(table, latest_commit, reports)
            query.processAllAvailable()
    finally:
        query.stop()
    publish_daily_revenue(table, table.version(), reports)
    return reports.read()


def order_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream into a Parquet sink, restarting halfway, and return the output."""
    replay = _build_replay(spark, data_dir, "order-dedupe")
    output = replay.folder / "distinct"
    replay.run(
        lambda messages, settings: start_parquet(
            live.deduplicate_messages(messages), output, settings
        )
    )
    return spark.read.parquet(output)


def order_stream_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly revenue and counts of opened, cancelled and completed orders."""
    return _run_streaming_aggregate(
        spark, data_dir, live.HOURLY_REVENUE, live.hourly_revenue
    )


def order_stream_area_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map completed orders to service areas by IP address, and maintain daily totals per area."""
    areas = live.index_areas(IP_RANGES.read(spark, data_dir))
    return _run_streaming_aggregate(
        spark, data_dir, live.AREA_REVENUE, partial(live.area_revenue, areas=areas)
    )


def order_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's activity from the message stream, and sessionize the result."""
    return live.sessionize(
        _run_streaming_aggregate(
            spark, data_dir, live.ACTIVITY_SLOTS, live.activity_slots
        )
    )


def order_stream_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of alerts for users who open five or more orders within ten minutes."""
    return _run_streaming_aggregate(
        spark, data_dir, live.BURST_ALERTS, live.burst_alerts
    ).drop("day")


def order_stream_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of orders that stay open for more than thirty minutes."""
    replay = _build_replay(spark, data_dir, "order-timeouts")
    overdue = OverdueOrders(spark, replay.folder / "overdue")
    replay.run(overdue.start)
    return overdue.read()


def order_stream_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the IP addresses that send the most messages, using fixed-size state."""
    replay = _build_replay(spark, data_dir, "frequent-addresses")
    table = replay.table(live.FREQUENT_IPS)
    replay.run(
        lambda messages, settings: start_complete(
            live.frequent_addresses(messages), table, settings
        )
    )
    return table.snapshot().drop(COMMIT_TIME)


def _build_replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_messages: int | None = None,
    min_batches: int = 1,
) -> Replay:
    return Replay(
        name,
        ORDER_MESSAGES.read(spark, data_dir),
        col("msg_time"),
        max_messages,
        min_batches,
    )


def _run_streaming_aggregate(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a streaming aggregation of all messages into a table, restarting halfway, and return its snapshot."""
    replay = _build_replay(spark, data_dir, spec.name)
    table = replay.table(spec)
    replay.run(
        lambda messages, settings: start_upserts(aggregate(messages), table, settings)
    )
    return table.snapshot().drop(COMMIT_TIME)
