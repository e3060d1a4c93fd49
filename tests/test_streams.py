"""Streaming tests for shutdown, crash recovery and late data. The malformed messages are synthetic."""

import os
import random
import signal
import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from curbside.orders import live
from curbside.orders.loading import ORDER_TABLE, start_ingest
from curbside.orders.timeouts import OverdueOrders, deduplicate_events
from curbside.plans import order_streams, orders_sql
from curbside.sources.datasets import ORDER_MESSAGES, TRIP_CHANGES
from curbside.sources.topics import FolderTopic, KafkaTopic, from_kafka_columns
from curbside.streaming.monitor import StreamMonitor, await_and_log, offset_backlog
from curbside.streaming.runner import (
    StreamSettings,
    await_stream,
    start_batches,
    start_parquet,
)
from curbside.streaming.sinks import (
    start_complete,
    start_preview,
    start_upserts,
    upsert_batch,
)
from curbside.table import COMMIT_TIME, VersionedTable, maintenance
from curbside.trips.history import to_snapshot
from curbside.trips.loading import TRIP_REPLICA
from tests.samples import at, create_dataset_df, messages, order
from tests.support import (
    assert_matches_sql,
    run_sql,
    count_shuffled_rows,
    sort_rows,
    collect_sorted_rows,
)


class Consumer:
    """Test consumer with its own topic and checkpoint. Each :meth:`run` restarts the query from the checkpoint."""

    def __init__(self, spark, folder, segment_messages=10_000):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(
            spark, folder / "topic", segment_messages=segment_messages
        )
        self.settings = StreamSettings(
            "under-test", str(folder / "checkpoint"), drain=True
        )
        self.sent = 0

    def table(self, spec):
        return VersionedTable(self.spark, self.folder / spec.name, spec)

    def deliver(self, *records):
        self.topic.publish(messages(self.spark, records, self.sent).coalesce(2))
        self.sent += len(records)

    def run(self, start_query, *records):
        if records:
            self.deliver(*records)
        await_stream(start_query(self.topic.from_earliest(), self.settings))

    def follow(self, aggregate, spec, *records):
        self.run(
            lambda stream_df, settings: start_upserts(
                aggregate(stream_df), self.table(spec), settings
            ),
            *records,
        )
        return self.table(spec).snapshot().drop(COMMIT_TIME)


@pytest.fixture
def consumer(spark, tmp_path):
    return Consumer(spark, tmp_path)


def crash(*_):
    raise RuntimeError("power cut")


def test_batch_size_does_not_exceed_max_messages(spark, tmp_path):
    consumer = Consumer(spark, tmp_path, segment_messages=5)
    batch_sizes = []
    consumer.deliver(*[order("a")] * 32)
    stream_df = consumer.topic.from_earliest(max_messages=12)
    await_stream(
        start_batches(
            stream_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            consumer.settings,
        )
    )
    assert sum(batch_sizes) == 32
    assert max(batch_sizes) <= 12


def test_replayed_batch_is_not_committed_or_quarantined_twice(consumer):
    table = consumer.table(ORDER_TABLE)
    ingest = partial(start_ingest, table=table)
    with pytest.raises(StreamingQueryException, match="power cut"):
        consumer.run(partial(ingest, after_batch=crash), order("a", 5, 3), order(" "))
    consumer.run(ingest, order("a", 0, 0), order("b"))
    consumer.run(ingest)
    assert collect_sorted_rows(table.snapshot().select("order_id", "order_status")) == [
        ("a", "3"),
        ("b", "0"),
    ]
    assert len(table.timeline.instants()) == 2
    assert table.quarantine("keyless").read().count() == 1


def test_long_running_stream_compacts_and_removes_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "COMPACT_FROM_FOLDERS", 3)
    consumer = Consumer(spark, tmp_path, segment_messages=1)
    consumer.deliver(*(order("ab"[minute % 2], minute) for minute in range(6)))
    table = VersionedTable(spark, tmp_path / "orders", ORDER_TABLE, keep_versions=1)
    await_stream(
        start_ingest(consumer.topic.from_earliest(1), consumer.settings, table)
    )
    assert collect_sorted_rows(table.snapshot().select("order_id", "ts")) == [
        ("a", at(4)),
        ("b", at(5)),
    ]
    assert (
        len(list((tmp_path / "orders" / "data").iterdir()))
        == len(table.version().folders_of())
        == 2
    )


def test_hourly_revenue_recovers_state_after_crash_and_includes_late_events(consumer):
    def upsert_and_crash(batch_df, batch):
        upsert_batch(consumer.table(live.HOURLY_REVENUE), batch_df, batch)
        crash()

    def start_failing_query(stream_df, settings):
        return start_batches(
            live.hourly_revenue(stream_df), upsert_and_crash, settings, "update"
        )

    with pytest.raises(StreamingQueryException, match="power cut"):
        consumer.run(start_failing_query, order("a", 59.99, 3), order("b", 6000))
    late_events = [
        order("a", 59.99, 3),
        order("c", 0, 3, orderMoney="-0.005"),
        order("d", orderTime="noon"),
    ]
    revenue_df = consumer.follow(live.hourly_revenue, live.HOURLY_REVENUE, *late_events)
    assert collect_sorted_rows(revenue_df) == [
        (at(0), 2, 0, 0, 2, 1049),
        (at(6000), 1, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("backlog_deliveries", [0, 9])
def test_from_latest_skips_backlog_and_reads_all_new_messages(
    consumer, backlog_deliveries
):
    subscribe = partial(consumer.topic.from_latest, consumer.settings.checkpoint)
    consumed_keys = []

    def collect_keys(batch_df, _):
        consumed_keys.extend(
            row.key for row in live.decode_keyed_messages(batch_df).collect()
        )

    for _ in range(backlog_deliveries):
        consumer.deliver(order("old"))
    await_stream(start_batches(subscribe(), collect_keys, consumer.settings))
    for order_id in ("first", "second"):
        consumer.deliver(order(order_id))
        await_stream(start_batches(subscribe(), collect_keys, consumer.settings))
    assert consumed_keys == ["first", "second"]


def test_sigterm_stops_query_after_current_batch_completes(consumer):
    counts = []

    def count_after_signal(batch_df, _):
        while signal.getsignal(signal.SIGTERM) is original_handler:
            time.sleep(0.01)
        signal.raise_signal(signal.SIGTERM)
        time.sleep(0.5)
        counts.append(batch_df.count())

    original_handler = signal.getsignal(signal.SIGTERM)
    consumer.deliver(order("a"))
    query = start_batches(
        consumer.topic.from_earliest(),
        count_after_signal,
        replace(consumer.settings, drain=False),
    )
    await_and_log(query)
    assert (counts, query.isActive, query.exception()) == ([1], False, None)
    assert signal.getsignal(signal.SIGTERM) is original_handler


def test_console_preview_shows_ten_keyed_rows_without_truncation(consumer, capsys):
    def start_preview_query(stream_df, settings):
        return start_preview(live.decode_keyed_messages(stream_df), settings)

    consumer.run(start_preview_query, (" \n", "keyless"), *[("key", "v" * 80)] * 12)
    output = capsys.readouterr().out
    assert output.count("v" * 80) == 10
    assert "keyless" not in output


def test_messages_are_deduplicated_across_restarts(spark, consumer):
    def start_dedupe_query(stream_df, settings):
        return start_parquet(
            live.deduplicate_messages(stream_df), str(consumer.folder / "out"), settings
        )

    records = [
        (None, None),
        ("", None),
        (None, ""),
        ("-", None),
        ("a", "b"),
        ("ab", ""),
        ("1:a", "岚"),
        ("A", "b"),
    ]
    consumer.run(start_dedupe_query, *records[:5] * 3)
    consumer.run(start_dedupe_query, *records * 2)
    deduplicated_rows = spark.read.parquet(str(consumer.folder / "out")).collect()
    assert sort_rows(row[:2] for row in deduplicated_rows) == sort_rows(records)
    assert all(
        (records[:5] * 3 + records * 2)[row.msg_offset] == row[:2]
        for row in deduplicated_rows
    )


def test_late_event_merges_two_sessions(consumer):
    run_aggregation = partial(consumer.follow, live.activity_slots, live.ACTIVITY_SLOTS)
    assert (
        live.sessionize(
            run_aggregation(order("a", 0), order("b", 60), order("c", 90.001))
        ).count()
        == 3
    )
    sessions_df = live.sessionize(run_aggregation(order("a", 30, 3), order("b", 60)))
    assert collect_sorted_rows(sessions_df) == [
        ("u1", at(0), at(60), 3, 2),
        ("u1", at(90.001), at(90.001), 1, 1),
    ]


def test_burst_alerts_count_distinct_orders_per_sliding_window(consumer):
    run_aggregation = partial(consumer.follow, live.burst_alerts, live.BURST_ALERTS)
    assert run_aggregation(
        *(order(order_id, 5) for order_id in "abcd"),
        order("a", 6),
        order("x", 15),
        order("y", 7, 1),
    ).isEmpty()
    assert collect_sorted_rows(run_aggregation(order("e", 9.99)).drop("day")) == [
        ("u1", at(0), 5),
        ("u1", at(5), 5),
    ]


def test_overdue_orders_are_flagged_as_event_time_advances_and_retracted_by_late_events(
    spark, consumer
):
    def run_and_collect_overdue(*records):
        overdue = OverdueOrders(spark, str(consumer.folder / "overdue"))
        consumer.run(overdue.start, *records)
        return collect_sorted_rows(overdue.read())

    assert run_and_collect_overdue(("junk", "{")) == []
    assert (
        run_and_collect_overdue(
            order("a", 0),
            order("b", 0),
            order("b", 30, 3),
            order("c", 10),
            order("c", 5, 1),
        )
        == []
    )
    assert run_and_collect_overdue(order(None, 41, 9)) == [
        ("a", at(0), None),
        ("c", at(10), None),
    ]
    assert run_and_collect_overdue(
        order("a", 30, 2), order("b", -1), order("c", 4)
    ) == [("b", at(-1), at(30))]


def test_frequent_addresses_are_detected_when_cardinality_exceeds_tracking_limit(
    consumer,
):
    addresses = (
        [f"rare-{i}" for i in range(30_000)]
        + ["a"] * 10_000
        + ["b"] * 203
        + ["c"] * 119
    )
    random.Random(5).shuffle(addresses)
    table = consumer.table(live.FREQUENT_IPS)
    for address_batch in (addresses[::2], addresses[1::2]):
        records = [(None, f'{{"ip": "{address}"}}') for address in address_batch] + [
            (None, '{"ip": null}')
        ]
        consumer.run(
            lambda stream_df, settings: start_complete(
                live.frequent_addresses(stream_df), table, settings
            ),
            *records,
        )
    frequent_ips = collect_sorted_rows(table.snapshot().drop(COMMIT_TIME))
    assert [(ip, total) for ip, _, total in frequent_ips] == [
        ("a", len(addresses)),
        ("b", len(addresses)),
    ]
    assert all(
        abs(estimated_count - addresses.count(ip)) <= total / 1000
        for ip, estimated_count, total in frequent_ips
    )


def test_replica_handles_out_of_order_changes(spark, tmp_path):
    def make_change(uuid, day, operation, partition=None):
        fields = {
            "change_id": 9 - day,
            "commit_time": f"2022040{day}000000000",
            "operation": operation,
        }
        return fields | {"uuid": uuid, "partitionpath": partition}

    topic = FolderTopic(spark, tmp_path / "topic", TRIP_CHANGES.schema)
    replica = VersionedTable(spark, tmp_path / "replica", TRIP_REPLICA)
    settings = StreamSettings("replica", str(tmp_path / "checkpoint"), drain=True)
    newer_changes = [
        make_change("gone", 2, "delete", ""),
        make_change("back", 3, "upsert"),
    ]
    older_changes = [
        make_change("gone", 1, "upsert"),
        make_change("back", 2, "delete"),
        *newer_changes[1:],
    ]
    for changes in (newer_changes, older_changes):
        topic.publish(create_dataset_df(spark, TRIP_CHANGES, changes).coalesce(1))
        await_stream(start_upserts(topic.from_earliest(), replica, settings))
    assert collect_sorted_rows(
        to_snapshot(replica.snapshot()).select("uuid", COMMIT_TIME)
    ) == [("back", "20220403000000000")]


def test_kafka_source_limits_batch_size_and_matches_message_schema(spark):
    options = KafkaTopic(spark, "broker.invalid:9092", "orders").reader_options(
        "latest", 100_000
    )
    assert (options["maxOffsetsPerTrigger"], options["failOnDataLoss"]) == (
        "100000",
        "false",
    )
    messages_df = messages(spark, [order("a")])
    kafka_df = messages_df.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp"
    ).selectExpr("*", "0 timestampType")
    assert from_kafka_columns(kafka_df).schema == messages_df.schema


def test_offset_backlog_returns_kafka_consumer_lag():
    offsets = {
        "endOffset": {"orders": {"0": 5}},
        "latestOffset": {"orders": {"0": 9, "1": 2}},
    }
    assert (
        offset_backlog([{"description": "KafkaV2[Subscribe[orders]]"} | offsets]) == 6
    )
    assert offset_backlog([{"description": "FileStreamSource[/landing]"}]) is None


def test_dedupe_plan_keeps_one_source_row_per_distinct_message(spark, data_root):
    data_dir = data_root / "sf0.01"
    source_sql = "SELECT decode(msg_key), decode(msg_value), msg_partition, msg_offset FROM order_messages"
    source_rows = set(collect_sorted_rows(run_sql(source_sql, data_dir)))
    deduplicated_rows = collect_sorted_rows(
        order_streams.order_stream_dedupe(spark, str(data_dir))
    )
    assert source_rows.issuperset(deduplicated_rows)
    assert [row[:2] for row in deduplicated_rows] == sort_rows(
        {row[:2] for row in source_rows}
    )


def test_monitor_tracks_input_rows_and_backlog_until_a_query_terminates(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    expected_backlog = dict.fromkeys(
        ["monitored-ingest", "monitored-totals"],
        ORDER_MESSAGES.read(spark, data_dir).count(),
    )
    batches = collect_sorted_rows(order_streams.order_stream_monitor(spark, data_dir))
    for query_name, _, num_input_rows, duration_ms, backlog in batches:
        expected_backlog[query_name] -= num_input_rows
        assert duration_ms > 0
        assert backlog == expected_backlog[query_name]
    assert len(batches) > len(expected_backlog)
    assert min(expected_backlog.values()) == 0
    assert not spark.streams.active


def test_reports_during_ingest_converge_to_final_report(spark, data_root):
    data_dir = data_root / "sf0.001"
    reports_df = order_streams.order_reports_during_ingest(spark, str(data_dir))
    versions, order_counts = zip(
        *collect_sorted_rows(reports_df.groupBy("table_version").sum("orders")),
        strict=True,
    )
    assert len(versions) > 1
    assert list(order_counts) == sorted(set(order_counts))
    final_report_df = reports_df.filter(reports_df.table_version == versions[-1]).drop(
        "table_version"
    )
    assert_matches_sql(final_report_df, orders_sql.ORDER_DAILY_REVENUE, data_dir)


def test_monitor_stops_when_any_query_terminates(spark, consumer):
    consumer.deliver(order("a"))
    long_running_settings = StreamSettings("standing", str(consumer.folder / "other"))
    long_running_query = start_batches(
        consumer.topic.from_earliest(),
        lambda batch_df, _: batch_df.count(),
        long_running_settings,
    )
    try:
        draining_query = start_batches(
            consumer.topic.from_earliest(),
            lambda batch_df, _: batch_df.count(),
            consumer.settings,
        )
        reports = list(StreamMonitor([*spark.streams.active, draining_query]).watch())
        assert ("under-test", 0, 1) in [report[:3] for report in reports]
        assert long_running_query.isActive
    finally:
        long_running_query.stop()


def test_files_with_old_modification_times_are_ingested(consumer):
    ingest = partial(start_ingest, table=consumer.table(ORDER_TABLE))
    consumer.run(ingest, order("a"))
    processed_files = set((consumer.folder / "topic").rglob("*.parquet"))
    consumer.deliver(order("b"), order("c"))
    for path in set((consumer.folder / "topic").rglob("*.parquet")) - processed_files:
        os.utime(path, (0, time.time() - 8 * 86_400))
    consumer.run(ingest)
    assert consumer.table(ORDER_TABLE).snapshot().count() == 3


def test_small_batch_does_not_read_unrelated_hourly_partitions(spark, consumer):
    overdue = OverdueOrders(spark, str(consumer.folder / "overdue"))
    morning_order_id = "20220405090000000000001"
    noon_order_id = "20220405120000000000001"
    consumer.run(overdue.start, order(morning_order_id, -180), order(noon_order_id, 0))
    (unrelated_file,) = consumer.folder.glob("**/shelf=2022040509/*.parquet")
    unrelated_file.write_bytes(b"made unreadable for the test")
    consumer.run(overdue.start, order(noon_order_id, 31, 3))
    assert collect_sorted_rows(overdue.read()) == [
        (morning_order_id, at(-180), None),
        (noon_order_id, at(0), at(31)),
    ]


def test_hot_key_events_are_deduplicated_before_shuffle(spark):
    timestamp_expr = "timestamp_seconds(if(id % 2 = 0, id, id % 4)) AS ts"
    deduplicated_df = deduplicate_events(
        spark.range(0, 50_000, 1, 2).selectExpr(
            "'hot' AS order_id", timestamp_expr, "id % 2 = 0 AS opens"
        )
    )
    assert count_shuffled_rows(deduplicated_df) == 6
    assert collect_sorted_rows(
        deduplicated_df.selectExpr("unix_seconds(ts)", "opens")
    ) == [(0, True), (1, False), (3, False)]
