"""Tests for the order message format and its batch jobs. The malformed messages are synthetic test data."""

import json

from curbside.operators.frames import union_all
from curbside.orders import behaviour, log_health
from curbside.orders.loading import ORDER_TABLE, load_messages
from curbside.orders.messages import decode_messages, encode_records, faulty_messages
from curbside.sources.datasets import ORDER_RECORDS
from curbside.sources.topics import FolderTopic
from curbside.table import VersionedTable
from tests.samples import NOON, at, create_dataset_df, messages, add_row_numbers, order
from tests.support import collect_sorted_rows


def test_decoding_preserves_all_messages_and_returns_fields_as_strings(spark):
    cases = {
        '{"orderTime": "2022-04-05 12:00:00.000"}': (None, None, at(0), "2022-04-05"),
        '{"orderStatus": 3},null] junk': (None, None, None, None),
        '{ "orderStatus" : 3, "orderMoney": 123.40}': ("123.4", "3", None, None),
        '{"orderMoney": 5.00, "orderStatus": "3", "orderTime": "2022-02-30 1"}': (
            "5.0",
            "3",
            None,
            "2022-02-30",
        ),
        '{"orderMoney": "5.00", "OrderStatus": 3, "orderTime": ""}': (
            "5.00",
            None,
            None,
            None,
        ),
        '{"orderMoney": 5, "orderStatus": 3': (None,) * 4,
        None: (None,) * 4,
    }
    decoded_df = decode_messages(messages(spark, [(None, value) for value in cases]))
    actual = collect_sorted_rows(
        decoded_df.select("msg_offset", "order_money", "order_status", "ts", "day")
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_encoded_records_round_trip_through_topic(spark, tmp_path):
    created_ms = int(NOON.timestamp() * 1000)
    optional_fields = {
        "user_group": 2,
        "user_no": 123456789,
        "ip_number": -1,
        "order_money": 120.0,
        "order_status": 3,
    }
    records = [
        {"created_ms": created_ms, "seq_no": 7} | optional_fields,
        {"created_ms": created_ms + 60_000, "seq_no": 1234567},
    ]
    encoded_df = encode_records(
        create_dataset_df(spark, ORDER_RECORDS, add_row_numbers(records, "record_id"))
    )
    assert list(json.loads(encoded_df.collect()[1].msg_value)) == [
        "orderId",
        "orderTime",
    ]
    topic = FolderTopic(spark, tmp_path)
    topic.send(encoded_df)
    orders_df = decode_messages(topic.read()).select(
        "order_id", "ts", "user_id", "ip", "order_money", "order_status"
    )
    assert collect_sorted_rows(orders_df) == [
        (
            "20220405120000000000007",
            at(0),
            "2123456789",
            "255.255.255.255",
            "120.0",
            "3",
        ),
        ("202204051201000001234567", at(1), None, None, None, None),
    ]


def test_each_invalid_message_is_reported_once_with_first_error(spark):
    expected_errors = {
        (None, None): "no_value",
        (None, "[1]"): "malformed",
        order("\t"): "no_key",
        order(" a", orderId="a"): "key_mismatch",
        order("a", orderTime="2022-04-05 12:00:00"): "bad_time",
        order("a", orderMoney=-0.01): "bad_money",
        order("a", orderMoney="NaN"): "bad_money",
        order("a", status=3.0): "bad_status",
    }
    messages_df = messages(
        spark, [*expected_errors, order("a", status="3", orderMoney="0")]
    )
    assert collect_sorted_rows(
        faulty_messages(messages_df.union(messages_df)).select("msg_offset", "fault")
    ) == list(enumerate(expected_errors.values()))


def test_load_deduplicates_across_recovered_and_explicit_keys(spark, tmp_path):
    messages_df = messages(
        spark, [order("a"), order(" ", 1, 3, orderId="a"), order(None), ("", "{")]
    )
    table = VersionedTable(spark, tmp_path, ORDER_TABLE)
    load_messages(table, messages_df, recover_keys=True)
    assert collect_sorted_rows(
        table.snapshot().select("order_id", "recovered", "order_status")
    ) == [("a", True, "3")]
    assert collect_sorted_rows(
        table.quarantine("keyless").read().select("msg_offset")
    ) == [(2,), (3,)]
    assert all("/day=2022-04-05/" in path for path in table.snapshot().inputFiles())


def test_detects_offset_gaps_across_blocks(spark):
    batch_dfs = [
        messages(spark, [(None, None)] * 2, offset) for offset in (5, 5, 65_535, 10**12)
    ]
    messages_df = union_all([*batch_dfs, messages(spark, [order("a")], 9, partition=1)])
    gaps_df = log_health.offset_gaps(messages_df).select(
        "msg_partition", "first_missing", "last_missing"
    )
    assert collect_sorted_rows(gaps_df) == [(0, 7, 65_534), (0, 65_537, 10**12 - 1)]


def test_only_valid_ip_addresses_link_accounts(spark):
    user_ips = [
        ("c", "10.0.0.1"),
        ("b", "10.0.0.1"),
        ("b", "10.0.0.2"),
        ("a", "10.0.0.2"),
        (None, "10.0.0.1"),
    ]
    user_ips += [("x", "10.0.0.01"), ("y", "10.0.0.01"), ("x", None), ("y", None)]
    linked_df = behaviour.linked_accounts(
        messages(spark, [order("o", userId=user, ip=ip) for user, ip in user_ips])
    )
    assert collect_sorted_rows(linked_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 1),
        ("y", "y", 1),
    ]
