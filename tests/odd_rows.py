"""Synthetic edge-case and malformed rows to append to the test datasets."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import RIDE_HEADER, at, order, make_ride, make_ride_csv_line

_INT64_MAX = 2**63 - 1
_FIRST_FREE_ID = 10**12
_UNIQUE_ID_COLUMNS = ("line_no", "change_id", "record_id", "range_id")


def _ride_orders() -> list[dict]:
    coordinates = {
        "starting_lng": -180.0,
        "starting_lat": 90.0,
        "dest_lng": -0.0,
        "dest_lat": -0.001,
    }
    timestamps = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
        "9999-01-01 00:00:00",
    ]
    dates = [
        (0, 0, 0),
        (-2022, 3, 8),
        (2022, -3, 8),
        (2**31 - 1, 1, 1),
        (2020, 2, 29),
        (None, None, None),
    ]
    return [
        {},
        {"order_id": -_INT64_MAX - 1},
        make_ride(
            _INT64_MAX,
            city_id="",
            district="",
            product_id=-(2**31),
            pre_total_fee=-0.0,
            **coordinates,
        ),
        make_ride(
            1,
            city_id="1,2",
            start_dest_distance=1e15,
            pre_total_fee=5e-324,
            normal_time="٣",
            **coordinates,
        ),
        make_ride(
            2,
            city_id="岚\x00\n",
            start_dest_distance=5e-324,
            normal_time="0010",
            **coordinates,
        ),
        *(
            make_ride(
                3 + n, departure_time=ts, arrive_time=timestamps[-1], normal_time="9999"
            )
            for n, ts in enumerate(timestamps)
        ),
        *(make_ride(9, year=year, month=month, day=day) for year, month, day in dates),
    ]


def _ride_csv_lines() -> list[dict]:
    lines = [
        make_ride_csv_line(1, county="100% a+b %0A"),
        make_ride_csv_line(2, county='"two\nlines"'),
        make_ride_csv_line(3, county="a\rb\x00\ufffe"),
        make_ride_csv_line(4) + "\r",
        make_ride_csv_line(5, county='a"b,c"d""', pre_total_fee="1e-3", month="+04"),
        make_ride_csv_line(6, pre_total_fee="1e999"),
        make_ride_csv_line(7, county='"never closed'),
        make_ride_csv_line(_INT64_MAX, county="\\", year=None, month=None, day=None),
        "," * 22,
        "\x00 \t",
    ]
    files = {
        "odd, name/%.csv": [RIDE_HEADER, *lines],
        "": ["", make_ride_csv_line(1)],
        "other.csv": ["a,a,", "1,x,", "1"],
    }
    return [
        {"file_name": name, "line_text": line}
        for name, file_lines in files.items()
        for line in file_lines
    ]


def _trip_changes() -> list[dict]:
    first_commit = "20220401020011204"
    bad_commit = "20220406220745318"
    partition_paths = [
        "..",
        "_hidden",
        "a//b/",
        " ",
        "{a,b}*",
        "NULL",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    return [
        *(
            {
                "commit_time": first_commit,
                "operation": "upsert",
                "uuid": "",
                "partitionpath": path,
            }
            for path in partition_paths
        ),
        {
            "commit_time": first_commit,
            "operation": "upsert",
            "uuid": "😀",
            "ts": -_INT64_MAX - 1,
            "fare": 1e12,
            "driver": "",
        },
        {
            "commit_time": first_commit,
            "operation": "upsert",
            "uuid": "\uffff",
            "ts": _INT64_MAX,
            "fare": 50.0,
        },
        {
            "commit_time": bad_commit,
            "operation": "delete",
            "uuid": "",
            "partitionpath": "..",
        },
        {
            "commit_time": bad_commit,
            "operation": "upsert",
            "uuid": "mixed",
            "fare": 20.0,
        },
        {
            "commit_time": "20220409000000000",
            "operation": "delete",
            "uuid": "missing",
            "partitionpath": "nowhere",
        },
    ]


def _trip_json_lines() -> list[dict]:
    trips = [
        {
            "uuid": " ",
            "partitionpath": "\n",
            "ts": _INT64_MAX,
            "fare": 10**30,
            "begin_lat": 1e-300,
        },
        {
            "uuid": "😀",
            "ts": _INT64_MAX + 1,
            "fare": 0.1 + 0.2,
            "driver": {"uuid": "inner"},
            "rider": "\x00",
        },
        {"uuid": "dotted", "a.b": 1, "": [], "`": False},
        {},
    ]
    return [
        {"line_text": line}
        for line in [*map(json.dumps, trips), '{"uuid": "a"}{"uuid": "b"}', "[]", '"x"']
    ]


def _order_messages() -> list[dict]:
    pairs = [
        order("ancient", orderTime="0001-01-02 00:00:00.000"),
        order(
            "ancient",
            status=3,
            orderTime="1969-12-31 23:59:59.999",
            ip="255.255.255.255",
            orderMoney="1e3",
        ),
        order("\u00a0", orderTime="../../x/y/z", userId=""),
        order("nested", status=[3], userId=7, ip=True, orderTime="岚" * 11),
        order("", status="3", ip="0.0.0.0", orderMoney="0.005"),
        order("😀", status=3, userId="😀", ip="200.0.0.1", orderMoney=10**12),
        order("\uffff", userId="\uffff", ip="200.0.0.1"),
        ("empty", "{}"),
        ("twice", order("twice")[1] * 2),
    ]
    offsets = [-5, 0, *range(2**40, 2**40 + len(pairs) - 3), 2**62]
    envelope = {
        "topic": "orders",
        "msg_partition": -1,
        "msg_time": datetime(2022, 4, 5, 12, 0, 1),
    }
    return [
        envelope
        | {"msg_key": key.encode(), "msg_value": value.encode(), "msg_offset": offset}
        for (key, value), offset in zip(pairs, offsets, strict=True)
    ]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    return {
        "ride_orders": _ride_orders(),
        "ride_csv_lines": _ride_csv_lines(),
        "ride_deletes": [
            {"order_id": 9, "partitionpath": path, "requested_at": at(0)}
            for path in ("", "0-0-0", "岚")
        ],
        "trip_changes": _trip_changes(),
        "trip_json_lines": _trip_json_lines(),
        "order_messages": _order_messages(),
        "order_records": [
            {
                "created_ms": -1,
                "seq_no": 2**31 - 1,
                "ip_number": -(2**31),
                "order_money": 123456789.5,
            },
            {
                "created_ms": 0,
                "seq_no": -1,
                "user_group": 0,
                "user_no": -5,
                "order_money": 0.0005,
            },
        ],
        "ip_ranges": [
            {"first_ip": 0, "last_ip": -1, "area": "anywhere"},
            {"first_ip": -1, "last_ip": 0, "area": "no"},
        ],
    }


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> Path:
    """Copy the datasets to ``target_dir`` with edge-case rows appended, and return that directory."""
    for name, rows in _build_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows_with_ids = [
            row | dict.fromkeys(_UNIQUE_ID_COLUMNS, row_id)
            for row_id, row in enumerate(rows, _FIRST_FREE_ID)
        ]
        edge_case_table = pa.Table.from_pylist(rows_with_ids, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
    return target_dir
