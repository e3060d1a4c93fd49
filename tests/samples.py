"""Builders for small test inputs. All orders, trips, users and addresses are synthetic."""

import json
from datetime import UTC, datetime, timedelta

from curbside.operators.frames import local_frame
from curbside.sources.datasets import ORDER_MESSAGES, RIDE_FIELDS, Dataset

NOON = datetime(2022, 4, 5, 12, tzinfo=UTC)

RIDE_HEADER = ",".join(RIDE_FIELDS)

_VALID_RIDE = {
    "product_id": 3,
    "city_id": "C001",
    "type": 0,
    "traffic_type": 0,
    "start_dest_distance": 4000.0,
    "departure_time": "2022-04-05 08:00:00",
    "pre_total_fee": 12.0,
    "normal_time": "10",
    "year": 2022,
    "month": 4,
    "day": 5,
}


def create_dataset_df(spark, dataset: Dataset, records):
    """Create a DataFrame with the dataset's schema from dict records. Missing fields are null."""
    return local_frame(
        spark,
        [tuple(map(record.get, dataset.fields)) for record in records],
        dataset.schema,
    )


def make_ride(order_id, **overrides) -> dict:
    """Return a valid ride order with the given field overrides applied."""
    return _VALID_RIDE | {"order_id": order_id} | overrides


def make_ride_csv_line(order_id, **overrides) -> str:
    """Return the record from :func:`make_ride` as a CSV line."""
    record = make_ride(order_id, **overrides)
    return ",".join(
        "" if record.get(name) is None else str(record[name]) for name in RIDE_FIELDS
    )


def add_row_numbers(records, column: str = "line_no") -> list[dict]:
    """Add a 1-based row number to each record, in input order."""
    return [
        record | {column: row_number} for row_number, record in enumerate(records, 1)
    ]


def at(minutes: float) -> datetime:
    """Return ``NOON`` plus ``minutes`` as a naive UTC datetime."""
    return (NOON + timedelta(minutes=minutes)).replace(tzinfo=None)


def order(order_id, minutes: float = 0, status=0, **overrides) -> tuple:
    """Return the key and JSON value of a valid order message, timestamped ``minutes`` after ``NOON``."""
    payload = {
        "orderId": order_id,
        "userId": "u1",
        "orderTime": at(minutes).isoformat(" ", "milliseconds"),
        "ip": "10.0.0.1",
        "orderMoney": 10.5,
        "orderStatus": status,
    }
    return order_id, json.dumps(payload | overrides)


def messages(spark, pairs, first_offset: int = 0, partition: int = 0):
    """Create a DataFrame of order messages with consecutive offsets from key-value pairs."""
    rows = [
        (
            *(None if text is None else text.encode() for text in pair),
            "orders",
            partition,
            offset,
            NOON,
        )
        for offset, pair in enumerate(pairs, first_offset)
    ]
    return local_frame(spark, rows, ORDER_MESSAGES.schema)
