"""The service's Parquet datasets, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RIDE_FIELDS = {
    "order_id": "bigint",
    "product_id": "int",
    "city_id": "string",
    "district": "string",
    "county": "string",
    "type": "int",
    "combo_type": "int",
    "traffic_type": "int",
    "passenger_count": "int",
    "driver_product_id": "int",
    "start_dest_distance": "double",
    "arrive_time": "string",
    "departure_time": "string",
    "pre_total_fee": "double",
    "normal_time": "string",
    "product_level": "int",
    "dest_lng": "double",
    "dest_lat": "double",
    "starting_lng": "double",
    "starting_lat": "double",
    "year": "int",
    "month": "int",
    "day": "int",
}
"""The fields of a ride order, in CSV column order."""

TRIP_FIELDS = {
    "uuid": "string",
    "partitionpath": "string",
    "ts": "bigint",
    "driver": "string",
    "rider": "string",
    "fare": "double",
    "begin_lat": "double",
    "begin_lon": "double",
}
"""The fields of a trip."""

MESSAGE_FIELDS = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
}
"""The fields of a message envelope. A message is identified by its partition and offset."""


@dataclass(frozen=True)
class Dataset:
    """A named set of Parquet files with an explicit schema."""

    name: str
    fields: dict[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {type_name}" for name, type_name in self.fields.items()
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset from a data directory."""
        return self.read_files(spark, f"{data_dir}/{self.name}.parquet")

    def read_files(self, spark: SparkSession, path: str) -> DataFrame:
        """Read files at any path. The explicit schema avoids an inference job and reads timestamps as UTC instants."""
        return spark.read.schema(self.schema).parquet(path)


RIDE_ORDERS = Dataset("ride_orders", {"line_no": "bigint"} | RIDE_FIELDS)
RIDE_CSV_LINES = Dataset(
    "ride_csv_lines",
    {"line_no": "bigint", "file_name": "string", "line_text": "string"},
)
RIDE_DELETES = Dataset(
    "ride_deletes",
    {"order_id": "bigint", "partitionpath": "string", "requested_at": "timestamp"},
)
TRIP_CHANGES = Dataset(
    "trip_changes",
    {"change_id": "bigint", "commit_time": "string", "operation": "string"}
    | TRIP_FIELDS,
)
TRIP_JSON_LINES = Dataset(
    "trip_json_lines", {"line_no": "bigint", "line_text": "string"}
)
ORDER_MESSAGES = Dataset("order_messages", MESSAGE_FIELDS)
ORDER_RECORDS = Dataset(
    "order_records",
    {
        "record_id": "bigint",
        "created_ms": "bigint",
        "seq_no": "int",
        "user_group": "int",
        "user_no": "int",
        "ip_number": "int",
        "order_money": "double",
        "order_status": "int",
    },
)
IP_RANGES = Dataset(
    "ip_ranges",
    {"range_id": "bigint", "first_ip": "int", "last_ip": "int", "area": "string"},
)

ALL_DATASETS = (
    RIDE_ORDERS,
    RIDE_CSV_LINES,
    RIDE_DELETES,
    TRIP_CHANGES,
    TRIP_JSON_LINES,
    ORDER_MESSAGES,
    ORDER_RECORDS,
    IP_RANGES,
)
