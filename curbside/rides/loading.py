"""Jobs that write the ride table, which is keyed by order and partitioned by date."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, isnull, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.records import csv_fields
from curbside.functions.text import empty_to_null, is_filled
from curbside.functions.times import epoch_seconds
from curbside.operators.joins import null_safe_join
from curbside.rides.shaping import (
    RIDE_KEY_COLUMNS,
    RIDE_ORDERING_COLUMNS,
    parse_ride_lines,
    partition_date,
    add_partition_and_timestamp,
)
from curbside.session import run_concurrently
from curbside.sources.datasets import RIDE_FIELDS
from curbside.sources.inference import split_data_lines, infer_typed_columns
from curbside.sources.text_files import (
    extract_file_headers,
    number_lines,
    read_lines,
    stream_lines,
    drop_headers,
)
from curbside.streaming.runner import Batch, StreamSettings, start_batches
from curbside.streaming.sinks import PREVIEW_ROWS, upsert_batch
from curbside.table import COMMIT_TIME, Precedence, Storage, TableSpec, VersionedTable
from curbside.table.maintenance import drop_partitions
from curbside.workspace import drop_materialized, materialize

RIDE_TABLE = TableSpec(
    "rides", key=("order_id",), order=("ts",), partition="partitionpath"
)

STREAMED_RIDE_TABLE = replace(
    RIDE_TABLE,
    order=RIDE_ORDERING_COLUMNS,
    storage=Storage.MERGE_ON_READ,
    precedence=Precedence.EVENT,
)
"""Ride table spec for streaming ingestion. It stores ``line_no``, so results do not depend on file arrival order."""

MAX_BATCH_FILES = 1_000

_REQUIRED_COLUMNS = {"order_id", "departure_time", "year", "month", "day"}


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine schema."""
    return parsed.filter("reason is not null").select(
        "line_no", "file_name", "reason", "bad_column", "line_text"
    )


def accepted_rides(parsed: DataFrame) -> DataFrame:
    """Return the valid rows with the ride table's partition and timestamp columns added."""
    return add_partition_and_timestamp(
        parsed.filter("reason is null").select("line_no", *RIDE_FIELDS)
    )


def load_csv(
    spark: SparkSession,
    input_path: str,
    table_name: str,
    table_path: str,
    line_end: str | None = None,
) -> VersionedTable:
    """Overwrite the ride table from CSV files in one commit. Rejected lines are quarantined.

    Each file's first line is its header, and blank lines are skipped. For ``line_end`` see :func:`read_lines`.
    """
    table = VersionedTable(spark, table_path, replace(RIDE_TABLE, name=table_name))
    with _stage_parsed_lines(read_lines(spark, input_path, line_end)) as parsed:
        quarantine = partial(table.quarantine("csv_lines").add, rejected_lines(parsed))
        run_concurrently(
            spark,
            [
                quarantine,
                partial(table.overwrite, accepted_rides(parsed), tiebreak=["line_no"]),
            ],
        )
    return table


def load_inferred_csv(
    spark: SparkSession,
    input_path: str,
    table_name: str,
    table_path: str,
    line_end: str | None = None,
) -> VersionedTable:
    """Load CSV files like :func:`load_csv`, but infer the schema and print it with a ten-row preview.

    The earliest header supplies the column names for all files. Each column gets the narrowest type that fits all
    its values. Blank lines and repeated headers are skipped. Lines with the wrong field count or no order id are
    quarantined.
    """
    lines = materialize(read_lines(spark, input_path, line_end), "csv-lines")
    headers = extract_file_headers(lines)
    first_header = (
        headers.orderBy("header_no").select("header", csv_fields(col("header"))).first()
    )
    header, column_names = first_header or ("", list(RIDE_FIELDS))
    if missing := _REQUIRED_COLUMNS - set(column_names):
        raise ValueError(
            f"the earliest header in {input_path} lacks the columns {sorted(missing)}"
        )

    def get_raw_field(name: str) -> Column:
        return empty_to_null(get("fields", column_names.index(name)))

    field_count_matches = size("fields") == len(column_names)
    reason = when(~field_count_matches, "field_count").when(
        get_raw_field("order_id").isNull(), "missing_key"
    )
    split_lines = split_data_lines(lines, headers).filter(col("line_text") != header)
    validated = split_lines.withColumns(
        {"reason": reason, "bad_column": lit(None).cast("string")}
    )
    typed_columns = infer_typed_columns(
        split_lines.filter(field_count_matches), column_names
    )
    accepted = validated.filter("reason is null")
    accepted.select(*typed_columns).printSchema()
    accepted.select(*typed_columns).show(PREVIEW_ROWS, truncate=False)

    # Parse the departure from the raw string so it does not depend on the inferred type or the session time zone.
    rides = add_partition_and_timestamp(
        accepted.select(
            "line_no",
            epoch_seconds(get_raw_field("departure_time")).alias("_ts"),
            *typed_columns,
        )
    )
    table = VersionedTable(spark, table_path, replace(RIDE_TABLE, name=table_name))
    table.quarantine("csv_lines").add(rejected_lines(validated))
    table.overwrite(
        rides.withColumn("ts", col("_ts")).drop("_ts"), tiebreak=["line_no"]
    )
    drop_materialized(lines)
    return table


def load_export(
    orders: DataFrame, table_name: str, table_path: str, spec: TableSpec = RIDE_TABLE
) -> VersionedTable:
    """Overwrite the ride table from a typed export in one commit. Rows without an order id are quarantined."""
    table = VersionedTable(
        orders.sparkSession, table_path, replace(spec, name=table_name)
    )
    tiebreak = [] if "line_no" in spec.order else ["line_no"]
    quarantine = partial(
        table.quarantine("export_rows").add, orders.filter("order_id is null")
    )
    overwrite = partial(
        table.overwrite,
        add_partition_and_timestamp(orders.filter("order_id is not null")),
        tiebreak=tiebreak,
    )
    run_concurrently(table.spark, [quarantine, overwrite])
    return table


def apply_corrections(
    table: VersionedTable, input_path: str, line_end: str | None = None
) -> DataFrame:
    """Upsert corrections and new orders from CSV files.

    An incoming ride replaces the stored one even if its departure time is older.

    Returns:
        The snapshot after the upsert, with each ride's ``outcome``: ``updated``, ``inserted`` or ``kept``.
    """
    before = table.version()
    with _stage_parsed_lines(read_lines(table.spark, input_path, line_end)) as parsed:
        table.quarantine("csv_lines").add(rejected_lines(parsed))
        after = table.upsert(accepted_rides(parsed), tiebreak=["line_no"])
    changed_partitions = after.differing_partitions(before)
    existing_keys = table.read(before, changed_partitions).select(
        *RIDE_KEY_COLUMNS, lit("updated").alias("outcome")
    )
    upserted = null_safe_join(
        table.since(before.instant, after.instant),
        existing_keys,
        RIDE_KEY_COLUMNS,
        "left",
    )
    unchanged = (
        table.read(after)
        .filter(col(COMMIT_TIME) < after.instant)
        .withColumn("outcome", lit("kept"))
    )
    return unchanged.unionByName(upserted.fillna({"outcome": "inserted"}))


def ingest_csv(
    table: VersionedTable,
    landing_path: str,
    settings: StreamSettings,
    line_end: str | None = None,
    max_files: int = MAX_BATCH_FILES,
) -> StreamingQuery:
    """Watch a directory and upsert each new CSV file exactly once into a :data:`STREAMED_RIDE_TABLE`."""

    def process_batch(raw_lines: DataFrame, batch: Batch) -> None:
        with _stage_parsed_lines(number_lines(raw_lines)) as parsed:
            table.quarantine("csv_lines").add(rejected_lines(parsed), batch.name)
            upsert_batch(table, accepted_rides(parsed), batch)

    return start_batches(
        stream_lines(table.spark, landing_path, max_files, line_end),
        process_batch,
        settings,
    )


def expire_partitions(table: VersionedTable, keep_from: date) -> DataFrame:
    """Drop the partitions dated before ``keep_from`` in one commit. Partitions without a valid date are retained.

    Returns:
        Each partition's ``ride_date``, and its ``rows_before`` and ``rows_after`` as counted from the table.
    """

    def count_partition_rows(alias: str) -> DataFrame:
        return table.snapshot().groupBy("partitionpath").agg(count("*").alias(alias))

    ride_date = partition_date(col("partitionpath"))
    counts_before = count_partition_rows("rows_before")
    drop_partitions(table, table.partitions(ride_date < keep_from))
    counts = null_safe_join(
        counts_before, count_partition_rows("rows_after"), ["partitionpath"], "left"
    ).fillna({"rows_after": 0})
    return counts.select(
        "partitionpath", ride_date.alias("ride_date"), "rows_before", "rows_after"
    )


@contextmanager
def _stage_parsed_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Parse the lines once into a temporary staging table and yield its rows, excluding headers and blank lines."""
    parsed = materialize(parse_ride_lines(lines, keep_blank=True), "parsed-rides")
    try:
        yield drop_headers(parsed).filter(
            isnull("reason") | is_filled(col("line_text"))
        )
    finally:
        drop_materialized(parsed)
