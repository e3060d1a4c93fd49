"""Ride table ingestion and maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from curbside.rides import loading
from curbside.rides.quality import summarise_columns, summarise_delivery
from curbside.rides.repair import NUMBERED_RIDE_TABLE, repair_report, repair_rides
from curbside.rides.shaping import RIDE_KEY_COLUMNS, deduplicate_rides, parse_ride_lines
from curbside.sources.datasets import RIDE_CSV_LINES, RIDE_DELETES, RIDE_ORDERS
from curbside.sources.inference import infer_csv_types
from curbside.sources.text_files import CRLF, unpack_archive, drop_headers
from curbside.streaming.runner import StreamSettings, await_stream
from curbside.table import COMMIT_TIME, VersionedTable
from curbside.table.maintenance import delete_and_count, audit_delete_requests
from curbside.workspace import create_scratch_folder, write_and_read


def create_ride_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Load the ride export into a new ride table."""
    return loading.load_export(
        RIDE_ORDERS.read(spark, data_dir),
        "rides",
        create_scratch_folder(spark, "rides").path,
    )


def ride_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed export to the keyed, date-partitioned ride table and return its snapshot."""
    return create_ride_table(spark, data_dir).snapshot().drop(COMMIT_TIME)


def ride_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into the ride table and return its snapshot."""
    table_path = create_scratch_folder(spark, "rides").path
    table = loading.load_csv(
        spark, _unpack_csv_delivery(spark, data_dir), "rides", table_path, CRLF
    )
    return table.snapshot().drop(COMMIT_TIME)


def ride_csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files with an inferred schema and summarise the table's columns."""
    table_path = create_scratch_folder(spark, "rides").path
    loading.load_inferred_csv(
        spark, _unpack_csv_delivery(spark, data_dir), "rides", table_path, CRLF
    )
    return summarise_columns(
        VersionedTable(spark, table_path).snapshot().drop(COMMIT_TIME)
    )


def ride_csv_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files into the ride table as they arrive, restarting from the checkpoint halfway through."""
    scratch_dir = create_scratch_folder(spark, "ride-ingest")
    table = VersionedTable(spark, scratch_dir / "rides", loading.STREAMED_RIDE_TABLE)
    settings = StreamSettings("ride-ingest", scratch_dir / "checkpoint", drain=True)
    archive_df = RIDE_CSV_LINES.read(spark, data_dir)
    file_starts_df = archive_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    (split_line_no,) = file_starts_df.agg(percentile_approx("line_no", 0.51)).first()
    if split_line_no is None:
        # With no input files, no micro-batch will run, so create the empty table here.
        table.upsert(loading.accepted_rides(parse_ride_lines(archive_df)))
    is_first_half = col("line_no") < (split_line_no or 0)
    for file_filter in (is_first_half, ~is_first_half):
        unpack_archive(archive_df, scratch_dir / "landing", file_filter)
        await_stream(loading.ingest_csv(table, scratch_dir / "landing", settings, CRLF))
    return table.snapshot().select(
        *RIDE_KEY_COLUMNS, "ts", "product_id", "pre_total_fee", "start_dest_distance"
    )


def ride_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV delivery into the exported rides and label each ride as updated, inserted or kept."""
    rides_df = loading.apply_corrections(
        create_ride_table(spark, data_dir), _unpack_csv_delivery(spark, data_dir), CRLF
    )
    return rides_df.select(
        *RIDE_KEY_COLUMNS,
        "departure_time",
        "pre_total_fee",
        "start_dest_distance",
        "outcome",
    )


def ride_bulk_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests, print the row counts before and after, and return the remaining rides."""
    table = create_ride_table(spark, data_dir)
    print(
        f"{table.spec.name}: {delete_and_count(table, RIDE_DELETES.read(spark, data_dir))}"
    )
    return table.snapshot().select(*RIDE_KEY_COLUMNS, "departure_time", "pre_total_fee")


def ride_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders across partitions, move each to its departure date partition and report the result."""
    export_df = RIDE_ORDERS.read(spark, data_dir)
    table_path = create_scratch_folder(spark, "rides").path
    table = loading.load_export(export_df, "rides", table_path, NUMBERED_RIDE_TABLE)
    repaired_df = repair_report(table, table.version(), repair_rides(table))
    return repaired_df.select(
        *RIDE_KEY_COLUMNS,
        "old_partitionpath",
        "departure_time",
        "pre_total_fee",
        "dropped",
    )


def ride_delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delete request as a match, a partition mismatch or an unknown key."""
    rides_df = deduplicate_rides(RIDE_ORDERS.read(spark, data_dir))
    return audit_delete_requests(
        rides_df, RIDE_DELETES.read(spark, data_dir), loading.RIDE_TABLE
    )


def ride_partition_expiry(
    spark: SparkSession, data_dir: str, keep_from: date = date(2022, 2, 21)
) -> DataFrame:
    """Drop ride partitions older than the retention cutoff and return per-partition row counts before and after."""
    return loading.expire_partitions(create_ride_table(spark, data_dir), keep_from)


def ride_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that fail validation and return them with their rejection reasons."""
    parsed_df = parse_ride_lines(drop_headers(RIDE_CSV_LINES.read(spark, data_dir)))
    return write_and_read(
        loading.rejected_lines(parsed_df),
        create_scratch_folder(spark, "ride-rejects") / "quarantine",
    )


def ride_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each delivered file for the sender: accepted and rejected line counts, and date range."""
    return summarise_delivery(RIDE_CSV_LINES.read(spark, data_dir))


def ride_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered CSV file to detect drift from the ride schema."""
    return infer_csv_types(RIDE_CSV_LINES.read(spark, data_dir))


def _unpack_csv_delivery(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived CSV files into a landing directory and return its path."""
    landing_path = create_scratch_folder(spark, "landing").path
    unpack_archive(RIDE_CSV_LINES.read(spark, data_dir), landing_path)
    return landing_path
