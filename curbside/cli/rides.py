"""Load and report on the ride table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from curbside.cli.options import get_job, deliver
from curbside.rides import demand, loading, places, quality
from curbside.rides.prediction import RideModel, filter_valid_bookings
from curbside.rides.repair import repair_rides
from curbside.rides.reports import date_range_report, report_cube, run_reports
from curbside.rides.shaping import duration_minutes, add_partition_and_timestamp
from curbside.rides.sql_reports import run_sql_reports
from curbside.sources.datasets import RIDE_ORDERS
from curbside.streaming.monitor import await_and_log
from curbside.streaming.runner import StreamSettings
from curbside.table import VersionedTable
from curbside.workspace import create_scratch_folder

_ANALYSES = {
    "cube": report_cube,
    "hourly-demand": demand.hourly_demand,
    "daily-trend": demand.daily_trend,
    "waits": demand.pickup_waits,
    "peak-load": demand.peak_load,
    "quantiles": demand.approximate_quantiles,
    "fare-outliers": quality.fare_outliers,
    "routes": places.top_routes,
    "hotspots": places.pickup_hotspots,
    "zone-rank": places.zone_rank,
    "stands": places.pickup_stands,
}


def load(
    spark: SparkSession,
    source: str,
    table: str,
    name: str = "rides",
    infer: bool = False,
) -> None:
    """Overwrite the ride table from CSV files. Rejected lines are quarantined."""
    (loading.load_inferred_csv if infer else loading.load_csv)(
        spark, source, name, table
    )


def load_export(
    spark: SparkSession, source: str, table: str, name: str = "rides"
) -> None:
    """Overwrite the ride table from a typed Parquet export."""
    loading.load_export(RIDE_ORDERS.read_files(spark, source), name, table)


def correct(spark: SparkSession, source: str, table: str) -> None:
    """Upsert corrections and new orders from CSV files, and count the updated, inserted and unchanged rides."""
    loading.apply_corrections(VersionedTable(spark, table), source).groupBy(
        "outcome"
    ).count().show()


def ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    name: str = "rides",
    drain: bool = False,
) -> None:
    """Watch a landing directory and upsert each new CSV file exactly once."""
    ride_table = VersionedTable(
        spark, table, replace(loading.STREAMED_RIDE_TABLE, name=name)
    )
    await_and_log(
        loading.ingest_csv(
            ride_table, source, StreamSettings(f"{name}-ingest", checkpoint, drain)
        )
    )


def repair(spark: SparkSession, table: str) -> None:
    """Deduplicate orders and move each to its departure date partition."""
    repair_rides(VersionedTable(spark, table))


def expire(
    spark: SparkSession, table: str, keep_from: date, output: str | None = None
) -> None:
    """Drop partitions before a cutoff date and report the dropped and retained counts."""
    deliver(loading.expire_partitions(VersionedTable(spark, table), keep_from), output)


def reports(
    spark: SparkSession,
    table: str,
    output: str | None = None,
    strict: bool = False,
    totals: str | None = None,
) -> None:
    """Print the six operational reports from a single snapshot and write each to a subdirectory of --output.

    With --totals, counts are persisted between runs and only changed partitions are scanned.
    """
    for report_df in run_reports(
        spark,
        table,
        output or create_scratch_folder(spark, "reports").path,
        strict,
        totals,
    ).values():
        deliver(report_df, None)


def sql_reports(
    spark: SparkSession, table: str, name: str = "rides", output: str | None = None
) -> None:
    """Register the table in Spark SQL and run the four SQL reports, each with its own output directory."""
    for report_name, report_df in run_sql_reports(
        spark, VersionedTable(spark, table).register(name)
    ).items():
        deliver(report_df, output and f"{output}/{report_name}")


def daily(
    spark: SparkSession, table: str, first: date, last: date, output: str | None = None
) -> None:
    """Report rides and fees by day and product, scanning only the given date range."""
    deliver(date_range_report(VersionedTable(spark, table), first, last), output)


def analyse(
    spark: SparkSession, analysis: str, table: str, output: str | None = None
) -> None:
    """Run an analysis on the ride table.

    Available analyses: cube, hourly-demand, daily-trend, waits, peak-load, quantiles, fare-outliers, routes, hotspots,
    zone-rank and stands.
    """
    deliver(
        get_job(analysis, _ANALYSES)(VersionedTable(spark, table).snapshot()), output
    )


def train(spark: SparkSession, table: str, model: str, target: str = "fee") -> None:
    """Train a fee or duration model on the ride table and save it to a new directory."""
    label_col = col("pre_total_fee") if target == "fee" else duration_minutes()
    RideModel.train(
        filter_valid_bookings(VersionedTable(spark, table).snapshot()), label_col, model
    )


def estimate(
    spark: SparkSession, source: str, model: str, output: str | None = None
) -> None:
    """Add a saved model's predictions to the rides in a typed Parquet export."""
    deliver(
        RideModel.load(model).estimate(
            add_partition_and_timestamp(RIDE_ORDERS.read_files(spark, source)),
            "estimate",
        ),
        output,
    )


COMMANDS = (
    load,
    load_export,
    correct,
    ingest,
    repair,
    expire,
    reports,
    sql_reports,
    daily,
    analyse,
    train,
    estimate,
)
