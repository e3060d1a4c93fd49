"""Write and query the trip table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from curbside.cli.options import deliver
from curbside.sources.datasets import TRIP_CHANGES
from curbside.sources.text_files import read_lines
from curbside.sources.topics import FolderTopic
from curbside.streaming.monitor import await_and_log
from curbside.streaming.runner import StreamSettings
from curbside.streaming.sinks import start_upserts
from curbside.table import Precedence, Storage, VersionedTable
from curbside.trips import loading, reading
from curbside.trips.totals import DRIVER_TOTALS, refresh_driver_totals


def load(
    spark: SparkSession,
    source: str,
    table: str,
    name: str = "trips",
    instant: str | None = None,
    overwrite: bool = False,
) -> None:
    """Upsert trips from JSON Lines files, creating the table if it does not exist."""
    loading.load_json(read_lines(spark, source), name, table, instant, overwrite)


def evolve(
    spark: SparkSession, source: str, table: str, instant: str | None = None
) -> None:
    """Upsert JSON Lines files with schema evolution, adding a typed column for each new field."""
    loading.load_evolving_json(
        VersionedTable(spark, table), read_lines(spark, source), instant
    )


def apply(
    spark: SparkSession,
    source: str,
    table: str,
    name: str = "trips",
    storage: Storage = Storage.COPY_ON_WRITE,
    precedence: Precedence = Precedence.COMMIT,
) -> None:
    """Apply pending commits from a Parquet change log to the table."""
    spec = replace(
        loading.TRIP_TABLE, name=name, storage=storage, precedence=precedence
    )
    loading.apply_commits(
        VersionedTable(spark, table, spec), TRIP_CHANGES.read_files(spark, source)
    )


def undo(
    spark: SparkSession,
    source: str,
    table: str,
    instant: str,
    output: str | None = None,
) -> None:
    """Roll back a commit, replay later commits from the change log, and list the recovered trips."""
    trips_df = loading.rollback_commit(
        VersionedTable(spark, table), TRIP_CHANGES.read_files(spark, source), instant
    )
    deliver(trips_df.filter("recovered"), output)


def delete_first(
    spark: SparkSession, table: str, name: str = "trips", count: int = 2
) -> None:
    """Delete the first trips in key order and print row counts before and after."""
    deliver(loading.delete_first_trips(spark, name, table, count), None)


def top_fares(
    spark: SparkSession, table: str, as_of: str | None = None, output: str | None = None
) -> None:
    """List the 20 most expensive trips with a fare between 20 and 50."""
    deliver(reading.get_top_fares(VersionedTable(spark, table).snapshot(as_of)), output)


def recent_fares(spark: SparkSession, table: str, output: str | None = None) -> None:
    """Query recent commits for trips with a fare above 20."""
    deliver(reading.query_recent_fares(VersionedTable(spark, table)), output)


def refresh_totals(spark: SparkSession, table: str, totals: str) -> None:
    """Refresh trip counts and earnings per driver up to the table's latest commit."""
    refresh_driver_totals(
        VersionedTable(spark, table), VersionedTable(spark, totals, DRIVER_TOTALS)
    )


def replicate(
    spark: SparkSession, topic: str, table: str, checkpoint: str, drain: bool = False
) -> None:
    """Upsert the latest change per trip from a directory-backed topic. Changes may arrive out of order."""
    changes_df = FolderTopic(spark, topic, TRIP_CHANGES.schema).from_earliest()
    replica = VersionedTable(spark, table, loading.TRIP_REPLICA)
    await_and_log(
        start_upserts(
            changes_df, replica, StreamSettings("trip-replica", checkpoint, drain)
        )
    )


COMMANDS = (
    load,
    evolve,
    apply,
    undo,
    delete_first,
    top_fares,
    recent_fares,
    refresh_totals,
    replicate,
)
