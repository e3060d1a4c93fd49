"""Trip table writes, time travel and incremental queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline_outer, when

from curbside.sources.datasets import TRIP_CHANGES, TRIP_JSON_LINES
from curbside.sources.inference import infer_json_schema
from curbside.streaming.replay import Replay
from curbside.streaming.sinks import start_upserts
from curbside.table import (
    COMMIT_TIME,
    Precedence,
    Storage,
    TableSpec,
    VersionedTable,
    parse_instant,
)
from curbside.table.changes import (
    change_feed,
    get_latest_rows,
    list_recent_commits,
    snapshots,
)
from curbside.table.maintenance import expire_history, storage_report
from curbside.trips import history, loading
from curbside.trips.history import TRIP_KEY_COLUMNS
from curbside.trips.loading import TRIP_TABLE
from curbside.trips.reading import (
    added_column_values,
    query_recent_fares,
    get_top_fares,
    with_commit_time,
)
from curbside.trips.totals import DRIVER_TOTALS, refresh_driver_totals
from curbside.workspace import create_scratch_folder

JSON_DELIVERY_INSTANT = "20220411030000000"
AUDIT_INSTANT = "2022-04-05 11:13:56.850"

_APPENDED_TRIPS = replace(TRIP_TABLE, storage=Storage.MERGE_ON_READ)
_COMMITS_BEFORE_STOP = 5


def trip_json_insert(
    spark: SparkSession, data_dir: str, instant: str = JSON_DELIVERY_INSTANT
) -> DataFrame:
    """Insert the JSON delivery into a new trip table and return its snapshot."""
    table_path = create_scratch_folder(spark, "trips").path
    return with_commit_time(
        loading.load_json(
            TRIP_JSON_LINES.read(spark, data_dir), "trips", table_path, instant
        ).snapshot()
    )


def trip_json_update(
    spark: SparkSession, data_dir: str, instant: str = JSON_DELIVERY_INSTANT
) -> DataFrame:
    """Upsert the JSON delivery into the live trips table and return its snapshot. Other trips are unchanged."""
    table = _create_live_trips_table(spark, data_dir)
    loading.load_json(
        TRIP_JSON_LINES.read(spark, data_dir), table.spec.name, table.path, instant
    )
    return with_commit_time(table.snapshot())


def trip_schema_evolution(
    spark: SparkSession, data_dir: str, instant: str = JSON_DELIVERY_INSTANT
) -> DataFrame:
    """Upsert the JSON delivery with schema evolution and return the added columns' values before and after."""
    table = _create_live_trips_table(spark, data_dir)
    old_version = table.version()
    new_version = loading.load_evolving_json(
        table, TRIP_JSON_LINES.read(spark, data_dir), instant
    )
    version_label = (
        when(col("_as_of") == new_version.instant, "after")
        .otherwise("before")
        .alias("version")
    )
    added_values = inline_outer(
        added_column_values(loading.get_added_columns(new_version.schema))
    )
    snapshots_df = snapshots(
        VersionedTable(spark, table.path), [old_version, new_version], "_as_of"
    )
    return snapshots_df.select(
        version_label,
        *TRIP_KEY_COLUMNS,
        col(COMMIT_TIME).alias("commit_time"),
        "fare",
        added_values,
    )


def trip_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON lines that fail validation, with rejection reasons so the sender can fix them."""
    return loading.get_rejected_lines(
        loading.parse_trip_lines(TRIP_JSON_LINES.read(spark, data_dir))
    )


def trip_json_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the JSON delivery from all records, so that sparse fields are included."""
    return infer_json_schema(TRIP_JSON_LINES.read(spark, data_dir))


def trip_commit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all commits into a copy-on-write table, restarting partway through, and return its snapshot."""
    changes_df = TRIP_CHANGES.read(spark, data_dir)
    initial_table = _create_table(spark, TRIP_TABLE)
    loading.apply_commits(initial_table, changes_df, stop_after=_COMMITS_BEFORE_STOP)
    reopened_table = VersionedTable(spark, initial_table.path)
    loading.apply_commits(reopened_table, changes_df)
    return with_commit_time(reopened_table.snapshot())


def trip_overwrite_then_update(
    spark: SparkSession, data_dir: str, instant: str = "20220403093020419"
) -> DataFrame:
    """Replay all commits, applying the one at ``instant`` as a full overwrite, and return the final snapshot."""
    changes_df = TRIP_CHANGES.read(spark, data_dir)
    table = _create_table(spark, _APPENDED_TRIPS)
    loading.apply_commits(
        table, changes_df.filter(col("commit_time") < parse_instant(instant))
    )
    loading.reload_from(table, changes_df, instant)
    return with_commit_time(table.snapshot())


def trip_event_time_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all commits by event time, so late-arriving data cannot overwrite newer trips, and return the snapshot."""
    spec = replace(_APPENDED_TRIPS, precedence=Precedence.EVENT)
    return with_commit_time(
        _create_table_with_history(spark, data_dir, spec).snapshot()
    )


def trip_merge_on_read_filter(
    spark: SparkSession, data_dir: str, low: float = 20, high: float = 50
) -> DataFrame:
    """Filter a merge-on-read table by fare. Versions are merged first, so superseded records are never returned."""
    return with_commit_time(
        _create_table_with_history(spark, data_dir).snapshot()
    ).filter(col("fare").between(low, high))


def trip_delete_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the first two live trips and count rows before and after to verify the deletion.

    The table is merge-on-read to avoid rewriting whole partitions for two rows.
    """
    table = _create_live_trips_table(spark, data_dir, _APPENDED_TRIPS)
    return loading.delete_first_trips(spark, table.spec.name, table.path)


def trip_top_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 trips by fare among those with a fare between 20 and 50."""
    return get_top_fares(_create_live_trips_table(spark, data_dir).snapshot())


def trip_as_of(
    spark: SparkSession, data_dir: str, instant: str = AUDIT_INSTANT
) -> DataFrame:
    """Apply all commits, then time travel to ``instant``, given in compact or timestamp format."""
    return with_commit_time(
        _create_table_with_history(spark, data_dir).snapshot(instant)
    )


def trip_as_of_preview(
    spark: SparkSession, data_dir: str, instant: str = AUDIT_INSTANT
) -> DataFrame:
    """Return the five most recently written trips as of ``instant``."""
    return with_commit_time(
        get_latest_rows(_create_table_with_history(spark, data_dir), instant)
    )


def trip_incremental_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally read the trips written since a recent commit and filter to fares above 20."""
    return query_recent_fares(_create_table_with_history(spark, data_dir))


def trip_commit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest commits that still have live trips, and the starting commit for an incremental read."""
    return list_recent_commits(_create_table_with_history(spark, data_dir).snapshot())


def trip_change_feed(
    spark: SparkSession,
    data_dir: str,
    before: str = "20220403093020419",
    after: str = "20220407020133592",
) -> DataFrame:
    """Return the net inserts, updates and deletes between two table versions."""
    return change_feed(
        _create_table_with_history(spark, data_dir), before, after, ["fare"]
    ).select(
        *TRIP_KEY_COLUMNS,
        "change",
        col("old.fare").alias("old_fare"),
        col("new.fare").alias("new_fare"),
        col("old")[COMMIT_TIME].alias("old_commit_time"),
        col("new")[COMMIT_TIME].alias("new_commit_time"),
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each trip with the commit range in which it was valid (SCD Type 2)."""
    return history.build_version_history(TRIP_CHANGES.read(spark, data_dir))


def trip_stale_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order updates that overwrote newer data, to assess whether the table should merge by event time."""
    return history.find_stale_writes(TRIP_CHANGES.read(spark, data_dir))


def trip_table_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and live row counts per partition of the merge-on-read table to plan compaction."""
    return storage_report(_create_table_with_history(spark, data_dir))


def trip_commit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows received, deduplicated, inserted, updated and deleted per commit, plus the resulting table size."""
    return history.compute_commit_stats(TRIP_CHANGES.read(spark, data_dir))


def trip_incremental_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh per-driver totals, restarting partway through, and return them as of each commit."""
    trip_table = _create_table_with_history(spark, data_dir)
    totals_table = _create_table(spark, DRIVER_TOTALS)
    refresh_driver_totals(trip_table, totals_table, stop_after=_COMMITS_BEFORE_STOP)
    refresh_driver_totals(trip_table, VersionedTable(spark, totals_table.path))
    # A trip commit that changes no totals has no commit in the totals table, so it resolves to the previous version.
    versions = [
        replace(totals_table.version(instant), instant=instant)
        for instant in trip_table.timeline.instants()
    ]
    fare_cents = col("fare_cents").try_cast("bigint")
    return snapshots(totals_table, versions, "commit_time").select(
        "commit_time", "driver", "trips", fare_cents
    )


def trip_rollback(
    spark: SparkSession, data_dir: str, mistake: str = "20220406220745318"
) -> DataFrame:
    """Roll back the commit at ``mistake``, replay later commits and return the snapshot with recovered trips flagged."""
    trips_df = loading.rollback_commit(
        _create_table_with_history(spark, data_dir),
        TRIP_CHANGES.read(spark, data_dir),
        mistake,
    )
    return trips_df.select(
        *TRIP_KEY_COLUMNS, "ts", "driver", "rider", "fare", "recovered"
    )


def trip_history_cleanup(
    spark: SparkSession, data_dir: str, keep: int = 3
) -> DataFrame:
    """Expire all but the latest ``keep`` snapshots to reclaim storage, and return the retained trip versions."""
    table = _create_table_with_history(spark, data_dir, TRIP_TABLE)
    retained_df = with_commit_time(
        snapshots(table, expire_history(table, keep).retained, "snapshot")
    )
    return retained_df.groupBy(*TRIP_KEY_COLUMNS, "commit_time", "fare").agg(
        count("*").cast("int").alias("snapshots")
    )


def trip_stream_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trip changes into a replica in reverse order, restarting halfway through, and return its snapshot."""
    replay = Replay(
        "trip-replica", TRIP_CHANGES.read(spark, data_dir), arrival=-col("change_id")
    )
    replica = replay.table(loading.TRIP_REPLICA)
    replay.run(
        lambda changes_df, settings: start_upserts(changes_df, replica, settings)
    )
    return with_commit_time(history.to_snapshot(replica.snapshot()))


def _create_table(spark: SparkSession, spec: TableSpec) -> VersionedTable:
    return VersionedTable(spark, create_scratch_folder(spark, spec.name).path, spec)


def _create_table_with_history(
    spark: SparkSession, data_dir: str, spec: TableSpec = _APPENDED_TRIPS
) -> VersionedTable:
    table = _create_table(spark, spec)
    loading.apply_commits(table, TRIP_CHANGES.read(spark, data_dir))
    return table


def _create_live_trips_table(
    spark: SparkSession, data_dir: str, spec: TableSpec = TRIP_TABLE
) -> VersionedTable:
    table = _create_table(spark, spec)
    loading.import_live_trips(table, TRIP_CHANGES.read(spark, data_dir))
    return table
