"""Jobs that write the trip table, which is keyed by ``uuid`` and partitioned by location."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.types import StructField, StructType

from curbside.functions.records import cast_variant
from curbside.functions.text import empty_to_null
from curbside.operators.joins import null_safe_join
from curbside.session import run_concurrently
from curbside.sources.datasets import TRIP_FIELDS
from curbside.sources.json_members import (
    FIELD,
    member_as,
    infer_new_columns,
    with_json_members,
)
from curbside.sources.parsing import with_json_object
from curbside.table import (
    COMMIT_TIME,
    DELETED,
    Commit,
    Precedence,
    Storage,
    TableSpec,
    VersionedTable,
    parse_instant,
)
from curbside.table.instants import EPOCH, shift_instant
from curbside.table.maintenance import delete_and_count, restore
from curbside.trips.history import CHANGE_ORDER, TRIP_KEY_COLUMNS, get_live_trips
from curbside.workspace import drop_materialized, materialize

TRIP_TABLE = TableSpec("trips", key=("uuid",), order=("ts",), partition="partitionpath")

TRIP_REPLICA = replace(
    TRIP_TABLE,
    name="trip_replica",
    order=CHANGE_ORDER,
    storage=Storage.MERGE_ON_READ,
    precedence=Precedence.EVENT,
)
"""A replica that accepts out-of-order changes. It retains each trip's latest change, including deletes, so that a
late-arriving older upsert cannot restore a deleted trip. :func:`curbside.trips.history.to_snapshot` converts its rows
to live trips."""


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse trip fields from JSON lines. Missing or wrongly typed fields become null, and unknown fields are ignored.

    ``reason`` is ``not_an_object`` or ``missing_key`` for rejected lines. Only rejected lines retain their raw text.
    """
    parsed = with_json_object(lines, col("line_text"), TRIP_FIELDS, "variant")
    trip = col("object")
    typed = parsed.withColumns(
        {
            name: cast_variant(trip[name], type_name)
            for name, type_name in TRIP_FIELDS.items()
        }
    )
    reason = when(trip.isNull(), "not_an_object").when(
        empty_to_null(col("uuid")).isNull(), "missing_key"
    )
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    return (
        typed.withColumn("reason", reason)
        .withColumn("line_text", rejected_text)
        .drop("object")
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine schema."""
    return parsed.filter("reason is not null").drop(*TRIP_FIELDS)


def load_json(
    lines: DataFrame,
    table_name: str,
    table_path: str,
    instant: str | None = None,
    overwrite: bool = False,
) -> VersionedTable:
    """Upsert JSON lines into the trip table in one commit, creating it if needed. Rejected lines are quarantined.

    With ``overwrite``, the batch replaces the table's entire contents. Fields outside the trip schema are ignored.
    """
    table = VersionedTable(
        lines.sparkSession, table_path, replace(TRIP_TABLE, name=table_name)
    )
    write = table.overwrite if overwrite else table.upsert
    head = None if overwrite else table.timeline.head()
    null_columns = (
        [
            lit(None).cast(c.dataType).alias(c.name)
            for c in get_added_columns(head.schema)
        ]
        if head
        else []
    )
    parsed = materialize(parse_trip_lines(lines), "parsed-trips")
    trips = parsed.filter("reason is null").select(
        *TRIP_FIELDS, *null_columns, "line_no"
    )
    quarantine = partial(table.quarantine("json_lines").add, get_rejected_lines(parsed))
    run_concurrently(
        table.spark, [quarantine, partial(write, trips, instant, tiebreak=["line_no"])]
    )
    drop_materialized(parsed)
    return table


def load_evolving_json(
    table: VersionedTable, lines: DataFrame, instant: str | None = None
) -> Commit:
    """Upsert JSON lines like :func:`load_json`, evolving the schema with a typed column for each new field.

    Types are inferred from all valid lines. The schema change and the rows are written in one commit, and new columns
    are null in existing rows. Columns added by earlier batches keep their types, and incompatible values become null.
    """
    schema = table.version().schema
    added_columns = get_added_columns(schema)
    parsed = materialize(
        parse_trip_lines(with_json_members(lines, col("line_text"), TRIP_FIELDS)),
        "parsed-trips",
    )
    valid_lines = parsed.filter("reason is null")
    added_columns += infer_new_columns(
        valid_lines,
        [c.metadata[FIELD] for c in added_columns],
        [*schema.names, "line_no"],
    )
    table.quarantine("json_lines").add(get_rejected_lines(parsed.drop("members")))
    trips = valid_lines.select(*TRIP_FIELDS, *map(member_as, added_columns), "line_no")
    commit = table.upsert(trips, instant, tiebreak=["line_no"], add_columns=True)
    drop_materialized(parsed)
    return commit


def get_added_columns(schema: StructType) -> list[StructField]:
    """Return the columns added to a trip table by schema evolution."""
    return [column for column in schema if FIELD in column.metadata]


def apply_commits(
    table: VersionedTable, changes: DataFrame, stop_after: int | None = None
) -> Commit:
    """Replay a change log, creating one commit for each ``commit_time`` not yet applied to the table."""
    return table.replay(_to_table_changes(changes), ["change_id"], stop_after)


def import_live_trips(table: VersionedTable, changes: DataFrame) -> Commit:
    """Bulk load the final state of a change log in one write, without history. Rows keep their commit times."""
    latest = changes.select("commit_time").orderBy(desc("commit_time")).first()
    return table.adopt(get_live_trips(changes), latest.commit_time if latest else EPOCH)


def reload_from(table: VersionedTable, changes: DataFrame, instant: str) -> Commit:
    """Overwrite the table with one commit of a change log, then apply the commits that follow it."""
    initial_changes = changes.filter(col("commit_time") == parse_instant(instant))
    table.overwrite(_to_table_changes(initial_changes), instant, ["change_id"])
    return apply_commits(table, changes)


def rollback_commit(
    table: VersionedTable, changes: DataFrame, instant: str
) -> DataFrame:
    """Roll back a commit by restoring the preceding version and replaying later commits from the log.

    Returns:
        The resulting snapshot, with ``recovered`` true for trips that were absent before the rollback.
    """
    previous_keys = table.snapshot().select(
        *TRIP_KEY_COLUMNS, lit(False).alias("recovered")
    )
    restore(table, shift_instant(instant, -1))
    apply_commits(table, changes.filter(col("commit_time") > parse_instant(instant)))
    return null_safe_join(
        table.snapshot(), previous_keys, TRIP_KEY_COLUMNS, "left"
    ).fillna({"recovered": True})


def delete_first_trips(
    spark: SparkSession, table_name: str, table_path: str, count: int = 2
) -> DataFrame:
    """Delete the first trips in key order as a smoke test, and return them with the row counts before and after."""
    table = VersionedTable(spark, table_path)
    if table.spec.name != table_name:
        raise ValueError(
            f"the table at {table_path} is {table.spec.name}, not {table_name}"
        )
    delete_keys = materialize(
        table.snapshot()
        .select(*TRIP_KEY_COLUMNS)
        .orderBy(*TRIP_KEY_COLUMNS)
        .limit(count),
        "deleted-trips",
    )
    before, after = delete_and_count(table, delete_keys)
    return delete_keys.withColumns(
        {
            "rows_before": lit(before).cast("bigint"),
            "rows_after": lit(after).cast("bigint"),
        }
    )


def _to_table_changes(changes: DataFrame) -> DataFrame:
    is_deleted = (col("operation") == "delete").alias(DELETED)
    return changes.select(
        *TRIP_FIELDS, "change_id", col("commit_time").alias(COMMIT_TIME), is_deleted
    )
