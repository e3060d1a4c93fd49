"""Snapshots, version history and commit statistics derived solely from the trip change log.

A trip is keyed by ``uuid`` and ``partitionpath``. Within a commit, the change with the greatest ``ts`` takes
precedence, with ties broken by the greatest ``change_id``. Later commits override earlier ones regardless of ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from curbside.functions.text import empty_to_null
from curbside.operators.latest import latest_per_key
from curbside.sources.datasets import TRIP_FIELDS
from curbside.table import COMMIT_TIME

TRIP_KEY_COLUMNS = ("uuid", "partitionpath")
INTRA_COMMIT_ORDER = ("ts", "change_id")
CHANGE_ORDER = ("commit_time", *INTRA_COMMIT_ORDER)


def normalize_partition_paths(changes: DataFrame) -> DataFrame:
    """Treat an empty ``partitionpath`` as null, as the trip table does."""
    return changes.withColumn("partitionpath", empty_to_null(col("partitionpath")))


def to_snapshot(latest_changes: DataFrame) -> DataFrame:
    """Convert each trip's latest change to the table snapshot schema, excluding deleted trips."""
    return latest_changes.filter("operation != 'delete'").select(
        *TRIP_FIELDS, col("commit_time").alias(COMMIT_TIME)
    )


def get_live_trips(changes: DataFrame) -> DataFrame:
    """Return the trips that are live after all changes."""
    return to_snapshot(
        latest_per_key(
            normalize_partition_paths(changes), TRIP_KEY_COLUMNS, CHANGE_ORDER
        )
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Return every stored version of each trip, with its validity interval and the operation that ended it."""
    deduplicated = latest_per_key(
        normalize_partition_paths(changes),
        [*TRIP_KEY_COLUMNS, "commit_time"],
        INTRA_COMMIT_ORDER,
    )
    trip_window = _trip_commit_window()
    is_upsert = col("operation") == "upsert"
    versions = deduplicated.select(
        *TRIP_KEY_COLUMNS,
        count_if(is_upsert).over(trip_window).cast("int").alias("version"),
        col("commit_time").alias("valid_from"),
        lead("commit_time").over(trip_window).alias("valid_to"),
        lead("operation").over(trip_window).alias("ended_by"),
        "ts",
        "fare",
        "operation",
    )
    return versions.filter(is_upsert).drop("operation")


def find_stale_writes(changes: DataFrame) -> DataFrame:
    """Return updates that overwrote a trip with an older or null ``ts``. Event precedence would reject them."""
    deduplicated = latest_per_key(
        normalize_partition_paths(changes),
        [*TRIP_KEY_COLUMNS, "commit_time"],
        INTRA_COMMIT_ORDER,
    )
    upserted_ts = when(col("operation") == "upsert", col("ts"))
    replacements = deduplicated.select(
        *TRIP_KEY_COLUMNS,
        "commit_time",
        lag("commit_time").over(_trip_commit_window()).alias("replaced_commit_time"),
        upserted_ts.alias("ts"),
        lag(upserted_ts).over(_trip_commit_window()).alias("replaced_ts"),
        "operation",
    )
    is_stale = coalesce(col("ts") < col("replaced_ts"), isnotnull("replaced_ts"))
    return replacements.filter((col("operation") == "upsert") & is_stale).drop(
        "operation"
    )


def compute_commit_stats(changes: DataFrame) -> DataFrame:
    """Count each commit's input rows by outcome, and compute the table's row count after the commit."""
    trip_states = (
        normalize_partition_paths(changes)
        .groupBy(*TRIP_KEY_COLUMNS, "commit_time")
        .agg(
            count("*").alias("received"),
            max_by(col("operation") == "upsert", struct(*INTRA_COMMIT_ORDER)).alias(
                "is_live"
            ),
        )
        .withColumn(
            "was_live", lag("is_live", default=False).over(_trip_commit_window())
        )
    )
    is_live = col("is_live")
    was_live = col("was_live")
    commit_stats = trip_states.groupBy("commit_time").agg(
        F.sum("received").alias("received"),
        F.sum(col("received") - 1).alias("merged_away"),
        count_if(is_live & ~was_live).alias("inserted"),
        count_if(is_live & was_live).alias("updated"),
        count_if(~is_live & was_live).alias("deleted"),
        count_if(~is_live & ~was_live).alias("missed"),
    )
    # An unpartitioned window is safe here because there is only one row per commit.
    net_inserts = F.sum(col("inserted") - col("deleted"))
    return commit_stats.withColumn(
        "rows_after", net_inserts.over(Window.orderBy("commit_time"))
    )


def _trip_commit_window():
    """Return a per-trip window ordered by commit time. Assumes at most one row per trip and commit."""
    return Window.partitionBy(*TRIP_KEY_COLUMNS).orderBy("commit_time")
