"""Per-driver trip counts and earnings, maintained incrementally from the trip table's changes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbside.functions.numbers import cents
from curbside.table import (
    COMMIT_TIME,
    DELETED,
    HistoryUnavailableError,
    Storage,
    TableSpec,
    VersionedTable,
    merge,
)
from curbside.table.changes import SIGN, signed_changes, read_log_for_keys
from curbside.table.instants import EPOCH
from curbside.table.maintenance import run_maintenance
from curbside.table.versioned import COMMITS_PER_PASS
from curbside.workspace import materialize

DRIVER_TOTALS = TableSpec(
    "driver_totals", key=("driver",), storage=Storage.MERGE_ON_READ, nullable_key=True
)


def refresh_driver_totals(
    trips: VersionedTable, totals: VersionedTable, stop_after: int | None = None
) -> None:
    """Refresh the totals by adding the trips each new commit wrote and retracting those it replaced or deleted.

    The totals are committed at the same instants as the trip commits. Their latest instant therefore serves as the
    checkpoint, and the two tables are consistent as of any instant. If the trips are restored to an earlier instant,
    the totals must be restored to the same one.
    """
    head = totals.timeline.head()
    checkpoint = head.instant if head and head.instant != EPOCH else None
    if checkpoint is not None and trips.version(checkpoint).instant != checkpoint:
        raise HistoryUnavailableError(
            f"the totals count the commit {checkpoint}, which the trips no longer have"
        )
    remaining = math.inf if stop_after is None else stop_after
    while commits := trips.timeline.history(
        after=checkpoint, oldest=min(COMMITS_PER_PASS, remaining)
    ):
        totals.replay(
            compute_updated_totals(signed_changes(trips, checkpoint, commits), totals)
        )
        run_maintenance(totals)
        checkpoint = commits[-1].instant
        remaining = remaining - len(commits)


def compute_updated_totals(changes: DataFrame, totals: VersionedTable) -> DataFrame:
    """Return the running totals per commit, only for drivers affected by the signed changes."""
    fare_delta = F.sum(cents(col("fare")) * col(SIGN)).alias("fare_cents")
    deltas = changes.groupBy("driver", COMMIT_TIME).agg(
        F.sum(SIGN).alias("trips"), fare_delta
    )
    if head := totals.timeline.head():
        deltas = materialize(deltas, "driver-changes")
        current_totals = merge.get_latest_changes(
            read_log_for_keys(totals, head, deltas), totals.spec
        )
        deltas = current_totals.filter(~col(DELETED)).drop(DELETED).unionByName(deltas)
    driver_window = Window.partitionBy("driver").orderBy(COMMIT_TIME)
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(driver_window) for name in ("trips", "fare_cents")}
    )
    return running_totals.withColumn(DELETED, col("trips") == 0)
