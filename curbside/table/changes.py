"""Incremental reads and change data capture (CDC) for a table's downstream consumers."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnull,
    lead,
    lit,
    stack,
    struct,
    when,
)

from curbside.operators.frames import union_all
from curbside.operators.joins import null_safe_join
from curbside.operators.latest import top_n_with_position
from curbside.table import merge
from curbside.table.instants import EPOCH
from curbside.table.keys import estimate_key_size
from curbside.table.merge import VALID_TO
from curbside.table.spec import COMMIT_TIME, DELETED
from curbside.table.timeline import Commit
from curbside.table.versioned import VersionedTable

LOOKBACK_COMMITS = 50
"""Default number of recent commits in the lookback window of an incremental pull."""

SIGN = "_sign"
"""Column that is 1 for an added row and -1 for a retracted row."""


def list_recent_commits(
    snapshot: DataFrame, lookback: int = LOOKBACK_COMMITS
) -> DataFrame:
    """List the latest commits that still have live rows, flagging the oldest of them with ``is_begin``."""
    row_counts = snapshot.groupBy(col(COMMIT_TIME).alias("commit_time")).agg(
        count("*").alias("live_rows")
    )
    recent_commits = top_n_with_position(row_counts, [desc("commit_time")], lookback)
    is_oldest = lead("position").over(Window.orderBy("position")).isNull()
    return recent_commits.select(
        "commit_time", "position", "live_rows", is_oldest.alias("is_begin")
    )


def get_lookback_start(snapshot: DataFrame, lookback: int = LOOKBACK_COMMITS) -> str:
    """Return the start instant for an incremental pull: the oldest commit in the lookback window."""
    oldest_commit = list_recent_commits(snapshot, lookback).filter("is_begin").first()
    return oldest_commit.commit_time if oldest_commit else EPOCH


def pull_recent(table: VersionedTable, lookback: int = LOOKBACK_COMMITS) -> DataFrame:
    """Read the live rows written after the oldest commit in the lookback window.

    That commit is excluded, so the result is empty if all rows belong to a single commit.
    """
    latest_commit = table.version()
    return table.since(
        get_lookback_start(table.read(latest_commit), lookback), latest_commit.instant
    )


def get_latest_rows(
    table: VersionedTable, as_of: str | None = None, num_rows: int = 5
) -> DataFrame:
    """Return the most recently written rows of a version, ordered by commit time descending and then by key."""
    return (
        table.snapshot(as_of)
        .orderBy(desc(COMMIT_TIME), *table.spec.identity)
        .limit(num_rows)
    )


def preview(table: VersionedTable, as_of: str | None = None, num_rows: int = 5) -> None:
    """Print the schema and the most recently written rows of a version."""
    rows = get_latest_rows(table, as_of, num_rows)
    rows.printSchema()
    rows.show(num_rows, truncate=False)


def snapshots(
    table: VersionedTable,
    commits: list[Commit],
    column: str,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Union the snapshots of ``commits`` (given oldest first), with each snapshot's instant in ``column``.

    Append-only commit sequences share a single scan and merge. All snapshots use the last commit's schema.
    """
    commits = _with_latest_schema(commits)
    if len(commits) == 1 or not _is_append_only(commits):
        return union_all(
            table.read(commit, partitions).withColumn(column, lit(commit.instant))
            for commit in commits
        )
    valid_at = array(
        *(when(merge.is_valid_at(commit.instant), commit.instant) for commit in commits)
    )
    rows = merge.with_validity_intervals(
        table.log(commits[-1], partitions), table.spec
    ).withColumn(column, explode(valid_at))
    return rows.dropna(subset=column).drop(DELETED, VALID_TO)


def change_feed(
    table: VersionedTable,
    start_instant: str,
    end_instant: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the net changes between two versions, reading only the partitions that differ.

    The result has the key columns (``spec.identity``), ``change`` (insert, update or delete), and the structs ``old``
    and ``new``. Each holds the row (or the selected ``columns``) and its commit time, or null if the row is not live.
    """
    old = table.version(start_instant)
    new = table.version(end_instant)
    key_columns = table.spec.identity
    values = struct(
        *(name for name in columns or new.schema.names if name not in key_columns),
        COMMIT_TIME,
    )

    def get_row_at(commit: Commit) -> Column:
        return first(when(col("_as_of") == commit.instant, values), ignorenulls=True)

    snapshot_rows = snapshots(
        table, [old, new], "_as_of", new.differing_partitions(old)
    )
    row_pairs = snapshot_rows.groupBy(*key_columns).agg(
        get_row_at(old).alias("old"), get_row_at(new).alias("new")
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(col(f"old.{COMMIT_TIME}") != col(f"new.{COMMIT_TIME}"), "update")
    )
    return row_pairs.select(
        *key_columns, change_type.alias("change"), "old", "new"
    ).dropna(subset="change")


def signed_changes(
    table: VersionedTable, start_instant: str | None, commits: list[Commit]
) -> DataFrame:
    """Return the rows added and retracted by ``commits``, the versions that follow ``start_instant``.

    Each row has the table's columns, ``SIGN``, and the ``COMMIT_TIME`` of the change. An update is a retraction plus
    an addition, so sums and counts can be maintained incrementally from these deltas. Without ``start_instant``,
    the changes are relative to an empty table.
    """
    base = (
        table.version(start_instant)
        if start_instant
        else Commit(0, EPOCH, "empty", table.spec, commits[0].schema)
    )
    base, *commits = _with_latest_schema([base, *commits])
    if _is_append_only([base, *commits]):
        return _signed_changes_from_log(table, base, commits)
    return union_all(
        _signed_changes_from_snapshots(table, *pair)
        for pair in pairwise([base, *commits])
    )


def read_log_for_keys(
    table: VersionedTable, commit: Commit, keys: DataFrame
) -> DataFrame:
    """Read the unmerged change log for the given keys, scanning only their partitions.

    If their estimated size is small enough, the keys are broadcast to avoid shuffling the stored rows.
    """
    if not commit.folders:
        return table.log(commit)
    partitions, broadcast_keys = estimate_key_size(keys, table.spec)
    join_keys = (
        keys.select(*table.spec.identity) if broadcast_keys is None else broadcast_keys
    )
    return null_safe_join(
        table.log(commit, partitions), join_keys, table.spec.identity, "semi"
    )


def _with_latest_schema(commits: list[Commit]) -> list[Commit]:
    """Apply the last commit's schema to all commits, so columns added later read as null in earlier versions."""
    return [replace(commit, schema=commits[-1].schema) for commit in commits]


def _is_append_only(commits: list[Commit]) -> bool:
    return all(
        before.folders_of() <= after.folders_of() for before, after in pairwise(commits)
    )


def _signed_changes_from_log(
    table: VersionedTable, base: Commit, commits: list[Commit]
) -> DataFrame:
    """Compute signed changes by merging the appended log records with existing records for the affected keys only."""
    spec, last_commit = table.spec, commits[-1]
    log = table.files.scan(last_commit.folders_of() - base.folders_of(), base.schema)
    row_versions = merge.with_validity_intervals(
        read_log_for_keys(table, base, log).unionByName(log), spec
    )

    def effective_at(column: str) -> Column:
        """Return a change's effective instant. Older changes in an adopted or compacted version take its instant."""
        return when(
            col(column) > base.instant, greatest(column, lit(commits[0].instant))
        )

    deltas = stack(
        lit(2), effective_at(COMMIT_TIME), lit(1), effective_at(VALID_TO), lit(-1)
    ).alias(COMMIT_TIME, SIGN)
    return row_versions.select(*base.schema.names, deltas).dropna(subset=COMMIT_TIME)


def _signed_changes_from_snapshots(
    table: VersionedTable, before: Commit, after: Commit
) -> DataFrame:
    """Compute signed changes by diffing the partitions that a commit rewrote or dropped. Unchanged rows cancel out."""
    partitions = after.differing_partitions(before)
    dfs = [
        table.read(commit, partitions).withColumn(SIGN, lit(sign))
        for commit, sign in ((before, -1), (after, 1))
    ]
    net_changes = (
        union_all(dfs)
        .groupBy(*after.schema.names, COMMIT_TIME)
        .agg(F.sum(SIGN).cast("int").alias(SIGN))
    )
    return net_changes.filter(col(SIGN) != 0).withColumn(
        COMMIT_TIME, lit(after.instant)
    )
