"""Table maintenance: compaction, retention and recovery. Each change is a single atomic commit."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from curbside.functions.text import empty_to_null
from curbside.operators.joins import null_safe_join
from curbside.table import merge
from curbside.table.files import folder_instant
from curbside.table.instants import next_instant, shift_instant
from curbside.table.spec import DELETED, TableSpec
from curbside.table.timeline import Commit
from curbside.table.versioned import VersionedTable

COMPACT_FROM_FOLDERS = 32
"""Long-running writers compact a partition once it has this many folders, which bounds the merge-on-read cost."""

BUSY_SHARE = 2.0
"""In an active partition, a folder is rewritten only once the newer folders total this multiple of its size."""

QUIET_SHARE = 0.125
"""In an idle partition, a folder is rewritten once the newer folders total this fraction of its size."""

_QUIET_MILLIS = 6 * 3_600_000
_LAST_EXPIRY = "history_expired_at"


@dataclass(frozen=True)
class Cleanup:
    """The result of :func:`expire_history`.

    Attributes:
        retained: The versions that can still be read.
        removed: Unreferenced folders that were deleted.
        unneeded: Folders written by other runs that no version references. Their owner may delete them.
    """

    retained: list[Commit]
    removed: list[str]
    unneeded: list[str]


class RowCounts(NamedTuple):
    """A table's row count before and after a change."""

    before: int
    after: int

    def __str__(self) -> str:
        return f"{self.before} rows before, {self.after} after"


def delete_and_count(table: VersionedTable, keys_df: DataFrame) -> RowCounts:
    """Delete rows by key and partition in one commit, and return the table's row counts before and after."""
    count_before = table.snapshot().count()
    table.delete(keys_df)
    return RowCounts(count_before, table.snapshot().count())


def storage_report(table: VersionedTable) -> DataFrame:
    """Count each partition's ``stored_rows`` and ``live_rows``. The difference is what compaction would remove."""
    head = table.version()
    group_cols = [table.spec.partition] if table.spec.partition else []
    combined_df = (
        table.log(head)
        .select(*group_cols, lit(False).alias("is_live"))
        .union(table.read(head).select(*group_cols, lit(True)))
    )
    is_live = col("is_live")
    return combined_df.groupBy(*group_cols).agg(
        count_if(~is_live).alias("stored_rows"), count_if(is_live).alias("live_rows")
    )


def audit_delete_requests(
    live_df: DataFrame, requests_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Report the effect each distinct delete request would have on the live rows of a partitioned table.

    An unmatched delete is a silent no-op, so a request with a misspelt partition would leave its row in place.
    ``outcome`` is ``deletes``, ``other_partition`` (the key exists in a different partition) or ``unknown_key``.
    """
    partition_col = empty_to_null(col(spec.partition)).alias(spec.partition)
    request_counts_df = requests_df.groupBy(*spec.key, partition_col).agg(
        F.count("*").alias("requests")
    )
    identities_df = live_df.select(*spec.identity, lit("deletes").alias("_exact"))
    keys_df = (
        live_df.select(*spec.key)
        .distinct()
        .withColumn("_anywhere", lit("other_partition"))
    )
    joined_df = null_safe_join(
        null_safe_join(request_counts_df, identities_df, spec.identity, "left"),
        keys_df,
        spec.key,
        "left",
    )
    return joined_df.select(
        *request_counts_df.columns,
        coalesce("_exact", "_anywhere", lit("unknown_key")).alias("outcome"),
    )


def compact(table: VersionedTable, partitions: Collection[str] | None = None) -> Commit:
    """Rewrite partitions, by default those with multiple folders, into one folder each with one row per key.

    Row values and commit times are unchanged, so the result is published under the table's latest instant.
    """
    head = table.version()
    unmerged_labels = [
        label for label, folders in head.folders.items() if len(folders) > 1
    ]
    return _compact_newest_folders(
        table,
        head,
        dict.fromkeys(unmerged_labels if partitions is None else partitions, 0),
    )


def run_maintenance(table: VersionedTable) -> None:
    """Run any compaction and history expiry that is due. Long-running writers call this after each commit.

    A partition is compacted when it reaches :data:`COMPACT_FROM_FOLDERS`, and again when it becomes idle. Compaction
    is size-tiered: it starts at the oldest folder for which the newer ones total at least a fixed ratio of its size.
    A row is thus rewritten only as its folder grows by a fixed factor, limiting write amplification in long streams.

    If the table sets ``keep_versions``, older versions are expired each time that many further commits have been
    added.
    """
    head = table.version()
    idle_cutoff = shift_instant(head.instant, -_QUIET_MILLIS)
    skip_counts = {}
    for label, folders in head.folders.items():
        is_idle = folder_instant(folders[-1]) < idle_cutoff
        at_folder_limit = len(folders) >= COMPACT_FROM_FOLDERS
        if len(folders) > 1 and (is_idle or at_folder_limit):
            skip_count = count_folders_to_skip(
                [*map(table.files.size, folders)],
                QUIET_SHARE if is_idle else BUSY_SHARE,
            )
            if skip_count < len(folders) - 1 or at_folder_limit:
                skip_counts[label] = min(skip_count, len(folders) - 2)
    head = _compact_newest_folders(table, head, skip_counts)
    if (
        table.keep_versions
        and head.sequence - head.progress.get(_LAST_EXPIRY, 0) > table.keep_versions
    ):
        expire_history(table, table.keep_versions)


def drop_partitions(table: VersionedTable, labels: Collection[str]) -> Commit:
    """Drop whole partitions in a metadata-only commit. Earlier versions still contain them."""
    head = table.version()
    retained_folders = {
        label: head.folders[label]
        for label in sorted(head.folders.keys() - set(labels))
    }
    draft = replace(
        head,
        operation="drop_partitions",
        instant=next_instant(head.instant),
        folders=retained_folders,
    )
    return table.timeline.publish(draft, head)


def restore(table: VersionedTable, as_of: str) -> Commit:
    """Roll the table back to an instant. Later commits are removed from the history and can be reapplied."""
    head = table.version()
    draft = replace(
        table.version(as_of), operation="restore", oldest_readable=head.oldest_readable
    )
    return table.timeline.publish(draft, head)


def expire_history(table: VersionedTable, keep: int) -> Cleanup:
    """Expire all but the latest ``keep`` versions, and delete folders that are no longer referenced.

    Expired versions are made unreadable before anything is deleted, so a reader never sees a partial version. Only
    folders written by this process are deleted; the others are reported.
    """
    if keep < 1:
        raise ValueError("the newest version must be kept")
    head = table.version()
    history = table.timeline.history(newest=keep + 1)
    retained = history[-keep:]
    if len(retained) < len(history):
        progress = head.progress | {_LAST_EXPIRY: head.sequence}
        draft = replace(
            head,
            operation="expire_history",
            oldest_readable=retained[0].instant,
            progress=progress,
        )
        table.timeline.publish(draft, head)
    referenced_folders = set().union(*(commit.folders_of() for commit in retained))
    return Cleanup(retained, *table.files.sweep(referenced_folders))


def count_folders_to_skip(sizes: Sequence[int], share: float) -> int:
    """Count the oldest folders that are too large, relative to the newer ones combined, to be worth compacting."""
    newer_size = sum(sizes)
    for index, size in enumerate(sizes):
        newer_size -= size
        if newer_size >= share * size:
            return index
    return len(sizes)


def _compact_newest_folders(
    table: VersionedTable, head: Commit, skip_counts: Mapping[str, int]
) -> Commit:
    """Compact each given partition's folders into one, except for its oldest ``skip_counts[label]`` folders."""
    if not skip_counts:
        return head
    compacted_df = table.read(
        head, [label for label, count in skip_counts.items() if not count]
    ).withColumn(DELETED, lit(False))
    if newer_folders := [
        folder
        for label, count in skip_counts.items()
        if count
        for folder in head.folders[label][count:]
    ]:
        compacted_df = compacted_df.unionByName(
            merge.compact_log(
                table.files.scan(newer_folders, head.schema),
                table.spec,
                head.tombstones,
            )
        )
    folders = head.folders | {
        label: head.folders.get(label, [])[:count]
        for label, count in skip_counts.items()
    }
    folders |= {
        label: [*folders[label], folder]
        for label, folder in table.files.write(compacted_df, head.instant).items()
    }
    draft = replace(
        head,
        operation="compact",
        folders={label: paths for label, paths in folders.items() if paths},
        tombstones=head.tombstones
        and any(skip_counts.get(label, 1) for label in head.folders),
    )
    return table.timeline.publish(draft, head)
