"""Spark jobs that implement table writes. Each writes new data folders and returns the commits to publish.

*Changes* are incoming rows with a ``DELETED`` flag and may contain duplicate keys. For *logs* see
:mod:`curbside.table.merge`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from curbside.operators.joins import null_safe_join
from curbside.table import merge
from curbside.table.files import LABEL, DataFiles, partition_label
from curbside.table.keys import estimate_key_size
from curbside.table.merge import VALID_TO
from curbside.table.spec import COMMIT_TIME, DELETED, Precedence, TableSpec
from curbside.table.timeline import Commit


def load(files: DataFiles, base: Commit, log: DataFrame, instant: str) -> Commit:
    """Write a deduplicated log (one row per identity) as the full contents of a new table version."""
    written = files.write(log.filter(~col(DELETED)), instant)
    return _replace_partitions(
        replace(base, tombstones=False), instant, set(base.folders), written
    )


def append(
    files: DataFiles, base: Commit, log: DataFrame, has_deletes: bool
) -> list[Commit]:
    """Append each commit in a log as new folders, without reading existing data."""
    written = files.write_versions(log, array(COMMIT_TIME))
    commits = [replace(base, tombstones=base.tombstones or has_deletes)]
    for instant in sorted(written):
        previous_folders = commits[-1].folders
        updated_folders = {
            label: [*previous_folders.get(label, []), folder]
            for label, folder in written[instant].items()
        }
        commits.append(
            replace(
                commits[-1], instant=instant, folders=previous_folders | updated_folders
            )
        )
    return commits[1:]


def rewrite_partitions(
    files: DataFiles,
    base: Commit,
    log: DataFrame,
    affected_partitions: Mapping[str, set[str]],
) -> list[Commit]:
    """Rewrite each affected partition once per commit that modifies it, in a single pass over the log."""
    existing_df = files.scan(
        base.folders_of(set().union(*affected_partitions.values())), base.schema
    )
    target_instants = [
        when(col(LABEL).isin(sorted(labels)) & merge.is_valid_at(instant), instant)
        for instant, labels in affected_partitions.items()
    ]
    versions = merge.with_validity_intervals(existing_df.unionByName(log), base.spec)
    written = files.write_versions(versions, array(*target_instants), drop=[VALID_TO])
    commits = [base]
    for instant, labels in affected_partitions.items():
        commits.append(
            _replace_partitions(commits[-1], instant, labels, written.get(instant, {}))
        )
    return commits[1:]


def merge_commit(
    files: DataFiles,
    base: Commit,
    changes: DataFrame,
    instant: str,
    tiebreak: Sequence[str],
) -> Commit:
    """Merge a single commit's changes by rewriting the affected partitions.

    Most commits are small relative to the partitions they affect, so their keys are broadcast and the existing rows
    are filtered and copied without a shuffle. Existing rows are shuffled only for a large commit, or under event
    precedence, where they may take priority over the incoming changes.
    """
    spec = base.spec
    log = merge.deduplicate_changes(changes, spec, tiebreak).withColumn(
        COMMIT_TIME, lit(instant)
    )
    labels, keys = estimate_key_size(changes, spec)
    if keys is None or spec.precedence is Precedence.EVENT:
        return rewrite_partitions(files, base, log, {instant: labels})[0]
    unchanged_df = null_safe_join(
        files.scan(base.folders_of(labels), base.schema), keys, spec.identity, "anti"
    )
    return _replace_partitions(
        base,
        instant,
        labels,
        files.write(log.filter(~col(DELETED)), instant, unchanged_df),
    )


def get_affected_partitions(changes: DataFrame, spec: TableSpec) -> dict[str, set[str]]:
    """Return the partitions affected by each commit, oldest first. Collects one row per folder to be written."""
    affected_partitions: dict[str, set[str]] = {}
    for instant, label in sorted(
        changes.select(COMMIT_TIME, partition_label(spec)).distinct().collect()
    ):
        affected_partitions.setdefault(instant, set()).add(label)
    return affected_partitions


def _replace_partitions(
    base: Commit, instant: str, replaced_labels: set[str], written: Mapping[str, str]
) -> Commit:
    """Replace partitions with their rewritten folders. A partition left empty has no new folder and is dropped."""
    unchanged = {
        label: folders
        for label, folders in base.folders.items()
        if label not in replaced_labels
    }
    return replace(
        base,
        instant=instant,
        folders=unchanged | {label: [folder] for label, folder in written.items()},
    )
