"""Query plans for table reads, designed to minimize shuffling of stored rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbside.operators.joins import null_safe_join
from curbside.table import merge
from curbside.table.files import DataFiles
from curbside.table.keys import estimate_key_size
from curbside.table.spec import DELETED, Precedence
from curbside.table.timeline import Commit

CHEAP_SHUFFLE_BYTES = 256 * 2**20
"""Base data up to this size is merged with a shuffle, without considering a broadcast join."""


def live_rows(
    files: DataFiles, commit: Commit, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read the live rows of a version. A partition with one folder is already merged and only needs a scan."""
    labels = (
        commit.folders.keys()
        if partitions is None
        else commit.folders.keys() & set(partitions)
    )
    unmerged_labels = {label for label in labels if len(commit.folders[label]) > 1}
    df = files.scan(commit.folders_of(labels - unmerged_labels), commit.schema)
    if unmerged_labels:
        df = df.unionByName(_read_merged_partitions(files, commit, unmerged_labels))
    return (df.filter(~col(DELETED)) if commit.tombstones else df).drop(DELETED)


def _read_merged_partitions(
    files: DataFiles, commit: Commit, labels: set[str]
) -> DataFrame:
    """Read and merge the folders of the given partitions.

    After a load or compaction, a partition is one large base folder followed by small deltas. Broadcasting the
    delta keys avoids shuffling the unchanged base rows.
    """
    spec = commit.spec
    folders = commit.folders_of(labels)
    base_folders = {commit.folders[label][0] for label in labels}
    if files.exceed(base_folders, CHEAP_SHUFFLE_BYTES):
        log_df = files.scan(folders - base_folders, commit.schema)
        if (keys_df := estimate_key_size(log_df, spec).broadcast) is not None:
            base_df = files.scan(base_folders, commit.schema)
            if spec.precedence is Precedence.EVENT:
                log_df = log_df.unionByName(
                    null_safe_join(base_df, keys_df, spec.identity, "semi")
                )
            return null_safe_join(base_df, keys_df, spec.identity, "anti").unionByName(
                merge.get_latest_changes(log_df, spec, commit.tombstones)
            )
    return merge.get_latest_changes(
        files.scan(folders, commit.schema), spec, commit.tombstones
    )
