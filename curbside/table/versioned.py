"""Versioned table API: upsert, delete, overwrite and replay; snapshot, time travel and incremental reads."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StringType, StructType

from curbside.functions.text import empty_to_null
from curbside.operators.frames import local_frame
from curbside.sources.batches import BatchFolder
from curbside.storage import Folder
from curbside.table import merge, reads, writes
from curbside.table.catalog import CatalogViews
from curbside.table.files import DataFiles, folder_instant, is_digest, partition_label
from curbside.table.instants import EPOCH, next_instant, parse_instant
from curbside.table.spec import COMMIT_TIME, DELETED, Precedence, Storage, TableSpec
from curbside.table.timeline import Commit, Timeline

COMMITS_PER_PASS = 16
"""Number of copy-on-write commits :meth:`VersionedTable.replay` computes per pass. A crash loses at most one pass."""

_SchemaEvolutionRule = Callable[[StructType, StructType], StructType]


class VersionedTable:
    """A keyed table at ``path``. Pass ``spec`` to create it on the first write; omit it to open an existing table.

    Every write is a single atomic commit. The table supports one writer at a time and any number of readers. A
    DataFrame read from the table stays pinned to that version, regardless of later commits.

    A copy-on-write merge reads its input more than once, so the input must be deterministic, and is worth caching
    if it is expensive to compute.

    With ``keep_versions``, a stream writing through this instance periodically expires older versions; see
    :func:`curbside.table.maintenance.run_maintenance`. By default all versions are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec | None = None,
        keep_versions: int | None = None,
    ) -> None:
        root = Folder(spark, path)
        self.spark = spark
        self.path = root.path
        self.keep_versions = keep_versions
        self.timeline = Timeline(
            Folder(spark, root / "_commits"), lambda commit: self._names.refresh(commit)
        )
        head = self.timeline.head()
        if head is None and spec is None:
            raise FileNotFoundError(f"there is no table at {path}")
        if head is not None and spec not in (None, head.spec):
            raise ValueError(
                f"the table at {path} is defined as {head.spec}, not as {spec}"
            )
        self.spec = spec or head.spec
        self.files = DataFiles(Folder(spark, root / "data"), self.spec)
        self._names = CatalogViews(Folder(spark, root / "_names"), self.files)

    def quarantine(self, kind: str) -> BatchFolder:
        """Return the folder under the table path where loaders store the given kind of rejected input."""
        return BatchFolder(self.spark, f"{self.path}/quarantine/{kind}")

    def version(self, as_of: str | None = None) -> Commit:
        """Return the latest commit, optionally as of an instant; an empty version if that precedes the first commit."""
        head = self.timeline.head()
        if head is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        if as_of is None:
            return head
        instant = parse_instant(as_of)
        return self.timeline.at(instant) or Commit(
            0, instant, "empty", self.spec, head.schema
        )

    def progress(self, name: str) -> int | None:
        """Return the last checkpoint value that a writer committed under ``name``."""
        head = self.timeline.head()
        return head.progress.get(name) if head else None

    def partitions(self, predicate: Column) -> list[str]:
        """List the labels of the current partitions that match a predicate on the partition column.

        The predicate is evaluated against the labels in the commit file. Data is read only for partitions whose label
        is a digest, and then only the partition value.
        """
        head = self.version()
        partition_col = self.spec.partition
        plain_values = [
            (label or None,) for label in head.folders if not is_digest(label)
        ]
        digest_folders = [
            folders[0] for label, folders in head.folders.items() if is_digest(label)
        ]
        values_df = (
            self.files.scan(digest_folders, head.schema)
            .select(partition_col)
            .distinct()
        )
        matched_df = values_df.union(
            local_frame(self.spark, plain_values, "text string")
        ).filter(predicate)
        return [
            label
            for (label,) in matched_df.select(partition_label(self.spec)).collect()
        ]

    def snapshot(
        self, as_of: str | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the live rows with their ``COMMIT_TIME``, optionally as of an instant or for specific partitions."""
        return self.read(self.version(as_of), partitions)

    def since(self, begin: str, end: str | None = None) -> DataFrame:
        """Read the rows written strictly after ``begin`` that are live at ``end`` (by default, now).

        Skips partitions with no later writes, and earlier changes that cannot affect the result.
        """
        begin = parse_instant(begin)
        commit = self.version(end)
        folders = {}
        for label, partition_folders in commit.folders.items():
            if newer_folders := [
                folder for folder in partition_folders if folder_instant(folder) > begin
            ]:
                folders[label] = (
                    newer_folders
                    if self.spec.precedence is Precedence.COMMIT
                    else partition_folders
                )
        return self.read(replace(commit, folders=folders)).filter(
            col(COMMIT_TIME) > begin
        )

    def read(
        self, commit: Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the live rows of a given version, optionally for specific partitions."""
        return reads.live_rows(self.files, commit, partitions)

    def log(
        self, commit: Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version's stored rows unmerged, including superseded rows and tombstones marked by ``DELETED``."""
        return self.files.scan(commit.folders_of(partitions), commit.schema)

    def register(self, name: str | None = None, as_of: str | None = None) -> str:
        """Register a snapshot as a temporary view, named after the table by default, and return the view name."""
        name = name or self.spec.name
        self.snapshot(as_of).createOrReplaceTempView(name)
        return name

    def publish_as(self, name: str) -> str:
        """Publish the table as a persistent catalog view, such as ``fleet.rides``, that is refreshed on every commit.

        Any session using that catalog can then query it without this package. Publishing is idempotent.
        """
        self._names.add(name, self.version())
        return name

    def upsert(
        self,
        df: DataFrame,
        instant: str | None = None,
        tiebreak: Sequence[str] = (),
        progress: Mapping[str, int] | None = None,
        add_columns: bool = False,
    ) -> Commit:
        """Insert new keys and update existing ones. Other rows keep their values and their commit time.

        Args:
            df: Rows matching the table schema. May include deletions, flagged by a boolean ``DELETED`` column.
            instant: The commit instant, which must be later than the previous one. Defaults to the current time.
            tiebreak: Extra columns, not stored, that break ties between rows with the same key.
            progress: Checkpoint values to commit atomically with the rows; see :meth:`progress`.
            add_columns: Add new columns to the table schema in the same commit. Existing rows are not rewritten, and
                read as null in those columns.
        """
        return self._commit(
            "upsert", df, instant, tiebreak, progress or {}, add_columns
        )

    def delete(self, keys_df: DataFrame, instant: str | None = None) -> Commit:
        """Delete rows by key and partition. Unmatched or duplicate requests have no effect."""
        identity_cols = self.spec.identity
        if not self.spec.nullable_key:
            keys_df = keys_df.dropna(subset=list(self.spec.key))
        columns = [
            (
                col(field.name)
                if field.name in identity_cols
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in self.version().schema
        ]
        return self._commit(
            "delete",
            keys_df.select(*columns, lit(True).alias(DELETED)),
            instant,
            (),
            {},
        )

    def overwrite(
        self,
        df: DataFrame,
        instant: str | None = None,
        tiebreak: Sequence[str] = (),
        progress: Mapping[str, int] | None = None,
    ) -> Commit:
        """Replace the table's data and schema with ``df``, deduplicated by key.

        Earlier versions become unreadable.
        """
        base, changes_df = self._prepare(
            df.drop(COMMIT_TIME), tiebreak, lambda _, given: given
        )
        instant = _resolve_next_instant(base, instant)
        return self._replace_all(
            "overwrite",
            base,
            self._winners(changes_df, instant, tiebreak),
            instant,
            progress,
        )

    def adopt(self, snapshot_df: DataFrame, instant: str) -> Commit:
        """Import an external snapshot taken at ``instant``. Expects one row per key, each with its ``COMMIT_TIME``."""
        base, prepared_df = self._prepare(snapshot_df, ())
        return self._replace_all(
            "adopt", base, prepared_df, _resolve_next_instant(base, instant), None
        )

    def replay(
        self,
        changes_df: DataFrame,
        tiebreak: Sequence[str] = (),
        stop_after: int | None = None,
    ) -> Commit:
        """Apply changes that carry their own ``COMMIT_TIME``, as one commit per instant.

        Instants up to the table's latest are treated as already applied, so rerunning an interrupted replay resumes it.
        Consecutive commits are computed in a single pass over the data. Each commit still gets its own folders and is
        published separately, in order.

        Args:
            changes_df: Rows with the table's columns, ``COMMIT_TIME`` and optionally ``DELETED``.
            tiebreak: Extra columns, not stored, that break ties within a commit.
            stop_after: Stop after this many commits and leave the rest to a later run.
        """
        has_tombstones = DELETED in changes_df.columns
        head, changes_df = self._prepare(changes_df, tiebreak)
        pending_df = changes_df.filter(col(COMMIT_TIME) > (head.instant or ""))
        if self.spec.storage is Storage.MERGE_ON_READ:
            log_df = merge.deduplicate_changes(
                _filter_earliest_commits(pending_df, stop_after), self.spec, tiebreak
            )
            head = self._publish_replayed(
                writes.append(self.files, head, log_df, has_tombstones), head
            )
        else:
            affected_partitions = list(
                writes.get_affected_partitions(pending_df, self.spec).items()
            )[:stop_after]
            for start in range(0, len(affected_partitions), COMMITS_PER_PASS):
                partitions_by_instant = dict(
                    affected_partitions[start : start + COMMITS_PER_PASS]
                )
                batch_df = pending_df.filter(
                    col(COMMIT_TIME).between(
                        min(partitions_by_instant), max(partitions_by_instant)
                    )
                )
                drafts = writes.rewrite_partitions(
                    self.files,
                    head,
                    merge.deduplicate_changes(batch_df, self.spec, tiebreak),
                    partitions_by_instant,
                )
                head = self._publish_replayed(drafts, head)
        return (
            head
            if head.sequence
            else self.timeline.publish(replace(head, instant=EPOCH), head)
        )

    def _publish_replayed(self, drafts: list[Commit], head: Commit) -> Commit:
        if any(parse_instant(draft.instant) != draft.instant for draft in drafts):
            raise ValueError(f"{COMMIT_TIME} must be written as yyyyMMddHHmmssSSS")
        for draft in drafts:
            head = self.timeline.publish(replace(draft, operation="replay"), head)
        return head

    def _commit(
        self,
        operation: str,
        df: DataFrame,
        instant: str | None,
        tiebreak: Sequence[str],
        progress: Mapping[str, int],
        add_columns: bool = False,
    ) -> Commit:
        base, changes_df = self._prepare(
            df.drop(COMMIT_TIME), tiebreak, _merge_schemas if add_columns else None
        )
        instant = _resolve_next_instant(base, instant)
        if self.spec.storage is Storage.MERGE_ON_READ:
            log_df = self._winners(changes_df, instant, tiebreak)
            drafts = writes.append(self.files, base, log_df, DELETED in df.columns)
            draft = drafts[0] if drafts else replace(base, instant=instant)
        elif base.folders:
            draft = writes.merge_commit(self.files, base, changes_df, instant, tiebreak)
        else:
            draft = writes.load(
                self.files, base, self._winners(changes_df, instant, tiebreak), instant
            )
        return self.timeline.publish(
            replace(draft, operation=operation, progress=base.progress | progress), base
        )

    def _replace_all(
        self,
        operation: str,
        base: Commit,
        log_df: DataFrame,
        instant: str,
        progress: Mapping[str, int] | None,
    ) -> Commit:
        draft = replace(
            writes.load(self.files, base, log_df, instant),
            operation=operation,
            oldest_readable=instant if base.sequence or operation == "adopt" else None,
            progress=base.progress | (progress or {}),
        )
        return self.timeline.publish(draft, base)

    def _winners(
        self, changes_df: DataFrame, instant: str, tiebreak: Sequence[str]
    ) -> DataFrame:
        return merge.deduplicate_changes(changes_df, self.spec, tiebreak).withColumn(
            COMMIT_TIME, lit(instant)
        )

    def _prepare(
        self,
        df: DataFrame,
        tiebreak: Sequence[str],
        evolve_schema: _SchemaEvolutionRule | None = None,
    ) -> tuple[Commit, DataFrame]:
        """Validate incoming rows against the table, and return the base commit and the rows normalized for storage.

        ``evolve_schema`` derives the table's new schema from its current schema and the incoming one.
        """
        spec = self.spec
        excluded_cols = {COMMIT_TIME, DELETED, *tiebreak}
        schema = StructType(
            [field for field in df.schema if field.name not in excluded_cols]
        ).toNullable()
        base = self.timeline.head() or Commit(0, None, "create", spec, schema)
        if evolve_schema:
            base = replace(base, schema=evolve_schema(base.schema, schema))
        _validate_columns(schema, base)
        normalized_cols = {
            DELETED: (
                coalesce(DELETED, lit(False)) if DELETED in df.columns else lit(False)
            )
        }
        if spec.partition:
            normalized_cols[spec.partition] = empty_to_null(col(spec.partition))
        if not spec.nullable_key:
            for name in spec.key:
                normalized_cols[name] = coalesce(
                    name, raise_error(f"{spec.name} refuses rows without {name}")
                )
        return base, df.withColumns(normalized_cols)


def _merge_schemas(stored: StructType, given: StructType) -> StructType:
    return StructType(
        [*stored, *(field for field in given if field.name not in stored.names)]
    )


def _filter_earliest_commits(
    changes_df: DataFrame, max_commits: int | None
) -> DataFrame:
    if max_commits is None:
        return changes_df
    earliest_instants = (
        changes_df.select(COMMIT_TIME)
        .distinct()
        .orderBy(COMMIT_TIME)
        .limit(max_commits)
        .collect()
    )
    return changes_df.filter(
        col(COMMIT_TIME).isin([instant for (instant,) in earliest_instants])
    )


def _resolve_next_instant(base: Commit, requested_instant: str | None) -> str:
    instant = (
        next_instant(base.instant)
        if requested_instant is None
        else parse_instant(requested_instant)
    )
    if base.instant is not None and instant <= base.instant:
        raise ValueError(
            f"{instant} is not after the table's newest commit, {base.instant}"
        )
    return instant


def _validate_columns(given: StructType, base: Commit) -> None:
    spec = base.spec
    column_types = {field.name: field.dataType for field in given}
    if column_types != {field.name: field.dataType for field in base.schema}:
        raise ValueError(
            f"{spec.name} holds {base.schema.simpleString()}, not {given.simpleString()}"
        )
    if missing_cols := {*spec.identity, *spec.order} - column_types.keys():
        raise ValueError(f"{spec.name} needs the columns {sorted(missing_cols)}")
    if spec.partition and column_types[spec.partition] != StringType():
        raise ValueError(f"the partition column {spec.partition} must be text")
