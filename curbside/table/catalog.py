"""Persistent catalog views that let other sessions and tools query tables without this package."""

from __future__ import annotations

import hashlib
from urllib.parse import quote, unquote

from curbside.functions.text import quote_name
from curbside.storage import Folder
from curbside.table.files import DataFiles
from curbside.table.spec import COMMIT_TIME, DELETED, Precedence, TableSpec
from curbside.table.timeline import Commit

_VIEW_MARKER_PREFIX = "view="


class CatalogViews:
    """A table's catalog views, tracked by marker files in its folder so that every writer refreshes them on commit.

    No data is copied. Each view reads an external table named ``<name>_files_<digest>``, applies merge-on-read to
    partitions with unmerged changes, and switches between versions atomically for all readers.
    """

    def __init__(self, marker_folder: Folder, files: DataFiles) -> None:
        self._notes = marker_folder
        self._files = files

    def add(self, name: str, commit: Commit) -> None:
        """Create or replace a view of a version and register it for future refreshes. Its database must exist."""
        self._point(name, commit)
        marker = _VIEW_MARKER_PREFIX + quote(name, safe="")
        if not self._notes.contains(marker):
            self._notes.publish_text(marker, "")

    def refresh(self, commit: Commit) -> None:
        """Update the registered views to a new version, skipping any that were dropped or are in another catalog."""
        for marker in self._notes.names():
            name = unquote(marker.removeprefix(_VIEW_MARKER_PREFIX))
            if marker.startswith(
                _VIEW_MARKER_PREFIX
            ) and self._notes.spark.catalog.tableExists(_quote_qualified_name(name)):
                self._point(name, commit)

    def _point(self, name: str, commit: Commit) -> None:
        # Hash the path and schema so that another table or an evolved schema gets its own external table for this view.
        digest = hashlib.sha256(
            f"{self._notes.absolute_path} {commit.schema.json()}".encode()
        ).hexdigest()[:12]
        external_table = _quote_qualified_name(f"{name}_files_{digest}")
        unmerged_partitions = {
            partition
            for partition, folders in commit.folders.items()
            if len(folders) > 1
        }

        def define_scan(partitions: set[str]) -> str:
            return self._files.define_in_catalog(
                external_table, commit.folders_of(partitions), commit.schema
            )

        sources = [define_scan(commit.folders.keys() - unmerged_partitions)]
        if unmerged_partitions:
            sources.append(
                _merge_on_read_sql(define_scan(unmerged_partitions), commit.spec)
            )
        columns = ", ".join(map(quote_name, [*commit.schema.names, COMMIT_TIME]))
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM ({source}) WHERE NOT {DELETED}"
            for source in sources
        )
        self._notes.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_qualified_name(name)} AS {query}"
        )


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(quote_name, name.split(".")))


def _merge_on_read_sql(query: str, spec: TableSpec) -> str:
    """Build the SQL equivalent of :func:`curbside.table.merge.get_latest_changes` over a change log query."""
    window = f"PARTITION BY {', '.join(map(quote_name, spec.identity))}"
    order_by = [f"{COMMIT_TIME} DESC"]
    if spec.precedence is Precedence.EVENT:
        query = f"SELECT *, count_if({DELETED}) OVER ({window} ORDER BY {COMMIT_TIME}) AS _deletions FROM ({query})"
        order_by = [
            "_deletions DESC",
            DELETED,
            *(f"{quote_name(name)} DESC" for name in spec.order),
            *order_by,
        ]
    ranked_query = f"SELECT *, row_number() OVER ({window} ORDER BY {', '.join(order_by)}) AS _rank FROM ({query})"
    return f"SELECT * FROM ({ranked_query}) WHERE _rank = 1"
