"""Incremental table exports for downstream consumers, without missed or duplicated changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curbside.sources.batches import BatchFolder
from curbside.table.instants import EPOCH, parse_instant
from curbside.table.spec import COMMIT_TIME
from curbside.table.versioned import VersionedTable

PULLED_AT = "_pulled_at"
"""Column holding the end instant of the incremental pull that exported the row."""


class Export:
    """A folder of incremental pulls that reproduce a table's rows when applied in order. Deletes are not propagated.

    Each pull is written atomically to a subfolder named after its end instant, which is the high-water mark for the
    next pull. After downtime, a consumer catches up in a single pull regardless of how many commits it missed.
    """

    def __init__(self, table: VersionedTable, path: str) -> None:
        self._table = table
        self._pulls = BatchFolder(table.spark, path)

    def position(self) -> str:
        """Return the high-water mark: the instant up to which the table has been exported."""
        return max(self._pulls.names(), default=EPOCH)

    def pull(self, end_instant: str | None = None) -> None:
        """Export the rows written since the last pull that are live as of ``end_instant``.

        ``end_instant`` defaults to the latest commit's instant, and all commits up to it must already be complete.
        This is a no-op if it is at or before the high-water mark.
        """
        start = self.position()
        end = parse_instant(end_instant or self._table.version().instant)
        if end > start:
            self._pulls.add(
                self._table.since(start, end).withColumn(PULLED_AT, lit(end)), end
            )

    def read(self) -> DataFrame:
        """Read all exported rows, with the table's columns plus ``COMMIT_TIME`` and ``PULLED_AT``."""
        schema = f"{self._table.version().schema.toDDL()}, {COMMIT_TIME} string, {PULLED_AT} string"
        paths = [self._pulls.folder / name for name in self._pulls.names()]
        return self._table.spark.read.schema(schema).parquet(*paths)
