"""Streaming sinks for versioned tables and the console."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbside.sources.batches import BatchFolder
from curbside.streaming.runner import Batch, StreamSettings, start_batches
from curbside.table import COMMIT_TIME, VersionedTable
from curbside.table.maintenance import run_maintenance
from curbside.workspace import cached

PREVIEW_ROWS = 10


def upsert_batch(
    table: VersionedTable,
    rows: DataFrame,
    batch: Batch,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Upsert a micro-batch exactly once. The commit records the batch ID, so a replay is not committed again."""
    last_batch_id = table.progress(batch.stream)
    if last_batch_id is not None and batch.number <= last_batch_id:
        # The batch is already committed, but stateful operators only save their state if it is evaluated.
        rows.write.format("noop").mode("append").save()
        return
    table.upsert(rows, progress={batch.stream: batch.number, **(progress or {})})
    run_maintenance(table)


def start_upserts(
    stream: DataFrame, table: VersionedTable, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that upserts a stream's rows, or a streaming aggregate's updated groups, into a table."""
    return start_batches(
        stream, lambda rows, batch: upsert_batch(table, rows, batch), settings, "update"
    )


def start_complete(
    aggregate: DataFrame,
    table: VersionedTable,
    settings: StreamSettings,
    show: bool = False,
) -> StreamingQuery:
    """Overwrite a table with a small streaming aggregate's full result after each batch, and print it if ``show``."""

    def overwrite_table(rows: DataFrame, batch: Batch) -> None:
        commit = table.overwrite(rows, progress={batch.stream: batch.number})
        if show:
            _print_all_rows(table.read(commit).drop(COMMIT_TIME), settings, batch)
        run_maintenance(table)

    return start_batches(aggregate, overwrite_table, settings, "complete")


def start_preview(
    stream: DataFrame,
    settings: StreamSettings,
    output_folder: BatchFolder | None = None,
    num_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each batch untruncated, and write all rows to ``output_folder`` if given.

    Spark's built-in console sink would collect each entire batch to the driver just to print a few rows.
    """

    def preview_batch(rows: DataFrame, batch: Batch) -> None:
        if output_folder is None:
            _print_batch(rows, settings, batch, num_rows)
            return
        with cached(rows):
            output_folder.add(rows, batch.name)
            _print_batch(rows, settings, batch, num_rows)

    return start_batches(stream, preview_batch, settings)


def _print_batch(
    rows: DataFrame, settings: StreamSettings, batch: Batch, num_rows: int
) -> None:
    print(f"{settings.name}, batch {batch.number}")
    rows.show(num_rows, truncate=False)


def _print_all_rows(rows: DataFrame, settings: StreamSettings, batch: Batch) -> None:
    """Print every row, fetching one partition at a time to the driver."""
    print(f"{settings.name}, batch {batch.number}")
    for values in chain([rows.columns], rows.toLocalIterator()):
        print(*("NULL" if value is None else value for value in values), sep=" | ")
