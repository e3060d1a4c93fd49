"""Read and maintain any versioned table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from curbside.cli.options import deliver
from curbside.table import VersionedTable, changes, maintenance
from curbside.table.export import Export


def history(spark: SparkSession, table: str) -> None:
    """List the available table versions."""
    for commit in VersionedTable(spark, table).timeline.history():
        print(
            commit.instant,
            commit.operation,
            f"{len(commit.folders)} partitions",
            sep="\t",
        )


def preview(
    spark: SparkSession, table: str, as_of: str | None = None, count: int = 5
) -> None:
    """Print the schema and the most recently written rows."""
    changes.preview(VersionedTable(spark, table), as_of, count)


def read(
    spark: SparkSession,
    table: str,
    as_of: str | None = None,
    since: str | None = None,
    output: str | None = None,
) -> None:
    """Read the latest or a point-in-time snapshot. With --since, read only live rows written after that instant."""
    source_table = VersionedTable(spark, table)
    deliver(
        source_table.since(since, as_of) if since else source_table.snapshot(as_of),
        output,
    )


def diff(
    spark: SparkSession,
    table: str,
    since: str,
    as_of: str | None = None,
    output: str | None = None,
) -> None:
    """List the net inserts, updates and deletes between two versions."""
    deliver(changes.change_feed(VersionedTable(spark, table), since, as_of), output)


def storage(spark: SparkSession, table: str, output: str | None = None) -> None:
    """Count stored and live rows per partition to estimate the savings from compaction."""
    deliver(maintenance.storage_report(VersionedTable(spark, table)), output)


def publish(spark: SparkSession, table: str, view: str) -> None:
    """Publish the table as a persistent catalog view, such as fleet.rides, that tracks the latest commit."""
    VersionedTable(spark, table).publish_as(view)


def export(
    spark: SparkSession, table: str, output: str, as_of: str | None = None
) -> None:
    """Append the rows written since the last export to a subscriber's directory."""
    Export(VersionedTable(spark, table), output).pull(as_of)


def delete(spark: SparkSession, source: str, table: str) -> None:
    """Delete rows whose key and partition are listed in Parquet files, and print row counts before and after."""
    print(
        maintenance.delete_and_count(
            VersionedTable(spark, table), spark.read.parquet(source)
        )
    )


def explain_delete(
    spark: SparkSession, source: str, table: str, output: str | None = None
) -> None:
    """Dry-run a delete, reporting which requests match and why the others do not."""
    target_table = VersionedTable(spark, table)
    deliver(
        maintenance.audit_delete_requests(
            target_table.snapshot(), spark.read.parquet(source), target_table.spec
        ),
        output,
    )


def compact(spark: SparkSession, table: str) -> None:
    """Compact each partition of a merge-on-read table to one row per key."""
    maintenance.compact(VersionedTable(spark, table))


def repack(spark: SparkSession, table: str) -> None:
    """Rewrite every partition into evenly sized files. Useful after many small commits."""
    target_table = VersionedTable(spark, table)
    maintenance.compact(target_table, target_table.version().folders)


def restore(spark: SparkSession, table: str, as_of: str) -> None:
    """Restore the table to its state at the given instant."""
    maintenance.restore(VersionedTable(spark, table), as_of)


def expire_history(spark: SparkSession, table: str, keep: int) -> None:
    """Expire all but the latest versions and print the directories that are no longer needed."""
    for path in maintenance.expire_history(VersionedTable(spark, table), keep).unneeded:
        print(path)


COMMANDS = (
    history,
    preview,
    read,
    diff,
    storage,
    publish,
    export,
    delete,
    explain_delete,
    compact,
    repack,
    restore,
    expire_history,
)
