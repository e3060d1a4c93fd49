"""Keyed, partitioned, versioned tables, stored as plain Parquet folders and merged by Spark jobs."""

from curbside.table.instants import parse_instant
from curbside.table.spec import COMMIT_TIME, DELETED, Precedence, Storage, TableSpec
from curbside.table.versioned import VersionedTable

__all__ = [
    "COMMIT_TIME",
    "DELETED",
    "Precedence",
    "Storage",
    "TableSpec",
    "VersionedTable",
    "parse_instant",
]
