"""Parquet data layout of a table: ``data/_write=<id>/_version=<instant>/<partition column>=<label>``.

Each write goes to its own folder and files are immutable, so readers need no locks.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, sha2, when
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from curbside.functions.text import matches_fully, quote_name, quote_sql_literal
from curbside.operators.frames import empty_frame, union_all
from curbside.session import default_settings
from curbside.storage import Folder
from curbside.table.spec import COMMIT_TIME, DELETED, TableSpec

LABEL = "_label"
"""Column holding the label under which a row's partition is stored; see :func:`partition_label`."""

_WRITE = "_write"
_VERSION = "_version"
_PARTITION_TEXT = "_partition_text"

_PLAIN_LABEL_PATTERN = r"[A-Za-z0-9-][A-Za-z0-9 ._/=:-]{0,63}"
_DIGEST_MARKER = "~"
_NULL_FOLDER_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Use at least this many shuffle partitions so that adaptive execution can coalesce them into evenly sized tasks.
_MIN_SHUFFLE_PARTITIONS = 256
_MIN_TASK_MEGABYTES, _MAX_TASK_MEGABYTES = 8, 64

# Spark launches a separate job to list more than 32 folders, which only helps on file systems with slow listing.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512"
}
_DRIVER_LISTING_SCHEMES = ("file", "hdfs")

_MAX_CACHED_SIZES = 100_000

# Writes made by this process, keyed by the table's data folder. Only these are ever deleted.
_own_writes: defaultdict[str, set[str]] = defaultdict(set)


def partition_label(spec: TableSpec) -> Column:
    """Return a row's partition label: the partition value, or an empty string if null or unpartitioned.

    Values that some file systems would reject or corrupt (long strings, control characters, non-ASCII
    characters) are labelled with a digest instead, and the original value is stored in the data files.
    """
    if spec.partition is None:
        return lit("")
    value = col(spec.partition)
    digest = concat(lit(_DIGEST_MARKER), sha2(value, 256))
    return (
        when(value.isNull(), "")
        .when(matches_fully(value, _PLAIN_LABEL_PATTERN), value)
        .otherwise(digest)
    )


def is_digest(label: str) -> bool:
    """Return whether a label is a digest of the partition value."""
    return label.startswith(_DIGEST_MARKER)


def folder_instant(folder: str) -> str:
    """Return the instant a folder was written for, an upper bound on the commit times of its rows."""
    return folder.split("/")[1].removeprefix(f"{_VERSION}=")


class DataFiles:
    """Writes, scans and deletes the data folders of one table."""

    def __init__(self, root: Folder, spec: TableSpec) -> None:
        self._root = root
        self._spec = spec
        self._own_writes = _own_writes[root.absolute_path]
        self._sizes = lru_cache(_MAX_CACHED_SIZES)(root.size)

    def write(
        self, df: DataFrame, instant: str, copied_df: DataFrame | None = None
    ) -> dict[str, str]:
        """Write the folders of one version and return them keyed by partition label.

        ``copied_df`` comes directly from :meth:`scan`. Its rows are already grouped by partition, so they are
        written without a shuffle.
        """
        output_df = self._rebalanced(df)
        if copied_df is not None:
            output_df = output_df.unionByName(self._labelled(copied_df))
        return self._save(output_df.withColumn(_VERSION, lit(instant))).get(instant, {})

    def write_versions(
        self, df: DataFrame, versions: Column, drop: Iterable[str] = ()
    ) -> dict[str, dict[str, str]]:
        """Write each row once per non-null instant in the array ``versions``; return folders by instant and label.

        ``versions`` may reference ``LABEL`` and the columns in ``drop``, which are not stored. Rows are exploded by
        version only after the shuffle.
        """
        exploded_df = self._rebalanced(df).withColumn(_VERSION, explode(versions))
        return self._save(exploded_df.dropna(subset=_VERSION).drop(*drop))

    def scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read folders without merging, returning the table's columns, ``COMMIT_TIME`` and ``DELETED``."""
        storage_schema = _with_metadata_fields(schema)
        folders = sorted(folders)
        plain_folders = [
            folder for folder in folders if f"={_DIGEST_MARKER}" not in folder
        ]
        digest_folders = [
            folder for folder in folders if f"={_DIGEST_MARKER}" in folder
        ]
        # Scan the two groups separately so that partition pruning still works for folders with plain labels.
        scans = [self._read(plain_folders, storage_schema)] if plain_folders else []
        if digest_folders:
            scans.append(
                self._read(digest_folders, storage_schema).withColumn(
                    self._spec.partition, col(_PARTITION_TEXT)
                )
            )
        if not scans:
            return empty_frame(self._root.spark, storage_schema)
        return union_all(scans).selectExpr(*map(quote_name, storage_schema.names))

    def size(self, folder: str) -> int:
        """Return a folder's size in bytes. Folders are immutable, so the result is cached."""
        return self._sizes(folder)

    def exceed(self, folders: Iterable[str], limit_bytes: int) -> bool:
        """Return whether the total size of the folders exceeds ``limit_bytes``."""
        return any(total > limit_bytes for total in accumulate(map(self.size, folders)))

    def define_in_catalog(
        self, name: str, folders: Iterable[str], schema: StructType
    ) -> str:
        """Register folders as partitions of an external catalog table and return SQL equivalent to :meth:`scan`."""
        spark = self._root.spark
        partition_col = self._spec.partition
        path_cols = [_WRITE, _VERSION, *([partition_col] if partition_col else [])]
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({_with_partition_fields(_with_metadata_fields(schema)).toDDL()}) USING parquet
            PARTITIONED BY ({", ".join(map(quote_name, path_cols))}) LOCATION {quote_sql_literal(self._root.absolute_path)}"""
        )
        partition_clauses, path_exprs = [], []
        for folder in sorted(folders):
            values = [
                quote_sql_literal(_parse_partition_value(part) or None)
                for part in folder.split("/")
            ]
            partition_spec = ", ".join(
                f"{quote_name(column)} = {value}"
                for column, value in zip(path_cols, values, strict=True)
            )
            partition_clauses.append(f"PARTITION ({partition_spec})")
            path_exprs.append(f"concat_ws('/', {', '.join(values)})")
        if partition_clauses:
            spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        columns = {
            column: quote_name(column) for column in _with_metadata_fields(schema).names
        }
        if partition_col:
            columns[partition_col] = (
                f"coalesce({_PARTITION_TEXT}, {columns[partition_col]}) AS {columns[partition_col]}"
            )
        folder_filter = f"concat_ws('/', {', '.join(map(quote_name, path_cols))}) IN ({', '.join(path_exprs) or 'NULL'})"
        return f"SELECT {', '.join(columns.values())} FROM {name} WHERE {folder_filter}"

    def sweep(self, referenced: set[str]) -> tuple[list[str], list[str]]:
        """Delete folders not in ``referenced`` that were written by this process, through any table instance.

        Returns:
            The removed paths, and the paths of unreferenced folders from other runs, which are not deleted.
        """
        removed, skipped = [], []
        for write_id in self._subfolders(".", _WRITE):
            write_folder = f"{_WRITE}={write_id}"
            existing = {
                folder
                for folders in self._list(write_folder).values()
                for folder in folders.values()
            }
            unreferenced = sorted(existing - referenced)
            if write_folder in self._own_writes:
                for folder in unreferenced if existing & referenced else [write_folder]:
                    self._root.remove(folder)
            (removed if write_folder in self._own_writes else skipped).extend(
                self._root / folder for folder in unreferenced
            )
        return removed, skipped

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(LABEL, partition_label(self._spec))

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Label and rebalance rows so that a large partition is split across tasks and a small one stays in one file."""
        if self._spec.partition is None:
            return self._labelled(df)
        num_partitions = max(
            _MIN_SHUFFLE_PARTITIONS,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return self._labelled(df).hint("rebalance", num_partitions, LABEL)

    def _save(self, df: DataFrame) -> dict[str, dict[str, str]]:
        path_cols, settings = [_VERSION], {}
        if partition_col := self._spec.partition:
            original_value = when(
                col(LABEL).startswith(_DIGEST_MARKER), col(partition_col)
            )
            df = df.withColumns(
                {_PARTITION_TEXT: original_value, partition_col: col(LABEL)}
            )
            path_cols = [_VERSION, partition_col]
            settings = _write_task_size_settings(df.sparkSession)
        write_folder = f"{_WRITE}={uuid.uuid4().hex}"
        with default_settings(df.sparkSession, settings):
            df.drop(LABEL).write.partitionBy(*path_cols).parquet(
                self._root / write_folder
            )
        self._own_writes.add(write_folder)
        return self._list(write_folder)

    def _read(self, folders: list[str], storage_schema: StructType) -> DataFrame:
        spark = self._root.spark
        reader = spark.read.schema(_with_partition_fields(storage_schema)).option(
            "basePath", self._root.path
        )
        with default_settings(
            spark,
            (
                _DRIVER_LISTING_SETTINGS
                if self._root.scheme in _DRIVER_LISTING_SCHEMES
                else {}
            ),
        ):
            return reader.parquet(*(self._root / name for name in folders))

    def _list(self, write_folder: str) -> dict[str, dict[str, str]]:
        versions = self._subfolders(write_folder, _VERSION)
        if self._spec.partition is None:
            return {instant: {"": folder} for instant, folder in versions.items()}
        return {
            instant: self._subfolders(folder, self._spec.partition)
            for instant, folder in versions.items()
        }

    def _subfolders(self, parent: str, column: str) -> dict[str, str]:
        names = [
            name
            for name in self._root.names(parent)
            if unquote(name.partition("=")[0]) == column
        ]
        return {_parse_partition_value(name): f"{parent}/{name}" for name in names}


def _parse_partition_value(folder_name: str) -> str:
    value = folder_name.partition("=")[2]
    return "" if value == _NULL_FOLDER_VALUE else unquote(value)


def _with_metadata_fields(schema: StructType) -> StructType:
    return StructType(
        [
            *schema,
            StructField(COMMIT_TIME, StringType()),
            StructField(DELETED, BooleanType()),
        ]
    )


def _with_partition_fields(schema: StructType) -> StructType:
    """Declare the partition fields as strings so that Spark does not infer '01' as a number or a day as a date."""
    return StructType(
        [
            *schema,
            *(
                StructField(name, StringType())
                for name in (_WRITE, _VERSION, _PARTITION_TEXT)
            ),
        ]
    )


def _write_task_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that size write tasks so a small cluster uses all its cores and a large one writes large files."""
    megabytes = min(
        max(spark.sparkContext.defaultParallelism, _MIN_TASK_MEGABYTES),
        _MAX_TASK_MEGABYTES,
    )
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{megabytes}m",
        # Opening a file costs far more than writing a few rows, so even small folders are worth writing in parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
