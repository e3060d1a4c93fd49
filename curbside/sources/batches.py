"""An append-only Parquet folder with exactly-once writes for named batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from curbside.storage import Folder, staging_name


class BatchFolder:
    """A folder of batches, used for quarantined rows and other side outputs.

    Each batch is written to a hidden staging path and then renamed, so it is published atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def add(
        self, df: DataFrame, name: str | None = None, max_records_per_file: int = 0
    ) -> None:
        """Append rows as a batch. Passing a name makes the write idempotent: an existing batch is skipped."""
        name = name or uuid.uuid4().hex
        if not self.folder.contains(name):
            staging_dir = staging_name()
            df.write.option("maxRecordsPerFile", max_records_per_file).parquet(
                self.folder / staging_dir
            )
            self.folder.publish(staging_dir, name)

    def names(self) -> list[str]:
        """List the names of the published batches in sorted order."""
        return [name for name in self.folder.names() if not name.startswith(("_", "."))]

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all published batches."""
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(self.folder.path)
