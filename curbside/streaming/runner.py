"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbside.session import default_settings, is_local
from curbside.storage import Folder

# Streams without a watermark never evict state, so store it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local disk, Spark's default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    Attributes:
        name: The query name, unique among the session's active queries.
        checkpoint: The checkpoint location on shared storage. A query restarted with it resumes where it stopped.
        drain: Whether to process the data available at startup and then stop (the ``availableNow`` trigger).
        interval: The trigger interval, such as ``"1 minute"``. By default, micro-batches run back to back.
    """

    name: str
    checkpoint: str
    drain: bool = False
    interval: str = "0 seconds"


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier that stays the same when the batch is replayed after a failure.

    Attributes:
        stream: The query ID that Spark stores in the checkpoint. A new checkpoint gets a new ID and starts at batch 0.
        number: The batch ID within the query.
    """

    stream: str
    number: int

    @property
    def name(self) -> str:
        """The identifier formatted as a folder name."""
        return f"{self.stream}-{self.number:010d}"


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each micro-batch, with at-least-once semantics."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(query_id or settings.name, batch_id))

    return _start(
        stream,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        settings,
    )


def start_parquet(
    stream: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that appends to a Parquet folder. Spark's file sink provides exactly-once semantics."""
    return _start(
        stream, stream.writeStream.format("parquet").option("path", path), settings
    )


def await_stream(query: StreamingQuery) -> None:
    """Block until a query terminates, re-raising any failure. Stop the query if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start(
    stream: DataFrame, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": settings.interval}
    )
    writer = (
        writer.queryName(settings.name)
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**trigger)
    )
    with default_settings(
        stream.sparkSession, _stream_defaults(stream.sparkSession, settings.checkpoint)
    ):
        return writer.start()


def _stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    defaults = _STATE_SETTINGS | (
        _LOCAL_DISK_SETTINGS if Folder(spark, checkpoint).scheme == "file" else {}
    )
    if is_local(spark):
        # Each shuffle partition has its own state stores, so Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
