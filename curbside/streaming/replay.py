"""Replay an archived log through a streaming job to rebuild its output or test checkpoint recovery."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from curbside.operators.frames import split_by_boundaries
from curbside.sources.topics import SEGMENT_MESSAGES, FolderTopic
from curbside.streaming.runner import StreamSettings, await_stream
from curbside.table import TableSpec, VersionedTable
from curbside.workspace import create_scratch_folder

CATCH_UP_MESSAGES_PER_CORE = 1_000_000

# Use several files per core so that even a half-full batch keeps every core busy.
_SEGMENTS_PER_CORE = 4


class Replay:
    """A temporary topic and checkpoint for a single replay.

    Args:
        name: The name of the streaming query.
        archive: The rows to replay.
        arrival: A non-null timestamp or numeric column that defines the arrival order.
        max_messages: The maximum number of rows per micro-batch. The default is derived from
            :data:`CATCH_UP_MESSAGES_PER_CORE` to catch up as fast as the cluster allows.
        min_batches: The approximate minimum number of micro-batches. Lowers the default ``max_messages`` as needed.
    """

    def __init__(
        self,
        name: str,
        archive: DataFrame,
        arrival: Column,
        max_messages: int | None = None,
        min_batches: int = 1,
    ) -> None:
        self.spark = archive.sparkSession
        self.folder = create_scratch_folder(self.spark, name)
        self.settings = StreamSettings(name, self.folder / "checkpoint", drain=True)
        self._archive = archive
        self._arrival = arrival
        arrival_bounds = [
            coalesce(agg_func(arrival).cast("bigint"), lit(0))
            for agg_func in (F.min, F.max)
        ]
        self.size, self._first, self._last = archive.agg(
            count("*"), *arrival_bounds
        ).first()
        cores = self.spark.sparkContext.defaultParallelism
        default_max_messages = min(
            math.ceil(self.size / min_batches) + cores,
            cores * CATCH_UP_MESSAGES_PER_CORE,
        )
        self.max_messages = max_messages or default_max_messages
        segments_per_batch = max(
            1, min(cores * _SEGMENTS_PER_CORE, self.max_messages // SEGMENT_MESSAGES)
        )
        segment_messages = self.max_messages // segments_per_batch
        self.topic = FolderTopic(
            self.spark, self.folder / "topic", archive.schema.toDDL(), segment_messages
        )

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return a table in the replay's folder."""
        return VersionedTable(self.spark, self.folder / spec.name, spec)

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self.topic.from_earliest(self.max_messages)

    def waves(self, num_chunks: int = 2) -> list[DataFrame]:
        """Split the archive into chunks covering equal-width arrival ranges. Each row is in exactly one chunk."""
        (field,) = self._archive.select(self._arrival).schema
        bounds = [
            self._first + (self._last - self._first) * index // num_chunks
            for index in range(1, num_chunks)
        ]
        return split_by_boundaries(
            self._archive, self._arrival, [lit(b).cast(field.dataType) for b in bounds]
        )

    def run(
        self,
        start_query: Callable[[DataFrame, StreamSettings], StreamingQuery],
        restarts: int = 1,
    ) -> None:
        """Replay the full archive through a job, restarting it from its checkpoint ``restarts`` times."""
        for chunk in self.waves(restarts + 1):
            self.topic.publish(chunk)
            await_stream(start_query(self.stream(), self.settings))
