"""Message topics backed by Kafka or by a folder of Parquet segments. Both stream the same envelope schema."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from curbside.sources.batches import BatchFolder
from curbside.sources.datasets import ORDER_MESSAGES
from curbside.sources.text_files import create_file_stream_reader
from curbside.storage import Folder

MAX_BATCH_MESSAGES = 100_000
"""Default maximum number of messages per micro-batch."""

SEGMENT_MESSAGES = 12_500
"""Default maximum number of messages per segment file of a folder topic."""

_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
}
_SETTINGS_FILE = "_topic.json"
_DELIVERY_DIGITS = 9

# Number of low bits that monotonically_increasing_id uses for the row index within a task.
_TASK_ROW_BITS = 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str

    def reader_options(
        self, starting_offsets: str, max_messages: int
    ) -> dict[str, str]:
        """Return the Kafka source options. Missing offsets are skipped so that retention cannot fail a stream."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": str(max_messages),
            "failOnDataLoss": "false",
        }

    def from_earliest(self, max_messages: int = MAX_BATCH_MESSAGES) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self._stream("earliest", max_messages)

    def from_latest(
        self, checkpoint: str, max_messages: int = MAX_BATCH_MESSAGES
    ) -> DataFrame:
        """Stream from the latest offsets as of the first run. The connector itself saves them in ``checkpoint``."""
        return self._stream("latest", max_messages)

    def send(self, messages: DataFrame) -> None:
        """Send ``msg_key`` and ``msg_value`` to the topic."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(
            **{"kafka.bootstrap.servers": self.servers, "topic": self.name}
        ).save()

    def _stream(self, starting_offsets: str, max_messages: int) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(starting_offsets, max_messages)
        )
        return from_kafka_columns(reader.load())


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the message envelope schema."""
    return records.select(
        *(col(source).alias(target) for source, target in _KAFKA_COLUMNS.items())
    )


class FolderTopic:
    """A message log on shared storage, for replays and for deployments without a broker.

    Each :meth:`publish` appends a delivery: a numbered batch split into files of at most ``segment_messages`` rows.
    The segment size is fixed at topic creation, which lets consumers convert a message limit into a file limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = ORDER_MESSAGES.schema,
        segment_messages: int = SEGMENT_MESSAGES,
    ) -> None:
        self.spark = spark
        self._deliveries = BatchFolder(spark, path)
        self._folder = self._deliveries.folder
        if not self._folder.contains(_SETTINGS_FILE):
            self._folder.publish_text(
                _SETTINGS_FILE,
                json.dumps({"schema": schema, "segment": segment_messages}),
            )
        settings = json.loads(self._folder.read_text(_SETTINGS_FILE))
        self.schema = settings["schema"]
        self.segment_messages = settings["segment"]

    def publish(self, messages: DataFrame) -> None:
        """Atomically append messages that already have envelope columns. Concurrent producers are not supported."""
        self._deliveries.add(
            messages, _delivery_name(self._next_delivery()), self.segment_messages
        )

    def send(self, messages: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value``, generating the envelope columns as a broker would.

        Each task writes to its own topic partition. Offsets increase monotonically, with gaps between deliveries.
        """
        task_row_index = monotonically_increasing_id() % 2**_TASK_ROW_BITS
        envelope = {
            "topic": lit(self._folder.path.rpartition("/")[2]),
            "msg_partition": spark_partition_id(),
            "msg_offset": task_row_index + (self._next_delivery() << _TASK_ROW_BITS),
            "msg_time": current_timestamp(),
        }
        self.publish(messages.select("msg_key", "msg_value").withColumns(envelope))

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self._deliveries.read(self.schema)

    def from_earliest(self, max_messages: int = MAX_BATCH_MESSAGES) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self._stream(0, max_messages)

    def from_latest(
        self, checkpoint: str, max_messages: int = MAX_BATCH_MESSAGES
    ) -> DataFrame:
        """Stream the messages after each partition's end offset as of the consumer's first run.

        The end offsets are saved once in ``checkpoint``, so a restart does not skip messages sent during downtime.
        The stream never lists or opens the backlog files.
        """
        start_offsets = BatchFolder(
            self.spark, Folder(self.spark, checkpoint) / "start_offsets"
        )
        if not start_offsets.names():
            backlog = self._deliveries.names()
            messages = self.spark.read.schema(self.schema).parquet(
                *(self._folder / name for name in backlog)
            )
            end_offsets = messages.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("backlog_end")
            )
            start_offsets.add(end_offsets, max(backlog, default=_delivery_name(0)))
        stream = self._stream(int(start_offsets.names()[0]), max_messages)
        joined = stream.join(
            start_offsets.read("msg_partition int, backlog_end bigint"),
            "msg_partition",
            "left",
        )
        is_after_backlog = col("backlog_end").isNull() | (
            col("msg_offset") > col("backlog_end")
        )
        return joined.filter(is_after_backlog).select(*stream.columns)

    def _next_delivery(self) -> int:
        return max(map(int, self._deliveries.names()), default=0) + 1

    def _stream(self, after_delivery: int, max_messages: int) -> DataFrame:
        if max_messages < self.segment_messages:
            raise ValueError(
                f"a batch must have room for one segment of {self.segment_messages} messages"
            )
        reader = create_file_stream_reader(
            self.spark, self.schema, max_messages // self.segment_messages
        )
        return reader.parquet(self._folder / _glob_deliveries_after(after_delivery))


def _delivery_name(delivery_id: int) -> str:
    return f"{delivery_id:0{_DELIVERY_DIGITS}d}"


def _glob_deliveries_after(delivery_id: int) -> str:
    """Return a glob matching later deliveries, whose names have a common prefix followed by a greater digit."""
    name = _delivery_name(delivery_id)
    patterns = [
        f"{name[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(name)
        if digit != "9"
    ]
    return "{" + ",".join(patterns) + "}"
