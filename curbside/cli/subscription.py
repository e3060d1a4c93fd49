"""Shared setup for commands that consume the order topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.topics import MAX_BATCH_MESSAGES, FolderTopic, KafkaTopic
from curbside.streaming.runner import StreamSettings


def open_topic(
    spark: SparkSession, topic: str, bootstrap_servers: str | None
) -> KafkaTopic | FolderTopic:
    """Return a Kafka topic if bootstrap servers are given, otherwise a directory-backed topic."""
    return (
        KafkaTopic(spark, bootstrap_servers, topic)
        if bootstrap_servers
        else FolderTopic(spark, topic)
    )


@dataclass(frozen=True)
class Subscription:
    """Configuration for a topic consumer. Every field except ``spark`` is exposed as a CLI option."""

    spark: SparkSession
    topic: str
    checkpoint: str
    kafka: str | None = None
    max_messages: int = MAX_BATCH_MESSAGES
    interval: str = StreamSettings.interval
    drain: bool = False

    def messages(self, starting_offsets: str = "earliest") -> DataFrame:
        """Stream the topic from the ``earliest`` or ``latest`` offsets, or resume from an existing checkpoint."""
        topic = open_topic(self.spark, self.topic, self.kafka)
        if starting_offsets == "latest":
            return topic.from_latest(self.checkpoint, self.max_messages)
        return topic.from_earliest(self.max_messages)

    def settings(self, query_name: str) -> StreamSettings:
        """Return the streaming query settings for this consumer."""
        return StreamSettings(query_name, self.checkpoint, self.drain, self.interval)
