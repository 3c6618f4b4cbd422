"""Publishing keyed messages to a topic.

With ``kind="kafka"`` rows go through Spark's Kafka sink, with the producer
settings the shop's publisher used: every replica acknowledges a message
(``acks=all``) and the producer does not retry; Spark itself re-runs failed
tasks, so each message is delivered at least once. With ``kind="files"`` a
topic is a folder of record files in the broker's layout, which the message
sources read back; file writes commit per task, so a retried task never
leaves a partial file behind.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Producer settings of the shop's publisher: acknowledged by all replicas, no retries,
# 16384-byte batches, 1 ms linger, 32 MiB buffer.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "0",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
}


def message_rows(messages: DataFrame, topic: str, partition: Column | None = None) -> DataFrame:
    """Records in the broker layout for ``messages`` (string ``key`` and ``value``).

    ``partition`` defaults to the writing task's partition; offsets are unique
    within a partition.
    """
    return messages.select(
        F.col("key").cast(T.BinaryType()).alias("key"),
        F.col("value").cast(T.BinaryType()).alias("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.spark_partition_id()).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


@dataclass(frozen=True)
class MessageSink:
    """Where messages are published: a Kafka cluster or a folder of topics."""

    kind: str
    servers: str | None = None
    root: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(servers: str, **options: str) -> "MessageSink":
        """Publish to a Kafka cluster; ``options`` override connector settings."""
        return MessageSink(kind="kafka", servers=servers, options=options)

    @staticmethod
    def files(root: str) -> "MessageSink":
        """Publish into ``<root>/<topic>`` folders of record files."""
        return MessageSink(kind="files", root=root)

    def topic_path(self, topic: str) -> str:
        """The folder holding a file topic's records."""
        return f"{(self.root or '').rstrip('/')}/{topic}"

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Send every row of ``messages`` (string ``key``, ``value``) to ``topic``."""
        if self.kind == "kafka":
            opts = {"kafka.bootstrap.servers": self.servers or "", "topic": topic}
            opts.update(KAFKA_PRODUCER_OPTIONS)
            opts.update(self.options)
            messages.select(
                F.col("key").cast(T.BinaryType()), F.col("value").cast(T.BinaryType())
            ).write.format("kafka").options(**opts).save()
        else:
            message_rows(messages, topic).write.mode("append").parquet(self.topic_path(topic))

    def publish_stream(self, messages: DataFrame, topic: str, checkpoint: str, trigger: dict):
        """Start publishing a streaming DataFrame of messages; returns the query.

        Delivery is at least once either way: a micro-batch replayed after a
        failure is sent again. A file topic receives each micro-batch as its
        own record partition (numbered by batch id), so ``(topic, partition,
        offset)`` stays unique across batches.
        """
        if self.kind == "kafka":
            opts = {"kafka.bootstrap.servers": self.servers or "", "topic": topic}
            opts.update(KAFKA_PRODUCER_OPTIONS)
            opts.update(self.options)
            writer = messages.select(
                F.col("key").cast(T.BinaryType()), F.col("value").cast(T.BinaryType())
            ).writeStream.format("kafka").options(**opts)
        else:
            path = self.topic_path(topic)

            def write_batch(batch: DataFrame, batch_id: int) -> None:
                message_rows(batch, topic, F.lit(batch_id)).write.mode("append").parquet(path)

            writer = messages.writeStream.foreachBatch(write_batch)
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
