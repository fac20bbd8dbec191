"""Message logs backed by Kafka or by a Parquet directory with the same schema."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.sources.inputs import input_path, read_files, stream_files
from coinmill.sources.tables import Table

# Caps micro-batch size when consuming a Kafka backlog.
BATCH_MESSAGES_PER_CORE = 2_000_000

_MAX_WRITING_TASKS = 2_000_000
# `monotonically_increasing_id` stores the row number within each partition in its lower 33 bits.
_ROW_COUNTER_MASK = (1 << 33) - 1


class MessageLog(Protocol):
    """A topic-based message log whose reads use the ``message_log`` schema."""

    def read(self, *topics: str) -> DataFrame:
        """Read the topics' retained messages from the earliest offset, ignoring missing offsets."""

    def stream(self, *topics: str) -> DataFrame:
        """Stream all retained and future messages from the topics."""

    def publish(self, messages_df: DataFrame, topic: str, label: str = "") -> None:
        """Publish each row's ``message`` column as a UTF-8 message with no key."""


class FolderLog:
    """A Parquet-backed log for use without a broker. Publishing with a label is idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
    ):
        self.spark = spark
        self.path = path
        self.max_bytes_per_batch = max_bytes_per_batch
        self._table = Table(spark, path)

    def read(self, *topics: str) -> DataFrame:
        messages_df = read_files(
            self.spark, self.path, "message_log", recursiveFileLookup=True
        )
        return messages_df.filter(F.col("topic").isin(*topics))

    def stream(self, *topics: str) -> DataFrame:
        messages_df = stream_files(
            self.spark, self.path, "message_log", self.max_bytes_per_batch
        )
        return messages_df.filter(F.col("topic").isin(*topics))

    def publish(self, messages_df: DataFrame, topic: str, label: str = "") -> None:
        # Each task writes to its own log partition, so offsets need no coordination.
        # Partition IDs derive from epoch milliseconds, so consumers can prune old ones by range.
        first_partition = time.time_ns() // 1_000_000 * _MAX_WRITING_TASKS
        records_df = messages_df.select(
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_COUNTER_MASK)
            .alias("msg_offset"),
            (F.spark_partition_id() + first_partition).alias("msg_partition"),
            F.lit(topic).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("message").cast("binary").alias("msg_value"),
            F.current_timestamp().alias("msg_time"),
            F.lit(0).alias("msg_time_type"),
        )
        self._table.append(records_df, label and f"{label}.{topic}")


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log that uses the ``spark-sql-kafka`` connector.

    ``options`` are passed to the connector, e.g. credentials or ``minPartitions``. Spark's Kafka
    sink is at-least-once, so a retried publish may produce duplicates regardless of its label.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self, *topics: str) -> DataFrame:
        return self._subscribe(self.spark.read, topics)

    def stream(self, *topics: str) -> DataFrame:
        limit = BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self._subscribe(
            self.spark.readStream.option("maxOffsetsPerTrigger", limit), topics
        )

    def publish(self, messages_df: DataFrame, topic: str, label: str = "") -> None:
        values_df = messages_df.select(F.col("message").cast("binary").alias("value"))
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": topic,
            **self.options,
        }
        values_df.write.format(self.connector).options(**options).mode("append").save()

    def _subscribe(self, reader, topics: tuple[str, ...]) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Without this, a topic with one partition would be read by one task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }
        return (
            reader.format(self.connector)
            .options(**options)
            .load()
            .select(
                F.col("offset").alias("msg_offset"),
                F.col("partition").cast("bigint").alias("msg_partition"),
                "topic",
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
                F.col("timestamp").alias("msg_time"),
                F.col("timestampType").alias("msg_time_type"),
            )
        )


def recorded_log(spark: SparkSession, data_dir: str) -> FolderLog:
    """Return a log backed by the data directory's ``message_log`` table."""
    return FolderLog(spark, input_path(data_dir, "message_log"))
