"""Message topics backed by Kafka or by a Parquet directory that emulates it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph import schemas
from barograph.operators.numbering import number_rows_by_group
from barograph.operators.offsets import MAX_OFFSET, OffsetRange, filter_by_offset_ranges
from barograph.session import MAX_ROWS_PER_TASK, new_scratch_path
from barograph.sources import files
from barograph.sources.lease import Lease

TOPIC_NAME = "weather_raw"


class Topic(Protocol):
    """A partitioned log of keyed messages."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each row's binary ``msg_key`` and ``msg_value``, raising on failure."""

    def stream(self) -> DataFrame:
        """Stream messages as ``schemas.TOPIC`` rows, from the earliest offset on the first run."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The ``spark-sql-kafka`` connector must be on Spark's classpath.

    ``client_options`` are Kafka client properties without Spark's ``kafka.`` prefix.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    messages_per_batch: int = 100_000_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame) -> None:
        """Send the messages and wait for all in-sync replicas to acknowledge them."""
        records_df = messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        records_df.write.format("kafka").options(**self.producer_options()).save()

    def stream(self) -> DataFrame:
        """Stream messages. Offsets are tracked in the query's checkpoint, not on the brokers."""
        records_df = (
            self.spark.readStream.format("kafka")
            .options(**self.consumer_options())
            .load()
        )
        return from_kafka_records(records_df)

    def producer_options(self) -> dict[str, str]:
        """Return the Kafka writer options."""
        return {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self._client(),
        }

    def consumer_options(self) -> dict[str, str]:
        """Return the Kafka reader options, which split a hot partition across several tasks."""
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": str(MAX_ROWS_PER_TASK),
            **self._client(),
        }

    def _client(self) -> dict[str, str]:
        properties = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in properties.items()}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``schemas.TOPIC``."""
    columns = ["key", "value", "topic", "partition", "offset", "timestamp"]
    return records_df.select(*columns).toDF(*schemas.TOPIC.columns)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for deployments without a broker. A lease serializes publishers."""

    spark: SparkSession
    path: str
    partitions: int = 8
    files_per_batch: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> FolderTopic:
        """Return a new, empty topic in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages, hash partitioning by key and assigning offsets in row order."""
        partition = F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)).cast("int")
        routed_df = messages_df.select(
            "msg_key", "msg_value", partition.alias("kafka_partition")
        )
        numbered_df = number_rows_by_group(
            routed_df, "place", "kafka_partition", [0] * self.partitions
        )
        with Lease(self.spark, f"{self.path}/_lease") as lease:
            base_offset = F.lit(np.array(self._next_offsets(), np.int64))[
                F.col("kafka_partition")
            ]
            records_df = numbered_df.withColumns(
                {
                    "topic": F.lit(TOPIC_NAME),
                    "kafka_offset": base_offset + F.col("place"),
                    "published_at": F.current_timestamp(),
                }
            )
            lease.confirm()
            files.isolated_writer(
                records_df.select(*schemas.TOPIC.columns), "append"
            ).parquet(self.path)

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        files.make_dirs(self.spark, self.path)
        return self.spark.read.schema(schemas.TOPIC.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream messages, oldest file first."""
        files.make_dirs(self.spark, self.path)
        return files.stream_parquet(
            self.spark, self.path, schemas.TOPIC.schema, self.files_per_batch
        )

    def _next_offsets(self) -> list[int]:
        """Return the next available offset for each partition.

        The data files are the source of truth. The previous result is only a lower bound, which
        lets the scan skip older messages using Parquet statistics.
        """
        marker = files.ProgressMarker(self.spark, f"{self.path}/_next_offsets.json")
        offsets = ((marker.read() or []) + [0] * self.partitions)[: self.partitions]
        scan_ranges = [
            OffsetRange(index, start, MAX_OFFSET) for index, start in enumerate(offsets)
        ]
        max_offsets_df = (
            filter_by_offset_ranges(self.read(), scan_ranges)
            .groupBy("kafka_partition")
            .max("kafka_offset")
        )
        for partition, max_offset in max_offsets_df.filter(
            F.col("kafka_partition") < self.partitions
        ).collect():
            offsets[partition] = max(offsets[partition], max_offset + 1)
        marker.write(offsets)
        return offsets
