"""Streaming monitors for topic throughput, per-city outages and message delivery outcomes.

The first two append a narrow projection of each batch to a ledger and re-aggregate only the
affected windows. The ledger is deduplicated on read, so appending a batch twice is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.clock import MINUTE, floor_timestamp
from barograph.operators.documents import repartition_documents
from barograph.plans.messages import inspect_messages
from barograph.schemas import (
    MESSAGE_KEY,
    MESSAGE_POSITION,
    Partitioning,
    TableDefinition,
    partition_by_utc_date,
)
from barograph.session import cached, materialize_lookup_table
from barograph.sources.table import Table
from barograph.sources.warehouse import Warehouse
from barograph.streaming.drain import process_available_batches

AREA = "monitoring"

THROUGHPUT_WINDOW = 10 * MINUTE
SESSION_GAP = 90 * MINUTE
STAGING_DEADLINE = 15 * MINUTE

_BY_WINDOW_DATE = partition_by_utc_date("window_date", "window_start")

DELIVERY_LEDGER = TableDefinition(
    "delivery_ledger",
    {
        "window_start": "timestamp_ltz",
        **MESSAGE_POSITION,
        "batch_id": "bigint",
        "deliveries": "bigint",
        "value_bytes": "bigint",
    },
    key=("window_start", *MESSAGE_KEY, "batch_id"),
    partitioning=_BY_WINDOW_DATE,
)

THROUGHPUT = TableDefinition(
    "topic_throughput",
    {
        "window_start": "timestamp_ltz",
        "kafka_partition": "int",
        "deliveries": "bigint",
        "messages": "bigint",
        "value_bytes": "bigint",
    },
    key=("window_start", "kafka_partition"),
    partitioning=_BY_WINDOW_DATE,
)

PUBLICATION_LEDGER = TableDefinition(
    "publication_ledger",
    {
        "window_start": "timestamp_ltz",
        **MESSAGE_POSITION,
        "city_name": "string",
        "published_at": "timestamp_ltz",
    },
    key=("window_start", *MESSAGE_KEY),
    partitioning=_BY_WINDOW_DATE,
)

FEED_ACTIVITY = TableDefinition(
    "feed_activity",
    {
        "window_start": "timestamp_ltz",
        "city_name": "string",
        "first_published_at": "timestamp_ltz",
        "last_published_at": "timestamp_ltz",
        "messages": "bigint",
    },
    key=("window_start", "city_name"),
    partitioning=_BY_WINDOW_DATE,
)

# The two audit inputs share only the Kafka position, so partition by blocks of 2**24 offsets.
DELIVERY_AUDIT = TableDefinition(
    "delivery_audit",
    {
        **MESSAGE_POSITION,
        "published_at": "timestamp_ltz",
        "staging_id": "bigint",
        "ingested_at": "timestamp_ltz",
    },
    key=MESSAGE_KEY,
    partitioning=Partitioning(
        "offset_block",
        lambda: F.concat_ws("_", "kafka_partition", F.shiftright("kafka_offset", 24)),
        "string",
    ),
)


def follow_throughput(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update and return deliveries, distinct messages and bytes per partition and 10-minute window."""
    ledger = warehouse.table(AREA, DELIVERY_LEDGER)
    throughput_table = warehouse.table(AREA, THROUGHPUT)
    message_columns = ["window_start", *MESSAGE_KEY, "value_bytes"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = batch_df.groupBy(*message_columns).agg(
            F.count("*").alias("deliveries")
        )
        throughput_table.upsert(
            _append_to_ledger(entries.withColumn("batch_id", F.lit(batch_id)), ledger)
            .groupBy(*message_columns)
            .agg(F.sum("deliveries").alias("deliveries"))
            .groupBy(*THROUGHPUT.key)
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.count("*").alias("messages"),
                F.sum("value_bytes").alias("value_bytes"),
            )
        )

    delivery_sizes = deliveries.select(
        floor_timestamp(F.col("published_at"), THROUGHPUT_WINDOW).alias("window_start"),
        *MESSAGE_KEY,
        F.zeroifnull(F.octet_length("msg_value")).alias("value_bytes"),
    )
    process_available_batches(
        delivery_sizes, warehouse.progress_path(THROUGHPUT.name), write_batch
    )
    return throughput_table.read().select(*THROUGHPUT.columns)


def follow_feed_sessions(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update each city's publishing activity and return its sessions, split on inactivity gaps.

    Activity is pre-aggregated into windows of length ``SESSION_GAP``, so no session can split
    within a window. Sessionization then reads at most 16 rows per city per day at any volume.
    """
    ledger = warehouse.table(AREA, PUBLICATION_LEDGER)
    activity_table = warehouse.table(AREA, FEED_ACTIVITY)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        publications = (
            inspect_messages(repartition_documents(batch_df))
            .filter(F.isnull("reason"))
            .withColumn(
                "window_start", floor_timestamp(F.col("published_at"), SESSION_GAP)
            )
            .select(*PUBLICATION_LEDGER.columns)
        )
        activity_table.upsert(
            _append_to_ledger(publications, ledger)
            .groupBy(*FEED_ACTIVITY.key)
            .agg(
                F.min("published_at").alias("first_published_at"),
                F.max("published_at").alias("last_published_at"),
                F.count("*").alias("messages"),
            )
        )

    process_available_batches(
        deliveries, warehouse.progress_path(FEED_ACTIVITY.name), write_batch
    )
    return _sessionize(activity_table.read())


def follow_delivery_audit(
    deliveries: DataFrame, staging_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Reconcile deliveries with staging and label each message 'on_time', 'late' or 'not_staged'.

    The audit table stores whichever side arrives first until its match arrives. A stream-stream
    outer join would need a watermark and would miss messages staged after it.
    """
    table = warehouse.table(AREA, DELIVERY_AUDIT)

    def merge_audit_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*MESSAGE_KEY)
            .agg(
                F.min("published_at").alias("published_at"),
                F.min("staging_id").alias("staging_id"),
                F.min_by("ingested_at", "staging_id").alias("ingested_at"),
            )
        )

    audit_events = deliveries.select(*MESSAGE_KEY, "published_at").unionByName(
        staging_df.select(*MESSAGE_KEY, F.col("id").alias("staging_id"), "ingested_at"),
        allowMissingColumns=True,
    )
    checkpoint_path = warehouse.progress_path(DELIVERY_AUDIT.name)
    process_available_batches(
        audit_events,
        checkpoint_path,
        lambda batch_df, _: table.merge(batch_df, merge_audit_rows),
    )

    ingestion_delay = F.unix_micros("ingested_at") - F.unix_micros("published_at")
    outcome = (
        F.when(F.isnull("staging_id"), "not_staged")
        .when(ingestion_delay > STAGING_DEADLINE, "late")
        .otherwise("on_time")
    )
    published_df = table.read().filter(F.isnotnull("published_at"))
    return published_df.select(*DELIVERY_AUDIT.columns, outcome.alias("outcome"))


def _append_to_ledger(entries: DataFrame, ledger: Table) -> DataFrame:
    """Append entries and return the deduplicated ledger rows for the affected windows."""
    with cached(entries):
        ledger.append(entries)
        windows = materialize_lookup_table(entries.select("window_start").distinct())
    return (
        ledger.read_beside(windows)
        .join(windows, "window_start", "left_semi")
        .distinct()
    )


def _sessionize(activity_df: DataFrame) -> DataFrame:
    city_window = Window.partitionBy("city_name").orderBy("window_start")
    previous_published_at = F.lag("last_published_at").over(city_window)
    gap = F.unix_micros("first_published_at") - F.unix_micros(previous_published_at)
    return (
        activity_df.withColumn("breaks", gap > SESSION_GAP)
        .withColumn("session", F.count_if("breaks").over(city_window))
        .groupBy("city_name", "session")
        .agg(
            F.min("first_published_at").alias("first_published_at"),
            F.max("last_published_at").alias("last_published_at"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )
