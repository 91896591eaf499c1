"""Reconcile the Kafka topic with staging: load metrics, consumer lag and offset gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.operators.documents import repartition_documents
from barograph.operators.offsets import get_offset_ranges, filter_by_offset_ranges
from barograph.operators.ordered import OrderedGroups
from barograph.operators.ranking import ensure_total_row
from barograph.plans.messages import deduplicate_messages, inspect_messages, message_key
from barograph.schemas import MESSAGE_KEY

_WORD_BITS = 64


def compute_load_metrics(deliveries: DataFrame, staging: DataFrame) -> DataFrame:
    """Count ``deliveries`` by load outcome per partition. The null partition holds the totals."""
    inspected = inspect_messages(repartition_documents(deliveries))
    classified = inspected.select(*MESSAGE_KEY, F.isnull("reason").alias("loadable"))
    is_loadable = F.col("loadable")
    delivery_count = F.col("deliveries")
    inserted = (is_loadable & ~F.col("is_staged")).cast("bigint")
    metrics = (
        _with_is_staged(deduplicate_messages(classified), deliveries, staging)
        .rollup("kafka_partition")
        .agg(
            F.sum(delivery_count).alias("delivered"),
            F.sum(inserted).alias("inserted"),
            F.sum(F.when(is_loadable, delivery_count - inserted).otherwise(0)).alias(
                "duplicates"
            ),
            F.sum(F.when(is_loadable, 0).otherwise(delivery_count)).alias("rejected"),
        )
    )
    return ensure_total_row(metrics, "kafka_partition", metrics.columns[1:])


def compute_consumer_lag(deliveries: DataFrame, staging: DataFrame) -> DataFrame:
    """Count messages pending after, and skipped before, each partition's highest staged offset."""
    offset = F.col("kafka_offset")
    max_staged_offsets = staging.groupBy("kafka_partition").agg(
        F.max(offset).alias("staged_offset")
    )
    messages = deduplicate_messages(deliveries.select(*MESSAGE_KEY, "published_at"))
    is_pending = F.isnull("staged_offset") | (offset > F.col("staged_offset"))
    backlog = (
        _with_is_staged(messages, deliveries, staging)
        .join(max_staged_offsets, "kafka_partition", "left")
        .groupBy("kafka_partition")
        .agg(
            F.max(offset).alias("end_offset"),
            F.count_if(is_pending).alias("pending"),
            F.count_if(~is_pending & ~F.col("is_staged")).alias("skipped"),
            F.min(F.when(is_pending, F.col("published_at"))).alias("oldest_pending_at"),
        )
    )
    return max_staged_offsets.join(backlog, "kafka_partition", "full").fillna(
        0, ["pending", "skipped"]
    )


def find_offset_gaps(deliveries: DataFrame, staging: DataFrame) -> DataFrame:
    """Find gaps between staged offsets and count the missing messages still in the topic."""
    offset = F.col("kafka_offset")
    is_staged = F.col("is_staged")
    ordered_groups = OrderedGroups.sorted_by(
        _find_gap_markers(deliveries, staging), ["kafka_partition"], ["kafka_offset"]
    )
    previous_staged = F.col("staged_before")
    next_staged = F.col("staged_after")
    return (
        ordered_groups.max_before("staged_before", F.when(is_staged, offset))
        .rows.filter(previous_staged.isNotNull() & ~F.col("continues_run"))
        .groupBy("kafka_partition", "staged_before")
        .agg(
            F.min(F.when(is_staged, offset)).alias("staged_after"),
            F.count_if(~is_staged).alias("still_in_topic"),
        )
        .filter(next_staged - 1 > previous_staged)
        .select(
            "kafka_partition",
            (previous_staged + 1).alias("first_missing"),
            (next_staged - 1).alias("last_missing"),
            (next_staged - 1 - previous_staged).alias("missing"),
            "still_in_topic",
        )
    )


def find_misrouted_messages(deliveries: DataFrame) -> DataFrame:
    """Return cities whose loadable messages aren't all keyed by city name, or span partitions.

    Kafka only guarantees order within a partition, so these cities' records may be out of order.
    """
    is_miskeyed = ~F.col("msg_key").eqNullSafe(message_key(F.col("city_name")))
    return (
        inspect_messages(repartition_documents(deliveries))
        .filter(F.isnull("reason"))
        .select(*MESSAGE_KEY, "city_name", is_miskeyed.alias("is_miskeyed"))
        .distinct()
        .groupBy("city_name")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_miskeyed").alias("wrong_keys"),
            F.count_distinct("kafka_partition").alias("partitions"),
        )
        .filter((F.col("wrong_keys") > 0) | (F.col("partitions") > 1))
    )


def _with_is_staged(
    messages: DataFrame, deliveries: DataFrame, staging: DataFrame
) -> DataFrame:
    """Add ``is_staged``, reading only staging rows within the deliveries' offset ranges."""
    staged_keys = (
        filter_by_offset_ranges(staging, get_offset_ranges(deliveries))
        .select(*MESSAGE_KEY)
        .distinct()
    )
    return messages.join(
        staged_keys.withColumn("is_staged", F.lit(True)), list(MESSAGE_KEY), "left"
    ).fillna({"is_staged": False})


def _find_gap_markers(deliveries: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the endpoints of contiguous staged offset ranges and the offsets of unstaged messages.

    Offsets are packed into 64-bit words before the shuffle, and the interior of a staged range is
    never unpacked. This excludes about 31 of every 32 staging rows from the sort.
    """
    offset = F.col("kafka_offset")
    bit_index = F.pmod(offset, F.lit(_WORD_BITS))
    offset_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )

    def encode_offsets(
        df: DataFrame, staged_bit: Column, published_bit: Column
    ) -> DataFrame:
        base_offset = (offset - bit_index).alias("word")
        return df.select(
            "kafka_partition",
            base_offset,
            staged_bit.alias("s"),
            published_bit.alias("p"),
        )

    bitmasks = (
        encode_offsets(staging, offset_bit, F.lit(0))
        .unionByName(encode_offsets(deliveries, F.lit(0), offset_bit))
        .groupBy("kafka_partition", "word")
        .agg(F.bit_or("s").alias("staged"), F.bit_or("p").alias("published"))
    )
    staged_mask = F.col("staged")
    continuation_mask = staged_mask.bitwiseAND(F.shiftleft(staged_mask, 1))
    interior_mask = continuation_mask.bitwiseAND(F.shiftrightunsigned(staged_mask, 1))
    marker_mask = staged_mask.bitwiseOR(F.col("published")).bitwiseXOR(interior_mask)
    return (
        bitmasks.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        )
        .filter(F.bit_get(marker_mask, "bit") == 1)
        .select(
            "kafka_partition",
            (F.col("word") + F.col("bit")).alias("kafka_offset"),
            (F.bit_get(staged_mask, "bit") == 1).alias("is_staged"),
            (F.bit_get(continuation_mask, "bit") == 1).alias("continues_run"),
        )
    )
