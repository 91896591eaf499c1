"""Exactly-once loading of topic messages into either staging or quarantine."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.operators.numbering import number_interleaved
from barograph.operators.offsets import get_offset_ranges, filter_by_offset_ranges
from barograph.plans.messages import deduplicate_messages, inspect_messages
from barograph.schemas import MESSAGE_KEY
from barograph.session import (
    cached,
    run_concurrently,
    get_shuffle_partitions,
    choose_task_count,
)
from barograph.sources.warehouse import Warehouse
from barograph.streaming.drain import process_available_batches
from barograph.streaming.settled import FinalizedStaging

log = logging.getLogger(__name__)

CONSUMER = "staging_loader"

TASK_BYTES_SETTING = "spark.barograph.loadTaskBytes"
DEFAULT_TASK_BYTES = 64 * 2**20

# Approximate size of a delivery excluding its key and value: topic, partition, offset and timestamp.
_ENVELOPE_BYTES = 32


@dataclass(frozen=True)
class LoadReport:
    """Counts of deliveries read and of new rows written to staging and quarantine."""

    delivered: int = 0
    inserted: int = 0
    quarantined: int = 0

    @property
    def duplicates(self) -> int:
        """Number of deliveries whose message was already stored."""
        return self.delivered - self.inserted - self.quarantined

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(*map(sum, zip(astuple(self), astuple(other), strict=True)))


def load_staging(
    deliveries: DataFrame,
    warehouse: Warehouse,
    consumer: str = CONSUMER,
    on_batch: Callable[[LoadReport], None] | None = None,
) -> LoadReport:
    """Load all available deliveries into staging, resuming from the checkpoint of ``consumer``.

    A new ``consumer`` name replays the topic. ``on_batch`` is called after each batch is written
    and before it is checkpointed. Concurrent loads with the same name run one at a time.
    """
    reports = []

    def write_batch(batch_df: DataFrame, _: int) -> None:
        reports.append(stage_deliveries(batch_df, warehouse))
        if on_batch:
            on_batch(reports[-1])

    with warehouse.lease(f"consumer_{consumer}"):
        process_available_batches(
            deliveries, warehouse.progress_path(consumer), write_batch
        )
    total = sum(reports, LoadReport())
    log.info("Of %d deliveries, %d were inserted and %d quarantined", *astuple(total))
    return total


def stage_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Write a batch's new messages to staging or quarantine. The first write wins.

    Messages are looked up by partition and offset, not compared with the highest stored offset,
    so gaps left by an earlier partial write are also filled. A lease serializes concurrent loaders.
    """
    spark = warehouse.spark
    key_columns = list(MESSAGE_KEY)
    is_loadable = F.isnull("reason")
    quarantine_columns = {
        name: F.when(~is_loadable, F.col(name)) for name in ("msg_key", "msg_value")
    }
    deliveries, delivery_count, min_tasks = _repartition_by_size(deliveries)
    inspected_df = inspect_messages(deliveries).withColumns(quarantine_columns)
    with warehouse.lease("staging") as lease, cached(inspected_df):
        finalized = FinalizedStaging.of(warehouse)
        offset_ranges, max_recent_id = run_concurrently(
            spark,
            lambda: get_offset_ranges(inspected_df),
            lambda: warehouse.highest_staging_id(after=finalized.through),
        )
        staged_df = warehouse.staged(
            after=None if finalized.may_hold(offset_ranges) else finalized.through
        )
        existing_keys = staged_df.select(key_columns).unionByName(
            warehouse.quarantine.read().select(key_columns)
        )
        new_deliveries = _filter_new_deliveries(
            inspected_df,
            filter_by_offset_ranges(existing_keys, offset_ranges),
            min_tasks,
        )
        new_messages = deduplicate_messages(
            new_deliveries.select(*key_columns, is_loadable.alias("loadable"))
        )
        outcome_counts = new_messages.agg(
            F.count_if("loadable"), F.count_if(~F.col("loadable"))
        )
        report = LoadReport(delivery_count, *outcome_counts.first())

        def write_staging() -> None:
            if report.inserted:
                first_id = max(finalized.highest_id, max_recent_id) + 1
                rows = _staging_rows(
                    new_deliveries.filter(is_loadable), first_id, report.inserted
                )
                warehouse.staging.append(rows, arranged=True)

        def write_quarantine() -> None:
            if report.quarantined:
                warehouse.quarantine.append(
                    deduplicate_messages(new_deliveries.filter(~is_loadable))
                )

        lease.confirm()
        run_concurrently(spark, write_staging, write_quarantine)
    return report


def _repartition_by_size(deliveries: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the deliveries, their count, and the minimum number of tasks for their total size.

    Repartitions if any partition exceeds the per-task byte limit. A scan sizes its partitions by
    compressed file size, which greatly underestimates the size of JSON payloads.
    """
    max_task_bytes = int(
        deliveries.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    key_bytes, value_bytes = (
        F.zeroifnull(F.octet_length(name)) for name in ("msg_key", "msg_value")
    )
    delivery_count, total_bytes, largest_partition_bytes = (
        deliveries.groupBy(F.spark_partition_id())
        .agg(
            F.count("*").alias("count"),
            F.sum(key_bytes + value_bytes + _ENVELOPE_BYTES).alias("bytes"),
        )
        .agg(F.sum("count"), F.sum("bytes"), F.max("bytes"))
        .first()
    )
    min_tasks = math.ceil((total_bytes or 0) / max_task_bytes)
    if delivery_count and largest_partition_bytes > max_task_bytes:
        parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
        deliveries = deliveries.repartitionByRange(
            max(min_tasks, parallelism), *MESSAGE_KEY
        )
    return deliveries, delivery_count or 0, min_tasks


def _filter_new_deliveries(
    deliveries: DataFrame, existing_keys: DataFrame, min_tasks: int
) -> DataFrame:
    """Return the deliveries whose partition and offset are not in ``existing_keys``.

    By default, a join to a large table shuffles every payload into the session's number of shuffle
    partitions, regardless of batch size and even if that table is empty after filtering.
    """
    if existing_keys.isEmpty():
        return deliveries
    if min_tasks > get_shuffle_partitions(deliveries.sparkSession):
        deliveries = deliveries.repartition(min_tasks, *MESSAGE_KEY)
    return deliveries.join(existing_keys, list(MESSAGE_KEY), "left_anti")


def _staging_rows(deliveries: DataFrame, first_id: int, messages: int) -> DataFrame:
    """Build staging rows, using one shuffle to deduplicate and give files disjoint offset ranges."""
    num_tasks = choose_task_count(deliveries.sparkSession, messages)
    payloads = deliveries.select(*MESSAGE_KEY, "city_name", "raw_payload")
    deduplicated_df = deduplicate_messages(
        payloads.repartitionByRange(num_tasks, *MESSAGE_KEY)
    )
    numbered_df = number_interleaved(deduplicated_df, "id", first_id, num_tasks)
    return numbered_df.withColumn("ingested_at", F.current_timestamp())
