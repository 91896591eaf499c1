"""A drill that verifies the staging loader's crash recovery on a deployment's own storage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from barograph.session import new_scratch_path
from barograph.sources.topic import FolderTopic
from barograph.sources.warehouse import Warehouse
from barograph.streaming.staging import LoadReport, load_staging


@dataclass(frozen=True)
class DrillReport:
    """Load reports for the drill's four runs."""

    interrupted: LoadReport
    resumed: LoadReport
    idle: LoadReport
    replayed: LoadReport


def stream_in_batches(deliveries: DataFrame, num_batches: int = 2) -> DataFrame:
    """Copy recorded deliveries to the shared scratch directory and stream them in micro-batches."""
    spark = deliveries.sparkSession
    files_per_batch = spark.sparkContext.defaultParallelism
    topic = FolderTopic(spark, new_scratch_path(spark), files_per_batch=files_per_batch)
    deliveries.repartition(num_batches * files_per_batch).write.parquet(topic.path)
    return topic.stream()


def run_recovery_drill(deliveries: DataFrame, warehouse: Warehouse) -> DrillReport:
    """Check the loader's crash recovery and idempotency on a stream that receives no new data.

    The loader is interrupted after writing its first batch but before checkpointing it, restarted,
    run with no new data, and finally made to replay the topic. Raises unless the last two are no-ops.
    """
    batch_reports = []

    def simulate_crash(batch_report: LoadReport) -> None:
        batch_reports.append(batch_report)
        raise InterruptedError("Stopped on purpose by the recovery drill")

    try:
        load_staging(deliveries, warehouse, on_batch=simulate_crash)
    except StreamingQueryException:
        if not batch_reports:
            raise
    report = DrillReport(
        interrupted=sum(batch_reports, LoadReport()),
        resumed=load_staging(deliveries, warehouse),
        idle=load_staging(deliveries, warehouse),
        replayed=load_staging(deliveries, warehouse, consumer="recovery_drill"),
    )
    if report.idle.delivered or report.replayed.duplicates != report.replayed.delivered:
        raise RuntimeError(f"The loader did not recover cleanly: {report}")
    return report
