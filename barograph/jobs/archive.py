"""Archive old staging rows."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.schemas import STAGING
from barograph.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ArchiveMismatchError(RuntimeError):
    """Raised when the archive lacks exactly one copy of each source row. Staging is unchanged."""


def archive_staging(warehouse: Warehouse, cutoff_date: date) -> list[str]:
    """Move rows loaded before ``cutoff_date`` (UTC) to the archive and return their load dates.

    Rows are copied and verified before they are deleted from staging. A rerun copies only the
    missing rows, so an interruption at any point causes no data loss or duplicates.
    """
    staging = warehouse.staging
    archive = warehouse.archive
    expired_partitions = [
        partition
        for partition in staging.partitions()
        if partition < cutoff_date.isoformat()
    ]
    load_dates = staging.partitions_of(staging.read(expired_partitions))
    if not load_dates:
        return []

    source_df = staging.read(load_dates)
    archive.append(source_df.join(archive.read(load_dates), "id", "left_anti"))
    mismatch_count = _find_archive_mismatches(
        source_df, archive.read(load_dates)
    ).count()
    if mismatch_count:
        raise ArchiveMismatchError(
            f"{mismatch_count} rows are missing, altered or repeated in the archive"
        )
    staging.empty_partitions(load_dates)
    log.info("Archived %d load dates, up to %s", len(load_dates), load_dates[-1])
    return load_dates


def summarise_storage(warehouse: Warehouse) -> DataFrame:
    """Return the row count, id range and payload size per load date in the archive and staging."""
    return (
        warehouse.archive.read()
        .withColumn("store", F.lit("archive"))
        .unionByName(warehouse.staging.read().withColumn("store", F.lit("staging")))
        .groupBy("store", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(F.octet_length("raw_payload")).alias("payload_bytes"),
        )
    )


def _find_archive_mismatches(source_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    fingerprint = ["id", F.xxhash64(*STAGING.columns).alias("content")]
    archived_once_df = (
        archived_df.groupBy(*fingerprint).count().filter(F.col("count") == 1)
    )
    return source_df.select(*fingerprint).join(
        archived_once_df, ["id", "content"], "left_anti"
    )
