"""Monitoring queries for the topic and the staging loader."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barograph.jobs.reporting import write_sketches
from barograph.plans import arrivals, delivery, sketches
from barograph.sources.dataset import Dataset
from barograph.sources.warehouse import Warehouse


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a load's inserted, duplicate and rejected deliveries, per partition and in total."""
    dataset = Dataset(spark, data_dir)
    return delivery.compute_load_metrics(dataset.topic, dataset.staging)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the staging loader's consumer lag and skipped message count per partition."""
    dataset = Dataset(spark, data_dir)
    return delivery.compute_consumer_lag(dataset.topic, dataset.staging)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from staging and count the offsets the topic can still replay."""
    dataset = Dataset(spark, data_dir)
    return delivery.find_offset_gaps(dataset.topic, dataset.staging)


def misrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose messages have the wrong key or span partitions, which breaks ordering."""
    return delivery.find_misrouted_messages(Dataset(spark, data_dir).topic)


def stale_cities(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find cities with no new data for at least two hours, or with no data at all."""
    dataset = Dataset(spark, data_dir)
    return arrivals.find_stale_cities(dataset.staging, dataset.cities, as_of=as_of)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of fetch-to-staging latency per load hour."""
    return arrivals.compute_ingest_latency(Dataset(spark, data_dir).staging)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and lateness of out-of-order readings in staging, per city."""
    return arrivals.summarize_late_arrivals(Dataset(spark, data_dir).staging)


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised temperature, with its validity period."""
    return arrivals.build_revision_history(Dataset(spark, data_dir).staging)


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per load date, then estimate daily and cumulative distinct reading counts."""
    sketches_df = write_sketches(
        Dataset(spark, data_dir).staging, Warehouse.scratch(spark)
    )
    return sketches.estimate_distinct_readings(sketches_df)


def approx_busiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that appear in roughly 1% or more of staged rows, without counting every name."""
    return sketches.find_frequent_cities(Dataset(spark, data_dir).staging)
