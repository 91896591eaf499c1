"""Queries that run each streaming job from empty state until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barograph.schemas import HOURLY_HISTORY, MESSAGE_KEY, STAGING, TOPIC
from barograph.sources.dataset import Dataset
from barograph.sources.warehouse import Warehouse
from barograph.streaming import alerts, facts, monitors, recovery


def stream_resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic with a simulated crash, restart and full replay, and return the staged rows."""
    warehouse = Warehouse.scratch(spark)
    recovery.run_recovery_drill(
        recovery.stream_in_batches(Dataset(spark, data_dir).topic), warehouse
    )
    return warehouse.staging.read().select(
        *MESSAGE_KEY, "id", "city_name", "raw_payload"
    )


def stream_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic directly into the hourly fact table and return its rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.follow_hourly_fact(dataset.stream(TOPIC), dataset.cities, warehouse)
    return warehouse.hourly.read().select(*HOURLY_HISTORY.columns)


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the daily fact table, recomputing days that receive late readings."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts.follow_facts(dataset.stream(TOPIC), dataset.cities, warehouse)
    return warehouse.daily.read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's latest conditions. Late backfills never overwrite newer readings."""
    dataset = Dataset(spark, data_dir)
    return facts.follow_latest_conditions(
        dataset.stream(TOPIC), dataset.cities, Warehouse.scratch(spark)
    )


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, redeliveries and bytes per partition in ten-minute windows."""
    deliveries_df = Dataset(spark, data_dir).stream(TOPIC)
    return monitors.follow_throughput(deliveries_df, Warehouse.scratch(spark))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's published messages, splitting on gaps longer than 90 minutes."""
    deliveries_df = Dataset(spark, data_dir).stream(TOPIC)
    return monitors.follow_feed_sessions(deliveries_df, Warehouse.scratch(spark))


def stream_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sliding six-hour windows in which a city had at least 20 mm of precipitation."""
    readings_df = Dataset(spark, data_dir).stream(HOURLY_HISTORY)
    return alerts.follow_rain_alerts(readings_df, Warehouse.scratch(spark))


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each published message as staged on time, staged late or never staged."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return monitors.follow_delivery_audit(
        dataset.stream(TOPIC), dataset.stream(STAGING), warehouse
    )
