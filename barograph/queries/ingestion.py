"""Ingestion queries, from the city registry and API responses through the topic into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph import schemas
from barograph.functions.clock import parse_instant
from barograph.jobs import batches, ingest
from barograph.plans import drift, feeds, messages, quality, requests, responses
from barograph.session import run_concurrently
from barograph.sources.dataset import Dataset
from barograph.sources.replay import RecordedService
from barograph.sources.topic import FolderTopic
from barograph.sources.warehouse import Warehouse
from barograph.streaming import staging


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live and history requests for every registered city."""
    return requests.build_request_table(Dataset(spark, data_dir).registry)


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both requests per city against the recorded service and return the landed responses."""
    dataset = Dataset(spark, data_dir)
    landing = Warehouse.scratch(spark).landing("replay")
    requests_df = requests.build_request_table(dataset.registry)
    return ingest.land_responses(
        requests_df, RecordedService(dataset.recordings), landing
    )


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API calls that failed and produced no readings, with the failure reason."""
    live_df, history_df = _load_calls(spark, data_dir)
    return responses.failures(live_df.unionByName(history_df))


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one retry request for each city and feed with an unresolved, retryable failure."""
    live_df, history_df = _load_calls(spark, data_dir)
    return responses.build_retry_requests(
        live_df.unionByName(history_df), Dataset(spark, data_dir).registry
    )


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures and published readings for both feeds, per city and in total."""
    live_df, history_df = _load_calls(spark, data_dir)
    return responses.compute_publish_metrics(live_df.unionByName(history_df))


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service failures and cities not recovered by a retry, per feed and UTC hour."""
    live_df, history_df = _load_calls(spark, data_dir)
    return responses.compute_service_availability(live_df.unionByName(history_df))


def flatten_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the hourly job and return the reading it would publish for each valid response."""
    live_df, _ = _load_calls(spark, data_dir)
    return responses.readings(live_df).select("request_id", *schemas.READINGS.columns)


def unnest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill job and return its readings, keyed by request ID and position."""
    _, history_df = _load_calls(spark, data_dir)
    return responses.readings(history_df).select(
        "request_id", "position", *schemas.READINGS.columns
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live and backfilled readings, keeping the latest record per city and reading time."""
    return feeds.merge_feeds(*_load_calls(spark, data_dir))


def live_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backfilled values with the live readings for the same time, per city."""
    return feeds.compare_live_to_history(*_load_calls(spark, data_dir))


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast day that backfills discard against live temperature readings."""
    return feeds.compute_forecast_error(*_load_calls(spark, data_dir))


def utc_hourly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hottest and coldest city per UTC hour, using simultaneous live readings."""
    live_df, _ = _load_calls(spark, data_dir)
    return feeds.find_utc_hourly_extremes(live_df)


def ingest_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on an empty topic and staging table and return the staged readings."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic.scratch(spark)
    ingest.ingest_current(dataset.current_responses, dataset.registry, topic, warehouse)
    return _read_staged_readings(warehouse).select(*schemas.READINGS.columns)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill job on an empty topic and staging table and return the staged readings."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic.scratch(spark)
    ingest.backfill_history(
        dataset.history_responses, dataset.registry, topic, warehouse
    )
    return _read_staged_readings(warehouse).select(*schemas.READINGS.columns)


def overlapping_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly and backfill jobs concurrently and return staged rows with JSON value types."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic.scratch(spark)
    run_concurrently(
        spark,
        lambda: ingest.ingest_current(
            dataset.current_responses, dataset.registry, topic, warehouse
        ),
        lambda: ingest.backfill_history(
            dataset.history_responses, dataset.registry, topic, warehouse
        ),
    )
    type_cols = [
        F.map_from_entries("shape")[name] for name in ("time", *schemas.MEASURES)
    ]
    return drift.with_field_types(_read_staged_readings(warehouse)).select(
        *("id", *schemas.MESSAGE_KEY, "raw_payload"),
        *("city_name", "fetched_at", "local_time", *schemas.MEASURES),
        F.concat_ws(",", *type_cols).alias("value_types"),
    )


def load_checked_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch of flat readings with all three quality checks and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    report = batches.load_checked_batch(
        dataset.readings, dataset.cities, warehouse, "trial"
    )
    return report.loaded.withColumn("outcome", F.lit(quality.LOADED)).unionByName(
        report.refused
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batch of flat readings to an empty topic and return the decoded messages."""
    topic = FolderTopic.scratch(spark)
    topic.publish(messages.encode_readings(Dataset(spark, data_dir).readings))
    return messages.decode_readings(topic.read())


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into a copy of the staging table and return all rows, flagging new ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.staging.append(dataset.staging)
    staging.load_staging(dataset.stream(schemas.TOPIC), warehouse)
    is_new = F.coalesce(
        F.col("id") > dataset.staging.agg(F.max("id")).scalar(), F.lit(True)
    )
    return warehouse.staging.read().select(
        *schemas.STAGING.columns, is_new.alias("is_new")
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into an empty staging table and return quarantined messages with reasons."""
    warehouse = Warehouse.scratch(spark)
    staging.stage_deliveries(Dataset(spark, data_dir).topic, warehouse)
    return warehouse.quarantine.read().select(
        *schemas.MESSAGE_KEY,
        "reason",
        "deliveries",
        F.hex("msg_value").alias("value_hex"),
    )


def _load_calls(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    dataset = Dataset(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: responses.validate_live_responses(
            dataset.current_responses, dataset.registry
        ),
        lambda: responses.validate_history_responses(
            dataset.history_responses, dataset.registry
        ),
    )


def _read_staged_readings(warehouse: Warehouse) -> DataFrame:
    flattened_df = messages.with_flat_reading(
        warehouse.staging.read(), F.col("raw_payload")
    )
    return flattened_df.withColumn("fetched_at", parse_instant(F.col("fetched_at")))
