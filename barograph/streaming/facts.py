"""Streaming updates to the fact tables from the topic, using the same rules as the daily refresh."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.text import utf8_text
from barograph.jobs.refresh import merge_latest, roll_up
from barograph.operators.ranking import keep_latest
from barograph.plans.cleaning import (
    build_fact_candidates,
    to_fact_rows,
    parse_valid_readings,
)
from barograph.schemas import (
    CITY_BUCKETS,
    HOURLY_FACT,
    HOURLY_HISTORY,
    MESSAGE_KEY,
    RECENCY_COLUMNS,
)
from barograph.sources.warehouse import Warehouse
from barograph.streaming.drain import process_available_batches

LATEST_CONDITIONS = replace(
    HOURLY_FACT,
    name="latest_conditions",
    key=("city_id",),
    partitioning=CITY_BUCKETS,
    buckets=None,
    key_ranges=False,
)

_LATEST_ORDER_COLUMNS = ["reading_time", *RECENCY_COLUMNS]


def follow_hourly_fact(
    deliveries: DataFrame, cities: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert each batch into the hourly fact. Only a newer version replaces a stored reading."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        merge_latest(
            build_fact_candidates(_extract_payloads(batch_df), cities), warehouse
        )

    process_available_batches(
        deliveries, warehouse.progress_path("hourly_fact"), write_batch
    )


def follow_facts(
    deliveries: DataFrame, cities: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert each batch into the hourly fact and recompute the affected daily aggregates.

    A running aggregate would not work: a superseded reading can't be retracted from a minimum.
    """
    last_started_marker = warehouse.marker("facts_batch")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_first_attempt = last_started_marker.read() == batch_id - 1
        last_started_marker.write(batch_id)
        merge_result = merge_latest(
            build_fact_candidates(_extract_payloads(batch_df), cities), warehouse
        )
        # A previous attempt may have updated the hourly fact but failed before the daily rollup.
        roll_up(
            merge_result.written if is_first_attempt else merge_result.touched,
            warehouse,
        )

    process_available_batches(deliveries, warehouse.progress_path("facts"), write_batch)


def follow_latest_conditions(
    deliveries: DataFrame, cities: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return the latest reading per city. Backfills never overwrite a newer reading.

    Each task pre-aggregates to one message per city name before the shuffle and join, so a busy
    city causes no skew. Only the buckets of cities with a newer reading are written.
    """
    table = warehouse.table("warehouse", LATEST_CONDITIONS)

    def merge_latest_per_city(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return keep_latest(
            existing_df.unionByName(incoming_df), ["city_id"], _LATEST_ORDER_COLUMNS
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = keep_latest(
            parse_valid_readings(_extract_payloads(batch_df)),
            ["city_name"],
            _LATEST_ORDER_COLUMNS,
        )
        matched_df = latest_df.join(cities.select("city_id", "city_name"), "city_name")
        table.merge(to_fact_rows(matched_df), merge_latest_per_city)

    process_available_batches(
        deliveries, warehouse.progress_path(LATEST_CONDITIONS.name), write_batch
    )
    return table.read().select(*HOURLY_HISTORY.columns)


def _extract_payloads(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        *MESSAGE_KEY,
        F.col("msg_key").cast("string").alias("city_name"),
        utf8_text(F.col("msg_value")).alias("raw_payload"),
    )
