"""Heavy precipitation alerts over sliding windows in each city's local time."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.clock import ntz_to_epoch_hour, epoch_hour_to_ntz
from barograph.schemas import TableDefinition, partition_by_local_date
from barograph.session import cached, repartition_for_fan_out
from barograph.sources.table import Table
from barograph.sources.warehouse import Warehouse
from barograph.streaming.drain import process_available_batches
from barograph.streaming.monitors import AREA

WINDOW_HOURS = 6
THRESHOLD_MM = 20.0

RAIN_LEDGER = TableDefinition(
    "rain_ledger",
    {
        "city_id": "bigint",
        "hour_start": "timestamp_ntz",
        "batch_id": "bigint",
        "readings": "bigint",
        "total_mm": "double",
        "peak_mm": "double",
    },
    key=("city_id", "hour_start", "batch_id"),
    partitioning=partition_by_local_date("reading_date", "hour_start"),
)

RAIN_ALERTS = TableDefinition(
    "rain_alerts",
    {
        "city_id": "bigint",
        "window_start": "timestamp_ntz",
        "readings": "bigint",
        "total_precipitation_mm": "double",
        "peak_precipitation_mm": "double",
    },
    key=("city_id", "window_start"),
    partitioning=partition_by_local_date("window_date", "window_start"),
)


def follow_rain_alerts(hourly_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update and return the alerts, one per city and six-hour window with at least 20 mm.

    Each micro-batch appends its aggregates per city and hour to a ledger. Alerts for the affected
    dates are then recomputed, so late data can create, update or retract an alert. Each reading
    must arrive exactly once; for a table that is rewritten, use :func:`refresh_rain_alerts`.
    """
    ledger = warehouse.table(AREA, RAIN_LEDGER)
    alerts = warehouse.table(AREA, RAIN_ALERTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_hourly(batch_df)) as totals_df:
            ledger.append(totals_df.withColumn("batch_id", F.lit(batch_id)))
            dates = alerts.partitions_of(
                _explode_windows(totals_df.select("hour_start").distinct())
            )
        _recompute_alerts(dates, ledger.read({*dates, *_shift_dates(dates, 1)}), alerts)

    readings_df = hourly_df.select("city_id", "reading_time", "precipitation_mm")
    process_available_batches(
        readings_df, warehouse.progress_path(RAIN_ALERTS.name), write_batch
    )
    return alerts.read().select(*RAIN_ALERTS.columns)


def refresh_rain_alerts(warehouse: Warehouse) -> DataFrame:
    """Update and return the alerts from the warehouse's hourly fact table, which gets rewritten.

    Alerts are recomputed directly from the fact table for each date whose files have changed since
    the last call, including overlapping windows that start the previous evening.
    """
    alerts = warehouse.table(AREA, RAIN_ALERTS)
    marker = warehouse.marker("alerted_files")
    previous_versions = marker.read() or {}
    current_versions = warehouse.hourly.versions()
    changed_dates = {
        day for day, _ in previous_versions.items() ^ current_versions.items()
    }
    dates = {
        *changed_dates,
        *_shift_dates(changed_dates, -1),
        *([] if previous_versions else alerts.partitions()),
    }
    if dates:
        readings_df = warehouse.hourly.read({*dates, *_shift_dates(dates, 1)})
        _recompute_alerts(
            dates,
            _aggregate_hourly(readings_df).withColumn("batch_id", F.lit(0)),
            alerts,
        )
    marker.write(current_versions)
    return alerts.read().select(*RAIN_ALERTS.columns)


def _recompute_alerts(
    dates: Collection[str], totals_df: DataFrame, alerts: Table
) -> None:
    """Recompute and overwrite the alerts for windows that start on ``dates``."""
    date_filter = (
        F.col("window_start").cast("date").isin([*map(date.fromisoformat, dates)])
    )
    with cached(
        _find_heavy_rain_windows(totals_df).filter(date_filter)
    ) as new_alerts_df:
        alerts.replace_partitions(new_alerts_df)
        stale_alerts_df = alerts.read({*dates} - {*alerts.partitions_of(new_alerts_df)})
        alerts.empty_partitions(alerts.partitions_of(stale_alerts_df))


def _aggregate_hourly(readings_df: DataFrame) -> DataFrame:
    hour = epoch_hour_to_ntz(ntz_to_epoch_hour(F.col("reading_time"))).alias(
        "hour_start"
    )
    return readings_df.groupBy("city_id", hour).agg(
        F.count("*").alias("readings"),
        F.sum("precipitation_mm").alias("total_mm"),
        F.max("precipitation_mm").alias("peak_mm"),
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode each hour into its sliding windows, preserving partitioning (unlike ``F.window``)."""
    hour = ntz_to_epoch_hour(F.col("hour_start"))
    windows_df = df.withColumn(
        "first_hour", F.explode(F.sequence(hour - (WINDOW_HOURS - 1), hour))
    )
    return windows_df.withColumn("window_start", epoch_hour_to_ntz(F.col("first_hour")))


def _find_heavy_rain_windows(totals_df: DataFrame) -> DataFrame:
    """Deduplicate hourly totals and return the windows that reach the precipitation threshold.

    Deduplication and aggregation share one shuffle. Skew is limited because a city has one entry
    per hour and batch, regardless of its number of readings.
    """
    return (
        _explode_windows(
            repartition_for_fan_out(totals_df, ["city_id"]).dropDuplicates(
                [*RAIN_LEDGER.key]
            )
        )
        .groupBy(*RAIN_ALERTS.key)
        .agg(
            F.sum("readings").alias("readings"),
            F.round(F.sum("total_mm"), 6).alias("total_precipitation_mm"),
            F.max("peak_mm").alias("peak_precipitation_mm"),
        )
        .filter(F.col("total_precipitation_mm") >= THRESHOLD_MM)
    )


def _shift_dates(dates: Collection[str], days: int) -> list[str]:
    return [
        (date.fromisoformat(day) + timedelta(days=days)).isoformat() for day in dates
    ]
