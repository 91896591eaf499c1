"""Merge and compare the live and history feeds. Inputs are API call records from ``responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.clock import (
    HOUR,
    SECOND,
    floor_timestamp,
    parse_local_time,
    ntz_to_micros,
)
from barograph.operators.ranking import keep_latest, max_by_label, min_by_label
from barograph.plans.requests import LIVE
from barograph.plans.responses import extract_forecasts, readings
from barograph.schemas import MEASURES
from barograph.session import materialize

_READING_KEY = ["city_name", "reading_time"]
_RECENCY_COLUMNS = ["fetched_at", "request_id", "position"]


def merge_feeds(live: DataFrame, history: DataFrame) -> DataFrame:
    """Merge both feeds into one deduplicated series per city, with record counts per feed.

    All values come from the most recently fetched record. Ties prefer the live feed, then the
    later request, then the later position in the response.
    """
    is_live = F.col("feed") == LIVE
    recency = F.struct("fetched_at", is_live, "request_id", "position")
    return (
        _filter_valid_readings(readings(live).unionByName(readings(history)))
        .groupBy(*_READING_KEY)
        .agg(
            F.max_by(F.struct("feed", "fetched_at", *MEASURES), recency).alias(
                "latest"
            ),
            F.count_if(is_live).alias("live_copies"),
            F.count_if(~is_live).alias("history_copies"),
        )
        .select(*_READING_KEY, "latest.*", "live_copies", "history_copies")
    )


def compare_live_to_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize per-city differences between backfilled and live readings for the same time."""
    temperature_diff = F.col("history.temperature_2m") - F.col("live.temperature_2m")
    code_changed = F.col("history.weather_code") != F.col("live.weather_code")
    return (
        _get_latest_readings(live, "live")
        .join(_get_latest_readings(history, "history"), _READING_KEY)
        .groupBy("city_name")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(temperature_diff).alias("bias_c"),
            F.avg(F.abs(temperature_diff)).alias("mean_abs_diff_c"),
            F.max(F.abs(temperature_diff)).alias("max_abs_diff_c"),
            F.count_if(code_changed).alias("code_changes"),
        )
    )


def compute_forecast_error(live: DataFrame, history: DataFrame) -> DataFrame:
    """Evaluate the forecasts excluded from backfills against live readings, per forecast hour."""
    error = F.col("temperature_2m") - F.col("observed.temperature_2m")
    return (
        _filter_valid_readings(extract_forecasts(history))
        .join(materialize(_get_latest_readings(live, "observed")), _READING_KEY)
        .groupBy(F.col("position").alias("forecast_hour"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("bias_c"),
            F.avg(F.abs(error)).alias("mae_c"),
            F.sqrt(F.avg(error * error)).alias("rmse_c"),
        )
    )


def find_utc_hourly_extremes(live: DataFrame) -> DataFrame:
    """Return the hottest and coldest city per UTC hour, using each city's last reading in it."""
    utc_offset_micros = F.col("utc_offset_seconds").cast("bigint") * SECOND
    utc_readings = (
        _filter_valid_readings(readings(live))
        .filter(F.isnotnull("utc_offset_seconds"))
        .withColumn(
            "instant",
            F.timestamp_micros(
                ntz_to_micros(F.col("reading_time")) - utc_offset_micros
            ),
        )
        .withColumn("utc_hour", floor_timestamp(F.col("instant"), HOUR))
    )
    temperature = F.col("temperature_2m")
    city = F.col("city_name")
    return (
        keep_latest(
            utc_readings, ["city_name", "utc_hour"], ["instant", *_RECENCY_COLUMNS]
        )
        .groupBy("utc_hour")
        .agg(
            F.count("*").alias("cities"),
            max_by_label(temperature, city).alias("hottest_city"),
            F.max(temperature).alias("max_temperature_c"),
            min_by_label(temperature, city).alias("coldest_city"),
            F.min(temperature).alias("min_temperature_c"),
        )
    )


def _filter_valid_readings(flat_readings: DataFrame) -> DataFrame:
    parsed = flat_readings.withColumn(
        "reading_time", parse_local_time(F.col("local_time"))
    )
    return parsed.filter(F.isnotnull("reading_time") & F.isnotnull("temperature_2m"))


def _get_latest_readings(calls: DataFrame, alias: str) -> DataFrame:
    latest = keep_latest(
        _filter_valid_readings(readings(calls)), _READING_KEY, _RECENCY_COLUMNS
    )
    return latest.select(
        *_READING_KEY, F.struct("temperature_2m", "weather_code").alias(alias)
    )
