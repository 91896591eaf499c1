"""Rollups of the hourly fact table by day, month and hour of day. Readings are weighted equally."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barograph.operators.ranking import max_by_label

CITY_DAY_KEY = ["city_id", "reading_date"]


def group_by_city_day(hourly: DataFrame, *columns: str) -> GroupedData:
    """Group readings by city, local date and any additional columns."""
    with_date = hourly.withColumn("reading_date", F.col("reading_time").cast("date"))
    return with_date.groupBy(*CITY_DAY_KEY, *columns)


def aggregate_daily_measures(hourly: DataFrame) -> DataFrame:
    """Aggregate daily measures, omitting the dominant category to avoid a second aggregation."""
    return group_by_city_day(hourly).agg(
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
    )


def build_daily_fact(hourly: DataFrame) -> DataFrame:
    """Build one row per city and local date, breaking dominant category ties alphabetically.

    Pre-aggregating by category yields the measures and the dominant category in a single scan.
    """
    per_category = group_by_city_day(hourly, "weather_category").agg(
        F.count("*").alias("readings"),
        F.min("temperature_c").alias("coldest"),
        F.max("temperature_c").alias("hottest"),
        F.sum("temperature_c").alias("temperature"),
        F.sum("precipitation_mm").alias("precipitation"),
        F.sum("wind_speed_kmh").alias("wind"),
    )
    dominant_category = max_by_label(F.col("readings"), F.col("weather_category"))
    return per_category.groupBy(*CITY_DAY_KEY).agg(
        F.min("coldest").alias("min_temperature_c"),
        F.max("hottest").alias("max_temperature_c"),
        (F.sum("temperature") / F.sum("readings")).alias("avg_temperature_c"),
        F.sum("precipitation").alias("total_precipitation_mm"),
        (F.sum("wind") / F.sum("readings")).alias("avg_wind_speed_kmh"),
        dominant_category.alias("dominant_weather_category"),
    )


def count_daily_categories(hourly: DataFrame) -> DataFrame:
    """Count readings per city, date and category, with their daily share and a dominant flag."""
    day_window = Window.partitionBy(*CITY_DAY_KEY)
    rank = F.row_number().over(
        day_window.orderBy(F.desc("readings"), "weather_category")
    )
    return (
        group_by_city_day(hourly, "weather_category")
        .agg(F.count("*").alias("readings"))
        .withColumn("share", F.col("readings") / F.sum("readings").over(day_window))
        .withColumn("is_dominant", rank == 1)
    )


def build_period_rollup(hourly: DataFrame) -> DataFrame:
    """Cube daily partial aggregates into metrics by city and month, by city, by month and overall."""
    per_day = group_by_city_day(hourly).agg(
        F.count("*").alias("readings"),
        F.min("temperature_c").alias("coldest"),
        F.max("temperature_c").alias("hottest"),
        F.sum("temperature_c").alias("temperature"),
        F.sum("precipitation_mm").alias("precipitation"),
        F.sum("humidity_pct").alias("humidity"),
        F.count("humidity_pct").alias("humidity_readings"),
    )
    grain = F.lit(["city_month", "city", "month", "all"])[F.grouping_id().cast("int")]
    metrics = {
        "readings": F.sum("readings"),
        "city_days": F.count("*"),
        "min_temperature_c": F.min("coldest"),
        "max_temperature_c": F.max("hottest"),
        "avg_temperature_c": F.sum("temperature") / F.sum("readings"),
        "total_precipitation_mm": F.sum("precipitation"),
        "avg_humidity_pct": F.try_divide(F.sum("humidity"), F.sum("humidity_readings")),
    }
    return (
        per_day.withColumn("month_start", F.trunc("reading_date", "month"))
        .cube("city_id", "month_start")
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("grain", "city_id", "month_start", *metrics)
    )


def compute_climate_indices(daily: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute WMO extreme-day counts, and degree days relative to ``base_c``, per city and month."""
    min_temp = F.col("min_temperature_c")
    max_temp = F.col("max_temperature_c")
    rain = F.round("total_precipitation_mm", 6)
    degrees_above_base = (min_temp + max_temp) / 2 - base_c
    return daily.groupBy(
        "city_id", F.trunc("reading_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("days"),
        F.count_if(min_temp < 0).alias("frost_days"),
        F.count_if(max_temp < 0).alias("ice_days"),
        F.count_if(max_temp > 25).alias("summer_days"),
        F.count_if(min_temp > 20).alias("tropical_nights"),
        F.count_if(rain >= 10).alias("heavy_rain_days"),
        F.max(rain).alias("max_daily_precipitation_mm"),
        F.sum(F.greatest(-degrees_above_base, F.lit(0.0))).alias("heating_degree_days"),
        F.sum(F.greatest(degrees_above_base, F.lit(0.0))).alias("cooling_degree_days"),
    )


def compute_diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Compute each city's weather statistics by local hour of day."""
    return hourly.groupBy("city_id", F.hour("reading_time").alias("hour_of_day")).agg(
        F.count("*").alias("readings"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.stddev_samp("temperature_c").alias("stddev_temperature_c"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
        (F.count_if(F.col("precipitation_mm") > 0) / F.count("*")).alias("wet_share"),
    )
