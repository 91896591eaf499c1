"""Time series queries over each city's weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barograph.plans import outlook, series
from barograph.plans.rollups import aggregate_daily_measures
from barograph.sources.dataset import Dataset


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to whole hours, interpolating gaps of up to six hours."""
    return series.resample_hourly(Dataset(spark, data_dir).hourly)


def time_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily means, avoiding bias from extra readings between whole hours."""
    return series.compute_time_weighted_daily(Dataset(spark, data_dir).hourly)


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour temperature and precipitation statistics per city and hour."""
    return series.compute_rolling_day_stats(Dataset(spark, data_dir).hourly)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily mean temperature's deviation from the city's preceding week."""
    return series.compute_temperature_anomalies(
        aggregate_daily_measures(Dataset(spark, data_dir).hourly)
    )


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's temperature trend over the collection period."""
    return series.fit_temperature_trend(
        aggregate_daily_measures(Dataset(spark, data_dir).hourly)
    )


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous runs of the same weather category, with the category that followed each."""
    return series.find_weather_spells(Dataset(spark, data_dir).hourly)


def longest_dry_and_wet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's longest runs of consecutive dry days and consecutive wet days."""
    return series.find_longest_dry_and_wet_spells(Dataset(spark, data_dir).hourly)


def category_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast category probabilities one day ahead from each city's own hourly transitions."""
    return outlook.forecast_categories(Dataset(spark, data_dir).hourly)
