"""Models trained on the hourly history. Supervised models log their test score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barograph.models import category, climate, humidity, rain, temperature
from barograph.sources.dataset import Dataset

# Train/test cutoff in local time. Readings from this point on are held out as the test set.
TEST_PERIOD_START = datetime(2026, 3, 17)


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Forecast temperature one hour ahead over the test period."""
    return temperature.forecast_temperature(
        Dataset(spark, data_dir).hourly, cutoff
    ).predictions


def predict_rain(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Predict the probability of precipitation three hours ahead over the test period."""
    return rain.predict_rain(Dataset(spark, data_dir).hourly, cutoff).predictions


def impute_humidity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Estimate humidity for readings where it is missing and for the test period."""
    return humidity.impute_humidity(Dataset(spark, data_dir).hourly, cutoff).predictions


def infer_unknown_category(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Predict a weather category for readings labelled 'Unknown' and for the test period."""
    return category.infer_unknown_category(
        Dataset(spark, data_dir).hourly, cutoff
    ).predictions


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five clusters by temperature, daily range, precipitation and wind."""
    return climate.climate_clusters(Dataset(spark, data_dir).hourly)
