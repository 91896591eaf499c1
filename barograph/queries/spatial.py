"""Geospatial queries over cities and their weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barograph.plans import outliers, spatial
from barograph.plans.rollups import aggregate_daily_measures
from barograph.sources.dataset import Dataset


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's three nearest neighbours, with no distance limit."""
    return spatial.find_nearest_cities(Dataset(spark, data_dir).cities)


def city_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into connected components, linking those at most 25 km apart."""
    return spatial.find_city_regions(Dataset(spark, data_dir).cities)


def grid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather on a five-degree latitude/longitude grid."""
    dataset = Dataset(spark, data_dir)
    return spatial.aggregate_daily_by_grid(
        aggregate_daily_measures(dataset.hourly), dataset.cities
    )


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than 5 degrees C from the same-time median of cities within 50 km."""
    dataset = Dataset(spark, data_dir)
    return outliers.neighbour_outliers(dataset.hourly, dataset.cities)


def fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily mean temperatures from cities within 50 km."""
    dataset = Dataset(spark, data_dir)
    return spatial.fill_from_neighbours(
        aggregate_daily_measures(dataset.hourly), dataset.cities
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track precipitation systems across space and time and return the extent of each."""
    dataset = Dataset(spark, data_dir)
    return spatial.find_rain_systems(dataset.hourly, dataset.cities)
