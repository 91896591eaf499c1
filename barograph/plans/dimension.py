"""City dimension maintenance: find new cities and reconcile other tables with the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.text import folded_name
from barograph.operators.constraints import any_null, rows_with_nulls
from barograph.operators.ranking import top_n_per_group
from barograph.schemas import CITIES


def find_rejected_additions(additions: DataFrame) -> DataFrame:
    """Return additions with nulls in required columns, and which values are missing."""
    return rows_with_nulls(additions, CITIES.required)


def find_new_cities(additions: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the first complete entry for each city name not in the dimension, in input order."""
    new_entries = additions.filter(~any_null(CITIES.required)).join(
        cities, "city_name", "left_anti"
    )
    return (
        top_n_per_group(new_entries, ["city_name"], ["entry_no"], 1)
        .drop("place")
        .orderBy("entry_no")
    )


def detect_registry_drift(registry: DataFrame, cities: DataFrame) -> DataFrame:
    """Return cities missing from the registry or the dimension, or with mismatched coordinates."""
    dim_cities = cities.withColumnsRenamed(
        {"latitude": "dim_latitude", "longitude": "dim_longitude"}
    )
    registry_cities = registry.withColumnsRenamed(
        {"latitude": "registry_latitude", "longitude": "registry_longitude"}
    )
    drift = (
        F.when(F.isnull("city_id"), "not_in_dimension")
        .when(F.isnull("registry_latitude"), "not_in_registry")
        .when(F.col("dim_latitude") != F.col("registry_latitude"), "moved")
        .when(F.col("dim_longitude") != F.col("registry_longitude"), "moved")
    )
    return (
        dim_cities.join(registry_cities, "city_name", "full")
        .select(
            "city_name",
            drift.alias("drift"),
            "city_id",
            "dim_latitude",
            "dim_longitude",
            "registry_latitude",
            "registry_longitude",
        )
        .filter(F.isnotnull("drift"))
    )


def match_unknown_cities(staging: DataFrame, cities: DataFrame) -> DataFrame:
    """Return staged names not in the dimension, with any unique match on the normalized name."""
    normalized_name = folded_name(F.col("city_name")).alias("folded")
    match_candidates = (
        cities.select("city_id", normalized_name)
        .groupBy("folded")
        .agg(F.count("*").alias("alike"), F.min("city_id").alias("city_id"))
    )
    return (
        staging.groupBy("city_name")
        .agg(
            F.count("*").alias("staged_rows"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .join(cities, "city_name", "left_anti")
        .select("*", normalized_name)
        .join(match_candidates, "folded", "left")
        .select(
            "city_name",
            "staged_rows",
            "last_ingested_at",
            F.zeroifnull("alike").alias("candidates"),
            F.when(F.col("alike") == 1, F.col("city_id")).alias("suggested_city_id"),
        )
    )
