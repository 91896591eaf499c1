"""Data quality checks for incoming batches of flat readings and for the hourly fact table."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.clock import (
    HOUR,
    parse_instant,
    parse_local_time,
    micros_to_ntz,
)
from barograph.functions.codes import weather_category
from barograph.operators.constraints import (
    any_null,
    audit,
    orphans,
    repeated_keys,
    rows_with_nulls,
)
from barograph.operators.salting import SaltedGroups, join_dimension
from barograph.operators.timeline import find_runs, with_adjacent_values
from barograph.plans.cleaning import READING_KEY
from barograph.plans.series import with_clock
from barograph.schemas import (
    CITIES,
    CITY_NAMES,
    HOURLY_HISTORY,
    MEASURES,
    READINGS,
    STAGING,
)
from barograph.session import materialize

LOADED = "loaded"

REQUIRED_IN_BATCH = (
    "city_name",
    "latitude",
    "longitude",
    "local_time",
    "temperature_2m",
)

# Maps each range check to its measure and the minimum and maximum physically possible values.
PLAUSIBLE_RANGES = {
    "temperature_range": ("temperature_c", -90, 60),
    "humidity_range": ("humidity_pct", 0, 100),
    "precipitation_range": ("precipitation_mm", 0, 400),
    "wind_range": ("wind_speed_kmh", 0, 410),
}


def find_missing_values(batch: DataFrame) -> DataFrame:
    """Return batch rows with nulls in required columns, along with the names of those columns."""
    incomplete = rows_with_nulls(batch, REQUIRED_IN_BATCH)
    return incomplete.select("city_name", "fetched_at", "local_time", "null_columns")


def find_duplicate_readings(batch: DataFrame) -> DataFrame:
    """Return the duplicate (city, time) keys in a batch, with the number of variants of each."""
    parsed = batch.withColumn("reading_time", parse_local_time(F.col("local_time")))
    return repeated_keys(parsed, READING_KEY, list(MEASURES))


def find_orphan_cities(
    batch: DataFrame, cities: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return batch city names missing from the city dimension, enriched with registry data."""
    return (
        orphans(batch, cities, "city_name")
        .join(registry.withColumn("listed", F.lit(True)), "city_name", "left")
        .withColumn("in_registry", F.isnotnull("listed"))
        .select("city_name", "orphan_rows", "in_registry", "latitude", "longitude")
    )


def find_batch_violations(batch: DataFrame, cities: DataFrame) -> list[DataFrame]:
    """Return the results of the null, duplicate and orphan checks for a batch."""
    return [
        find_missing_values(batch),
        find_duplicate_readings(batch),
        orphans(batch, cities, "city_name"),
    ]


def classify_batch_rows(batch: DataFrame, cities: DataFrame) -> DataFrame:
    """Label each batch row with an ``outcome``: the first check that it fails, or 'loaded'.

    Exactly one valid row per city and time is loaded, and the rest are marked as duplicates.
    The latest fetch is kept, with ties broken by the greatest values in column order.
    """
    parsed = batch.withColumn("reading_time", parse_local_time(F.col("local_time")))
    known_cities = cities.select("city_name", F.lit(True).alias("is_known"))
    rejection_reason = (
        F.when(any_null(REQUIRED_IN_BATCH), "null_value")
        .when(F.isnull("reading_time"), "bad_time")
        .when(F.isnull("is_known"), "unknown_city")
    )
    checked = materialize(
        join_dimension(
            parsed, known_cities, "city_name", batch.columns, "left"
        ).withColumns(
            {"outcome": rejection_reason, "place": F.monotonically_increasing_id()}
        )
    )
    sort_key = F.struct(parse_instant(F.col("fetched_at")), *READINGS.columns, "place")
    valid_groups = SaltedGroups(
        checked.filter(F.isnull("outcome")), READING_KEY, ["place"]
    )
    outcome = F.when(F.col("place") == F.col("winner"), LOADED).otherwise("duplicate")
    valid_rows = valid_groups.with_figures(F.max_by("place", sort_key).alias("winner"))
    invalid_rows = checked.filter(F.isnotnull("outcome")).select(
        *READINGS.columns, "outcome"
    )
    return invalid_rows.union(valid_rows.select(*READINGS.columns, outcome))


def check_integrity(
    staging: DataFrame, cities: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Count rows, nulls, duplicate keys and orphans in each table, once per unique key."""
    staging_by_id = replace(STAGING, key=("id",), required=tuple(STAGING.columns))
    audits = [
        audit(staging, staging_by_id),
        audit(staging, replace(STAGING, name=f"{STAGING.name}_offsets")),
        audit(cities, CITIES),
        audit(cities, CITY_NAMES),
        audit(hourly, HOURLY_HISTORY, cities.select("city_id")),
    ]
    return reduce(DataFrame.unionByName, audits)


def summarize_code_usage(batch: DataFrame) -> DataFrame:
    """Return the category, reading count and distinct city count for each weather code in a batch."""
    return (
        batch.groupBy("weather_code")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("city_name").alias("cities"),
        )
        .withColumn("weather_category", weather_category(F.col("weather_code")))
        .select("weather_code", "weather_category", "readings", "cities")
    )


def find_implausible_readings(
    hourly: DataFrame, spike_threshold_c: float = 8.0
) -> DataFrame:
    """Return one row per reading and violation: an out-of-range value or a temperature spike.

    A spike is more than ``spike_threshold_c`` above, or below, both the previous and the next
    reading, each of which must be within an hour of it.
    """
    temperature = F.col("temperature_c")
    adjacent_cols = ["previous_temperature_c", "next_temperature_c"]
    deviation = F.greatest(
        temperature - F.greatest(*adjacent_cols), F.least(*adjacent_cols) - temperature
    )
    has_both_neighbours = F.isnotnull("previous_clock") & F.isnotnull("next_clock")
    is_spike = (
        has_both_neighbours
        & (deviation > spike_threshold_c)
        & (F.round(deviation, 6) > spike_threshold_c)
    )

    def build_violation(problem: str, measure: str, condition: Column) -> Column:
        violation = F.struct(
            F.lit(problem).alias("problem"), F.col(measure).alias("bad_value")
        )
        return F.when(condition, violation)

    violations = [
        build_violation(problem, measure, ~F.col(measure).between(low, high))
        for problem, (measure, low, high) in PLAUSIBLE_RANGES.items()
    ] + [build_violation("temperature_spike", "temperature_c", is_spike)]
    return (
        with_adjacent_values(
            with_clock(hourly), "city_id", "clock", ["temperature_c"], HOUR
        )
        .filter(F.coalesce(*violations).isNotNull())
        .select(
            "city_id", "reading_time", F.inline(F.array_compact(F.array(*violations)))
        )
    )


def find_frozen_feeds(hourly: DataFrame, min_duration: int = 6 * HOUR) -> DataFrame:
    """Find each city's contiguous runs of constant temperature lasting at least ``min_duration``."""
    return find_runs(
        with_clock(hourly), "city_id", "clock", "temperature_c", HOUR, min_duration
    ).select(
        "city_id",
        micros_to_ntz(F.col("first_clock")).alias("first_time"),
        micros_to_ntz(F.col("last_clock")).alias("last_time"),
        "temperature_c",
        F.col("length").alias("readings"),
    )
