"""Hourly coverage, gap detection and backfill planning for the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.clock import HOUR, epoch_hour_to_ntz, ntz_to_micros
from barograph.plans.requests import DEFAULT_DAYS_BACK
from barograph.plans.rollups import group_by_city_day


def build_hour_bitmasks(hourly: DataFrame) -> DataFrame:
    """Build ``hours``, a 24-bit mask of the clock hours with a reading, per city and date."""
    return group_by_city_day(hourly).agg(
        F.bit_or(_hour_bit(F.hour("reading_time"))).alias("hours"),
        F.count("*").alias("readings"),
        F.count_if(ntz_to_micros(F.col("reading_time")) % HOUR != 0).alias(
            "off_hour_readings"
        ),
        F.max("reading_time").alias("last_reading_time"),
    )


def compute_daily_coverage(hourly: DataFrame, cities: DataFrame) -> DataFrame:
    """Count cities with complete, any or no hourly coverage for each date that has readings."""
    total_cities = cities.agg(F.count("*")).scalar()
    return (
        build_hour_bitmasks(hourly)
        .join(cities.select("city_id"), "city_id")
        .groupBy("reading_date")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("off_hour_readings").alias("off_hour_readings"),
            F.count("*").alias("cities"),
            F.count_if(F.bit_count("hours") == 24).alias("complete_cities"),
        )
        .withColumn("absent_cities", total_cities - F.col("cities"))
    )


def find_missing_hours(hourly: DataFrame) -> DataFrame:
    """Return ranges of missing clock hours between each city's first and last reading.

    Each city's window partition has one row per date. Only dates with gaps are exploded into hours.
    """
    day_start_hour = F.unix_date("reading_date") * 24
    hour_mask = F.col("hours")

    def get_last_hour(mask: Column) -> Column:
        return F.when(mask > 0, day_start_hour + F.length(F.bin(mask)) - 1)

    city_window = Window.partitionBy("city_id").orderBy("reading_date")
    earlier_hours_mask = hour_mask.bitwiseAND(_hour_bit(F.col("hour_of_day")) - 1)
    hour = day_start_hour + F.col("hour_of_day")
    previous_hour = F.col("before")
    return (
        build_hour_bitmasks(hourly)
        .withColumn("before", F.lag(get_last_hour(hour_mask)).over(city_window))
        .filter((F.bit_count(hour_mask) < 24) | (day_start_hour - previous_hour > 1))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .filter(F.bit_get(hour_mask, "hour_of_day") == 1)
        .withColumn(
            "before", F.coalesce(get_last_hour(earlier_hours_mask), previous_hour)
        )
        .filter(hour - previous_hour > 1)
        .select(
            "city_id",
            epoch_hour_to_ntz(previous_hour + 1).alias("first_missing_hour"),
            epoch_hour_to_ntz(hour - 1).alias("last_missing_hour"),
            (hour - previous_hour - 1).cast("bigint").alias("hours_missing"),
        )
    )


def plan_backfill(
    hourly: DataFrame, cities: DataFrame, plan_date: date, days: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return cities missing hours in the ``days`` before ``plan_date``, and the lookback needed."""
    age_days = F.date_diff(F.lit(plan_date), "reading_date")
    hours_covered = F.when(age_days.between(1, days), F.bit_count("hours"))
    coverage = (
        build_hour_bitmasks(hourly)
        .groupBy("city_id")
        .agg(
            F.sum(hours_covered).alias("hours_held"),
            F.collect_list(F.when(hours_covered == 24, age_days)).alias(
                "complete_ages"
            ),
            F.max("last_reading_time").alias("last_reading_time"),
        )
    )
    incomplete_ages = F.array_except(F.sequence(F.lit(1), F.lit(days)), "complete_ages")
    return (
        cities.join(coverage, "city_id", "left")
        .select(
            "city_id",
            "city_name",
            (days * 24 - F.zeroifnull("hours_held")).alias("hours_missing"),
            F.coalesce(F.array_max(incomplete_ages), F.lit(days)).alias("days_back"),
            "last_reading_time",
        )
        .filter(F.col("hours_missing") > 0)
    )


def _hour_bit(hour_of_day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), hour_of_day)
