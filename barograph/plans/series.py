"""Time series transformations of each city's readings.

Row-level operations use ``operators.timeline``, which partitions each city by day. Windows over a
whole city only process hourly or daily aggregates, so their size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barograph.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    ntz_to_epoch_hour,
    epoch_hour_to_ntz,
    ntz_to_micros,
    micros_to_ntz,
)
from barograph.functions.numeric import floor_div
from barograph.operators.ranking import top_n_per_group
from barograph.operators.timeline import find_runs, with_adjacent_values
from barograph.plans.rollups import group_by_city_day


def with_clock(hourly: DataFrame) -> DataFrame:
    """Add ``clock``, the reading's time in microseconds."""
    return hourly.withColumn("clock", ntz_to_micros(F.col("reading_time")))


def with_hour_and_phase(hourly: DataFrame) -> DataFrame:
    """Add the reading's epoch ``hour`` and its ``phase``, the microsecond offset within that hour."""
    reading_time = F.col("reading_time")
    return hourly.withColumns(
        {
            "hour": ntz_to_epoch_hour(reading_time),
            "phase": F.pmod(ntz_to_micros(reading_time), F.lit(HOUR)),
        }
    )


def hourly_phase_window() -> WindowSpec:
    """Return a window over a city's readings that are whole hours apart; see :func:`with_hour_and_phase`.

    Each partition has at most one reading per hour, so a high-volume city is split into many
    small partitions.
    """
    return Window.partitionBy("city_id", "phase").orderBy("hour")


def resample_hourly(hourly: DataFrame, max_gap: int = 6 * HOUR) -> DataFrame:
    """Resample to whole hours, interpolating linearly between readings at most ``max_gap`` apart."""
    measures = ["temperature_c", "wind_speed_kmh"]
    reading_micros = F.col("clock")
    grid_micros = F.col("hour") * HOUR
    first_hour = floor_div(reading_micros + (HOUR - 1), HOUR)
    last_hour = floor_div(F.coalesce(F.col("next_clock") - 1, reading_micros), HOUR)
    hours_until_next = F.when(
        first_hour <= last_hour, F.sequence(first_hour, last_hour)
    )

    def interpolate(measure: str) -> Column:
        start = F.col(measure)
        end = F.col(f"next_{measure}")
        interpolated = start + (end - start) * (
            (grid_micros - reading_micros) / (F.col("next_clock") - reading_micros)
        )
        return (
            F.when(grid_micros == reading_micros, start)
            .otherwise(interpolated)
            .alias(measure)
        )

    return (
        with_adjacent_values(
            with_clock(hourly), "city_id", "clock", measures, max_gap, ["next"]
        )
        .withColumn("hour", F.explode(hours_until_next))
        .select(
            "city_id",
            micros_to_ntz(grid_micros).alias("grid_time"),
            *[interpolate(measure) for measure in measures],
            "weather_category",
            (grid_micros != reading_micros).alias("interpolated"),
        )
    )


def compute_time_weighted_daily(
    hourly: DataFrame, max_duration: int = HOUR
) -> DataFrame:
    """Compute daily means weighted by the time until the next reading, capped at ``max_duration``."""
    start = F.col("clock")
    day_start = F.col("day") * DAY
    end = F.coalesce("next_clock", start + max_duration)
    duration = F.least(end, day_start + DAY) - F.greatest(start, day_start)
    return (
        with_adjacent_values(
            with_clock(hourly), "city_id", "clock", [], max_duration, ["next"]
        )
        .withColumn(
            "day", F.explode(F.sequence(floor_div(start, DAY), floor_div(end - 1, DAY)))
        )
        .groupBy(
            "city_id",
            F.date_from_unix_date(F.col("day").cast("int")).alias("reading_date"),
        )
        .agg(
            (F.sum(duration) / SECOND).alias("covered_seconds"),
            (F.sum(F.col("temperature_c") * duration) / F.sum(duration)).alias(
                "avg_temperature_c"
            ),
            (F.sum(F.col("wind_speed_kmh") * duration) / F.sum(duration)).alias(
                "avg_wind_speed_kmh"
            ),
        )
    )


def compute_rolling_day_stats(hourly: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute rolling statistics over the ``window_hours`` ending with each hour that has a reading."""
    per_hour = hourly.groupBy(
        "city_id", ntz_to_epoch_hour(F.col("reading_time")).alias("hour")
    ).agg(
        F.count("*").alias("count"),
        F.min("temperature_c").alias("coldest"),
        F.max("temperature_c").alias("hottest"),
        F.sum("temperature_c").alias("temperature"),
        F.sum("precipitation_mm").alias("precipitation"),
    )
    rolling_window = (
        Window.partitionBy("city_id").orderBy("hour").rangeBetween(1 - window_hours, 0)
    )
    reading_count = F.sum("count").over(rolling_window)
    return per_hour.select(
        "city_id",
        epoch_hour_to_ntz(F.col("hour")).alias("hour_start"),
        reading_count.alias("readings"),
        F.min("coldest").over(rolling_window).alias("min_temperature_c"),
        F.max("hottest").over(rolling_window).alias("max_temperature_c"),
        (F.sum("temperature").over(rolling_window) / reading_count).alias(
            "avg_temperature_c"
        ),
        F.sum("precipitation").over(rolling_window).alias("total_precipitation_mm"),
    )


def find_weather_spells(hourly: DataFrame) -> DataFrame:
    """Find contiguous runs of one category, with the next category. A gap over an hour ends a run."""
    return find_runs(
        with_clock(hourly), "city_id", "clock", "weather_category", HOUR
    ).select(
        "city_id",
        micros_to_ntz(F.col("first_clock")).alias("first_time"),
        micros_to_ntz(F.col("last_clock")).alias("last_time"),
        "weather_category",
        F.col("length").alias("readings"),
        F.col("next_value").alias("next_category"),
    )


def find_longest_dry_and_wet_spells(hourly: DataFrame) -> DataFrame:
    """Find each city's longest runs of consecutive dry and wet dates, keeping the earliest on a tie."""
    per_day = group_by_city_day(hourly).agg(
        F.when(F.max("precipitation_mm") > 0, "wet").otherwise("dry").alias("kind"),
        F.sum("precipitation_mm").alias("precipitation"),
    )
    # Gaps and islands: date minus rank is constant across consecutive dates of the same kind.
    rank = F.row_number().over(
        Window.partitionBy("city_id", "kind").orderBy("reading_date")
    )
    spells = (
        per_day.withColumn("spell", F.unix_date("reading_date") - rank)
        .groupBy("city_id", "kind", "spell")
        .agg(
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("precipitation").alias("total_precipitation_mm"),
        )
    )
    longest_spells = top_n_per_group(
        spells, ["city_id", "kind"], [F.desc("days"), "first_date"], 1
    )
    return longest_spells.drop("spell", "place")


def compute_temperature_anomalies(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Compare each daily mean temperature with its average over the preceding ``window_days``."""
    baseline_window = (
        Window.partitionBy("city_id").orderBy("day").rangeBetween(-window_days, -1)
    )
    return (
        daily.withColumn("day", F.unix_date("reading_date"))
        .select(
            "city_id",
            "reading_date",
            "avg_temperature_c",
            F.count("*").over(baseline_window).cast("int").alias("baseline_days"),
            F.avg("avg_temperature_c").over(baseline_window).alias("baseline_c"),
        )
        .withColumn("anomaly_c", F.col("avg_temperature_c") - F.col("baseline_c"))
    )


def fit_temperature_trend(daily: DataFrame) -> DataFrame:
    """Fit a least-squares line to each city's daily mean temperatures, with its first date as day 0."""
    day = F.unix_date("reading_date")
    avg_temp = F.col("avg_temperature_c")
    slope = F.regr_slope(avg_temp, day)
    return daily.groupBy("city_id").agg(
        F.count("*").alias("days"),
        slope.alias("slope_c_per_day"),
        (F.avg(avg_temp) - slope * (F.avg(day) - F.min(day))).alias("intercept_c"),
    )
