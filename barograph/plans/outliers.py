"""Spatial outlier detection: temperatures that deviate from those of neighbouring cities.

Joining every reading to its neighbours would be quadratic in dense areas, so candidates are pruned
in stages, with no false negatives:

1. Skip a grid cell at a given time if all temperatures within its search range are close.
2. For the remaining cells, use a temperature histogram to bound each city's neighbour median.
3. Compute the exact median only for readings far from those bounds, using a few bands shared by
   the whole cell plus temperature counts at the boundary of the search radius.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.clock import ntz_to_micros
from barograph.operators.grid import LOCATION_COLUMNS
from barograph.operators.proximity import POINTS_PER_SALT_BUCKET, RadiusSearchIndex
from barograph.operators.rim import count_boundary_values
from barograph.operators.salting import join_dimension
from barograph.session import (
    MAX_ROWS_PER_TASK,
    repartition_for_fan_out,
    materialize,
    choose_task_count,
)

_CELL_TIME_KEY = ["cell", "reading_time"]
_OTHER_CELL_TIME_KEY = ["other_cell", "reading_time"]

# Readings that match on these columns have the same neighbours and the same outlier status.
_CANDIDATE_GROUP_KEY = [*_CELL_TIME_KEY, *LOCATION_COLUMNS, "temperature_c"]


def neighbour_outliers(
    hourly: DataFrame,
    cities: DataFrame,
    radius_km: float = 50.0,
    tolerance_c: float = 5.0,
    points_per_lane: int = POINTS_PER_SALT_BUCKET,
    pairs_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return readings more than ``tolerance_c`` from their neighbours' median at the same time.

    At least two neighbours are required. The cell join is partitioned so that each task handles
    about ``pairs_per_task`` pairs.
    """
    search_index = RadiusSearchIndex.around(
        cities.select("city_id", *LOCATION_COLUMNS), radius_km, points_per_lane
    )
    readings = hourly.select("city_id", "reading_time", "temperature_c")
    readings = join_dimension(
        readings, search_index.points, "city_id", ["reading_time"]
    )
    num_tasks = choose_task_count(
        hourly.sparkSession, search_index.count_pairs(readings), pairs_per_task
    )

    candidate_cells = materialize(
        _find_candidate_cells(readings, search_index, tolerance_c, num_tasks)
    )
    cell_pairs = search_index.pairs(candidate_cells, "reading_time", num_tasks)
    neighbour_cells = cell_pairs.select(
        F.col("other_cell").alias("cell"), "reading_time"
    ).distinct()
    readings = materialize(readings.join(neighbour_cells, _CELL_TIME_KEY, "semi"))
    bands = materialize(_build_temperature_bands(cell_pairs, readings, num_tasks))

    median_bounds = (
        bands.filter(F.abs("band") < math.inf)
        .groupBy(*_CELL_TIME_KEY)
        .agg(F.min("band").alias("low"), F.max("band").alias("high"))
    )
    temperature = F.col("temperature_c")
    is_candidate = (
        F.greatest(temperature - F.col("low"), F.col("high") - temperature)
        > tolerance_c
    )
    candidates = materialize(
        readings.join(median_bounds, _CELL_TIME_KEY).filter(is_candidate)
    )
    return (
        candidates.join(
            _compute_neighbour_medians(candidates, readings, bands, search_index),
            _CANDIDATE_GROUP_KEY,
        )
        .withColumn("deviation_c", F.round(temperature - F.col("median_c"), 6))
        .filter((F.col("neighbours") >= 2) & (F.abs("deviation_c") > tolerance_c))
        .select(
            "city_id",
            "reading_time",
            temperature,
            "neighbours",
            "median_c",
            "deviation_c",
        )
    )


def _find_candidate_cells(
    readings: DataFrame,
    search_index: RadiusSearchIndex,
    tolerance_c: float,
    num_tasks: int,
) -> DataFrame:
    """Return the cells and times that may contain an outlier.

    A cell qualifies if one of its readings has at least two others in the cell's search range and
    differs from one of them by more than ``tolerance_c``.
    """
    low, high = F.col("low"), F.col("high")

    def get_centre_cell_value(value: Column) -> Column:
        return F.max(F.when(F.col("cell") == F.col("other_cell"), value))

    max_deviation = F.greatest(
        get_centre_cell_value(high) - F.min(low),
        F.max(high) - get_centre_cell_value(low),
    )
    cell_stats = readings.groupBy(*_CELL_TIME_KEY).agg(
        F.count("*").alias("count"),
        F.min("temperature_c").alias("low"),
        F.max("temperature_c").alias("high"),
    )
    # Cell pairs are symmetric, so grouping by other_cell aggregates exactly the cells in its range.
    return (
        search_index.pairs(cell_stats, "reading_time", num_tasks)
        .groupBy(*_OTHER_CELL_TIME_KEY)
        .agg(
            ((F.sum("count") > 2) & (max_deviation > tolerance_c)).alias("is_doubtful")
        )
        .filter("is_doubtful")
        .select(F.col("other_cell").alias("cell"), "reading_time")
    )


def _build_temperature_bands(
    cell_pairs: DataFrame, readings: DataFrame, num_tasks: int
) -> DataFrame:
    """Bin nearby temperatures per cell and time into bands spanning ``lowest`` to ``highest``.

    ``shared`` counts readings within the radius of every city in the cell. A temperature is below
    every city's neighbour median if the shared readings above it, minus the city's own, outnumber
    all readings at or below it. Such temperatures collapse into the -inf band, and those above
    every median by the symmetric rule into the +inf band. Each other temperature gets its own band.
    """
    temperature = F.col("temperature_c")
    is_shared = F.col("all_within")
    cell_window = Window.partitionBy(*_CELL_TIME_KEY).orderBy(temperature)
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_below(column: str) -> Column:
        return F.sum(column).over(running_window) - F.col(column)

    def sum_above(column: str) -> Column:
        return F.sum(column).over(full_window) - F.sum(column).over(running_window)

    band = (
        F.when(sum_above("shared") - 1 > sum_below("count") + F.col("count"), -math.inf)
        .when(sum_below("shared") - 1 > sum_above("count") + F.col("count"), math.inf)
        .otherwise(temperature)
    )
    cell_counts = readings.groupBy(
        F.col("cell").alias("other_cell"), "reading_time", temperature
    ).count()
    histogram = (
        repartition_for_fan_out(cell_pairs, _OTHER_CELL_TIME_KEY, num_tasks)
        .join(cell_counts, _OTHER_CELL_TIME_KEY)
        .groupBy(*_CELL_TIME_KEY, temperature)
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.when(is_shared, F.col("count")).otherwise(0)).alias("shared"),
        )
    )
    return (
        repartition_for_fan_out(histogram, _CELL_TIME_KEY, num_tasks)
        .withColumn("band", band)
        .groupBy(*_CELL_TIME_KEY, "band")
        .agg(
            F.min(temperature).alias("lowest"),
            F.max(temperature).alias("highest"),
            F.sum("shared").alias("shared"),
        )
    )


def _compute_neighbour_medians(
    candidates: DataFrame,
    readings: DataFrame,
    bands: DataFrame,
    search_index: RadiusSearchIndex,
) -> DataFrame:
    """Compute the ``neighbours`` count and ``median_c`` once per distinct candidate group."""
    centres = repartition_for_fan_out(
        candidates.select(*_CANDIDATE_GROUP_KEY), _CANDIDATE_GROUP_KEY
    ).distinct()
    is_in_band = F.col("temperature_c").between(F.col("lowest"), F.col("highest"))
    shared_histogram = centres.join(
        bands.filter(F.col("shared") > 0), _CELL_TIME_KEY
    ).select(*_CANDIDATE_GROUP_KEY, "lowest", F.col("shared") - is_in_band.cast("int"))
    time_columns = {"clock": ntz_to_micros(F.col("reading_time"))}
    neighbour_readings = readings.withColumns(time_columns).withColumnRenamed(
        "temperature_c", "value"
    )
    boundary_counts = count_boundary_values(
        search_index, candidates.withColumns(time_columns), neighbour_readings
    )
    boundary_histogram = centres.withColumns(time_columns).join(
        boundary_counts, [*LOCATION_COLUMNS, "clock"]
    )
    return (
        shared_histogram.union(
            boundary_histogram.select(*_CANDIDATE_GROUP_KEY, "value", "count")
        )
        .toDF(*_CANDIDATE_GROUP_KEY, "value", "count")
        .groupBy(*_CANDIDATE_GROUP_KEY)
        .agg(
            F.sum("count").alias("neighbours"),
            F.percentile("value", 0.5, F.col("count")).alias("median_c"),
        )
    )
