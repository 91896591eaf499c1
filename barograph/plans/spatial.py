"""Spatial analysis of weather across neighbouring cities, using great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.clock import ntz_to_epoch_hour, epoch_hour_to_ntz
from barograph.operators.components import with_component
from barograph.operators.grid import LOCATION_COLUMNS, Grid
from barograph.operators.interpolation import inverse_distance_means
from barograph.operators.proximity import (
    POINTS_PER_SALT_BUCKET,
    RadiusSearchIndex,
    find_linked_cells,
    find_nearest_neighbours,
)
from barograph.operators.salting import SaltedGroups, salted_join
from barograph.session import materialize


def find_nearest_cities(cities: DataFrame, num_neighbours: int = 3) -> DataFrame:
    """Find each city's nearest neighbours, which can serve as fallbacks when its feed fails."""
    return find_nearest_neighbours(cities, "city_id", num_neighbours)


def aggregate_daily_by_grid(
    daily: DataFrame, cities: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate daily weather per grid cell, keyed by south-west corner. Cities are weighted equally."""
    corner_cols = [
        (F.floor(F.floor(name) / cell_degrees) * cell_degrees)
        .cast("int")
        .alias(f"cell_{name}")
        for name in LOCATION_COLUMNS
    ]
    return (
        daily.join(cities.select("city_id", *corner_cols), "city_id")
        .groupBy("cell_latitude", "cell_longitude", "reading_date")
        .agg(
            F.count("*").alias("cities"),
            F.min("min_temperature_c").alias("min_temperature_c"),
            F.max("max_temperature_c").alias("max_temperature_c"),
            F.avg("avg_temperature_c").alias("avg_temperature_c"),
            F.avg("total_precipitation_mm").alias("avg_precipitation_mm"),
        )
    )


def find_city_regions(cities: DataFrame, link_km: float = 25.0) -> DataFrame:
    """Find connected components of cities linked within ``link_km``, keyed by their lowest city ID.

    All cities in a grid cell are linked to each other, so the graph uses cells as its nodes.
    """
    grid = Grid(link_km)
    city_cells = grid.place(cities.select("city_id", *LOCATION_COLUMNS))
    edges = find_linked_cells(city_cells, grid).toDF("node", "other")
    members = materialize(
        with_component(city_cells.selectExpr("city_id", "cell AS node"), edges)
    )
    return (
        SaltedGroups(members, ["component"], ["city_id"])
        .with_figures(
            F.min("city_id").alias("region_id"), F.count("*").alias("region_size")
        )
        .select("city_id", "region_id", "region_size")
    )


def find_rain_systems(
    hourly: DataFrame, cities: DataFrame, link_km: float = 25.0
) -> DataFrame:
    """Find areas of precipitation connected across consecutive hours and nearby cities.

    Each graph node is an (hour, grid cell) pair representing that cell's cities with precipitation.
    """
    grid = Grid(link_km)
    wet_city_hours = materialize(
        hourly.filter(F.col("precipitation_mm") > 0)
        .groupBy("city_id", ntz_to_epoch_hour(F.col("reading_time")).alias("hour"))
        .agg(F.sum("precipitation_mm").alias("precipitation"))
        .join(grid.place(cities.select("city_id", *LOCATION_COLUMNS)), "city_id")
    )

    def build_node_id(hour: Column, cell_col: str) -> Column:
        return hour.cast("bigint") * grid.cell_count + F.col(cell_col)

    hour = F.col("hour")
    spatial_edges = find_linked_cells(wet_city_hours, grid, ["hour"]).select(
        build_node_id(hour, "cell").alias("node"),
        build_node_id(hour, "other_cell").alias("other"),
    )
    temporal_edges = (
        wet_city_hours.withColumn(
            "next", F.lead(hour).over(Window.partitionBy("city_id").orderBy(hour))
        )
        .filter(F.col("next") == hour + 1)
        .select(
            build_node_id(hour, "cell").alias("node"),
            build_node_id(hour + 1, "cell").alias("other"),
        )
    )
    edges = spatial_edges.unionByName(temporal_edges)
    return (
        with_component(
            wet_city_hours.withColumn("node", build_node_id(hour, "cell")), edges
        )
        .groupBy("component", "city_id")
        .agg(
            F.min(hour).alias("first"),
            F.max(hour).alias("last"),
            F.count("*").alias("hours"),
            F.sum("precipitation").alias("precipitation"),
        )
        .groupBy("component")
        .agg(
            epoch_hour_to_ntz(F.min("first")).alias("first_hour"),
            F.min_by("city_id", F.struct("first", "city_id")).alias("first_city_id"),
            epoch_hour_to_ntz(F.max("last")).alias("last_hour"),
            F.count("*").alias("cities"),
            F.sum("hours").alias("city_hours"),
            F.sum("precipitation").alias("total_precipitation_mm"),
        )
        .drop("component")
    )


def fill_from_neighbours(
    daily: DataFrame,
    cities: DataFrame,
    radius_km: float = 50.0,
    points_per_lane: int = POINTS_PER_SALT_BUCKET,
) -> DataFrame:
    """Impute a city's missing daily mean temperatures from nearby cities with data for those dates.

    Donors are weighted by inverse squared distance, with a minimum distance of 1 km. Distances are
    computed only for locations with missing data, and are shared between co-located cities.
    """
    locations = cities.select("city_id", *LOCATION_COLUMNS)
    search_index = RadiusSearchIndex.around(
        locations, radius_km, points_per_lane, split_crowded=False
    )
    daily_means = daily.selectExpr(
        "city_id", "reading_date AS date", "avg_temperature_c AS value"
    )
    observations = materialize(daily_means.join(search_index.points, "city_id"))
    dates_with_donors = (
        observations.select(F.col("cell").alias("other_cell"), "date")
        .distinct()
        .join(search_index.near, "other_cell")
        .select("cell", "date")
        .distinct()
    )
    candidates = search_index.points.join(dates_with_donors, "cell")
    gaps = materialize(candidates.join(observations, ["city_id", "date"], "left_anti"))
    estimates = inverse_distance_means(search_index, gaps, observations)
    return salted_join(
        gaps, estimates, [*LOCATION_COLUMNS, "date"], ["city_id"]
    ).selectExpr(
        "city_id", "date AS reading_date", "donors", "mean AS estimated_temperature_c"
    )
