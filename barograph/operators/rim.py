"""Count values in cells on the search radius boundary, which need point-level distance checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.clock import DAY
from barograph.functions.geometry import AXES, arc_to_chord_km, pairwise_chord_distances
from barograph.functions.numeric import floor_div
from barograph.operators.grid import LOCATION_COLUMNS, with_ecef_coordinates
from barograph.operators.proximity import RadiusSearchIndex
from barograph.session import repartition_for_fan_out, register_pickle_by_value

_PERIOD = 7 * DAY
_TILE_KEY = ["cell", "lane", "other_lane", "period"]
_COUNTS_SCHEMA = (
    "latitude double, longitude double, clock long, value double, count long"
)


def count_boundary_values(
    search_index: RadiusSearchIndex, centres: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the ``count`` of each in-radius ``value`` in boundary cells, per centre and ``clock``.

    Both DataFrames have the columns of ``search_index.points`` and a ``clock`` in microseconds.
    ``neighbours`` also has a ``value``. ``centres`` has the ``low`` and ``high`` bounds for its cell
    and clock, and values are clipped to these bounds before counting.

    Pairs are never materialized as rows. Each task takes one salt bucket of a cell and one salt
    bucket of its boundary cells, computes their distances once per week, and counts the values at
    each timestamp with a matrix product.
    """
    boundary_cells = search_index.near.where(~F.col("all_within"))
    clipped_value = F.least(F.greatest("value", "low"), "high").alias("value")
    renamed_neighbours = neighbours.withColumnsRenamed(
        {"cell": "other_cell", "lane": "other_lane"}
    )
    value_counts = renamed_neighbours.groupBy(
        "other_cell", "other_lane", *LOCATION_COLUMNS, "clock", "value"
    ).count()
    neighbour_df = (
        centres.select("cell", "lane", "clock", "low", "high")
        .distinct()
        .join(boundary_cells, "cell")
        .join(value_counts, ["other_cell", "clock"])
        .select(
            "cell",
            "lane",
            "other_lane",
            *LOCATION_COLUMNS,
            "clock",
            clipped_value,
            "count",
        )
    )
    centre_df = (
        centres.select("cell", "lane", *LOCATION_COLUMNS, "clock")
        .distinct()
        .join(
            boundary_cells.groupBy("cell").agg(
                F.max("other_lanes").alias("other_lane")
            ),
            "cell",
        )
        .withColumn(
            "other_lane", F.explode(F.sequence(F.lit(0), F.col("other_lane") - 1))
        )
    )
    combined_df = neighbour_df.unionByName(centre_df, allowMissingColumns=True)
    tiles = repartition_for_fan_out(
        combined_df.withColumn("period", floor_div(F.col("clock"), _PERIOD)), _TILE_KEY
    )
    max_chord_km = arc_to_chord_km(search_index.radius_km)
    register_pickle_by_value(__name__)
    grouped = with_ecef_coordinates(tiles).groupBy(*_TILE_KEY)
    return grouped.applyInPandas(
        lambda tile: _count_tile_values(tile, max_chord_km), _COUNTS_SCHEMA
    )


def _count_tile_values(tile: pd.DataFrame, max_chord_km: float) -> pd.DataFrame:
    is_centre = tile["count"].isna().to_numpy()
    clock, value, count = (
        tile[name].to_numpy() for name in ("clock", "value", "count")
    )
    coords = tile[list(AXES)].to_numpy()
    location_idx = np.zeros(len(tile), np.int64)
    centre_coords, location_idx[is_centre] = np.unique(
        coords[is_centre], axis=0, return_inverse=True
    )
    neighbour_coords, location_idx[~is_centre] = np.unique(
        coords[~is_centre], axis=0, return_inverse=True
    )
    within_radius = (
        pairwise_chord_distances(centre_coords.T, neighbour_coords.T) <= max_chord_km
    )

    result_rows = []
    result_values = []
    result_counts = []
    for group_idx in tile.groupby("clock").indices.values():
        centre_idx = group_idx[is_centre[group_idx]]
        neighbour_idx = group_idx[~is_centre[group_idx]]
        unique_values, value_idx = np.unique(value[neighbour_idx], return_inverse=True)
        neighbour_counts = np.zeros((len(neighbour_idx), len(unique_values)))
        neighbour_counts[np.arange(len(neighbour_idx)), value_idx] = count[
            neighbour_idx
        ]
        centre_counts = (
            within_radius[np.ix_(location_idx[centre_idx], location_idx[neighbour_idx])]
            @ neighbour_counts
        )
        row_idx, value_idx = np.nonzero(centre_counts)
        result_rows.append(centre_idx[row_idx])
        result_values.append(unique_values[value_idx])
        result_counts.append(centre_counts[row_idx, value_idx].astype(np.int64))
    result_rows, result_values, result_counts = map(
        np.concatenate, (result_rows, result_values, result_counts)
    )
    return (
        tile[list(LOCATION_COLUMNS)]
        .iloc[result_rows]
        .assign(clock=clock[result_rows], value=result_values, count=result_counts)
    )
