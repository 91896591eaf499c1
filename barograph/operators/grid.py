"""A 3D spatial grid over the globe whose cell diagonal fits within the search radius.

Points are first aggregated into one bounding box per occupied cell. A cell has a bounded number of
neighbouring cells regardless of its point count, so distance checks run on the bounding boxes
first and fall back to individual points only when the result is inconclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.geometry import (
    AXES,
    EARTH_RADIUS_KM,
    TOLERANCE_KM,
    arc_to_chord_km,
    to_ecef,
    great_circle_km,
    euclidean_norm,
)
from barograph.operators.salting import SaltedGroups

LOCATION_COLUMNS = ("latitude", "longitude")
BLOCK_KEYS = [f"block_{axis}" for axis in AXES]

# Below this radius, the number of cells and subcells overflows 64 bits.
_MIN_RADIUS_KM = 1.0

_DENSE_CELL_THRESHOLD = 32
_MAX_PARTS_PER_AXIS = 16


@dataclass(frozen=True)
class Grid:
    """A spatial grid where any two points in the same cell are at most ``radius_km`` apart."""

    radius_km: float

    def __post_init__(self) -> None:
        if self.radius_km < _MIN_RADIUS_KM:
            raise ValueError(f"The radius must be at least {_MIN_RADIUS_KM} km")

    @property
    def side_km(self) -> float:
        """The edge length of a cell, in kilometres."""
        return (arc_to_chord_km(self.radius_km) - TOLERANCE_KM) / math.sqrt(3)

    @property
    def cell_count(self) -> int:
        """The total number of cells. Cell IDs range from 0 to ``cell_count - 1``."""
        return self._cells_per_axis**3

    def place(self, points: DataFrame) -> DataFrame:
        """Add ``x``, ``y``, ``z`` and ``cell`` to rows with a latitude and a longitude."""
        cell_id = F.lit(0)
        for axis in AXES:
            index = F.floor(F.col(axis) / self.side_km) + self._cells_per_axis // 2
            cell_id = cell_id * self._cells_per_axis + index
        return with_ecef_coordinates(points).withColumn("cell", cell_id)

    def split_crowded(self, gridded_points: DataFrame) -> DataFrame:
        """Reassign ``cell`` to split dense cells of ``n`` points into about ``sqrt(n)`` subcells."""
        point_count = F.count("*")
        parts_per_axis = F.least(
            F.ceil(F.pow(point_count, 0.25)), F.lit(_MAX_PARTS_PER_AXIS)
        )
        cell_groups = SaltedGroups(gridded_points, ["cell"], gridded_points.columns)
        points_with_parts = cell_groups.with_figures(
            F.when(point_count >= _DENSE_CELL_THRESHOLD, parts_per_axis).alias("parts")
        )
        cell_id = F.col("cell")
        for axis in AXES:
            grid_coord = F.col(axis) / self.side_km
            subcell_index = F.floor(
                (grid_coord - F.floor(grid_coord)) * F.zeroifnull("parts")
            )
            cell_id = cell_id * (_MAX_PARTS_PER_AXIS + 1) + subcell_index
        return points_with_parts.withColumn("cell", cell_id).drop("parts")

    def near_cells(self, boxes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Pair each cell with every cell, including itself, that may have a point within the radius.

        Only bounding boxes with matching ``keys`` are paired. See :meth:`in_reach` for the output.
        """
        chord_km = arc_to_chord_km(self.radius_km) + TOLERANCE_KM
        block_size = F.lit(2 * (chord_km + self.side_km))
        probes = explode_to_blocks(
            boxes,
            lambda axis: F.col(f"box.low_{axis}") - (chord_km + self.side_km),
            lambda axis: F.col(f"box.high_{axis}") + chord_km,
            block_size,
        )
        candidates = with_block(
            with_other_prefix(boxes, keys),
            lambda axis: F.col(f"other_box.low_{axis}"),
            block_size,
        )
        return self.in_reach(
            probes.join(candidates, [*keys, *BLOCK_KEYS]).drop(*BLOCK_KEYS)
        )

    def in_reach(self, box_pairs: DataFrame) -> DataFrame:
        """Keep box pairs within the radius. ``all_within`` flags those entirely within it."""
        gaps, spans = [], []
        for axis in AXES:
            gap_above = F.col(f"other_box.low_{axis}") - F.col(f"box.high_{axis}")
            gap_below = F.col(f"box.low_{axis}") - F.col(f"other_box.high_{axis}")
            gaps.append(F.greatest(gap_above, gap_below, F.lit(0.0)))
            spans.append(F.least(gap_above, gap_below))
        chord_km = arc_to_chord_km(self.radius_km)
        return (
            box_pairs.filter(euclidean_norm(gaps) <= chord_km + TOLERANCE_KM)
            .withColumn("all_within", euclidean_norm(spans) <= chord_km - TOLERANCE_KM)
            .drop("box", "other_box")
        )

    @property
    def _cells_per_axis(self) -> int:
        return 2 * math.ceil(EARTH_RADIUS_KM / self.side_km) + 2


def with_ecef_coordinates(points: DataFrame) -> DataFrame:
    """Add Earth-centred, Earth-fixed (ECEF) coordinates ``x``, ``y`` and ``z``."""
    return points.withColumns(to_ecef(F.col("latitude"), F.col("longitude")))


def compute_bounding_boxes(
    points: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Return the bounding ``box`` and point count (``size``) of each group."""
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in AXES]
    upper_bounds = [F.max(axis).alias(f"high_{axis}") for axis in AXES]
    box = F.struct(*lower_bounds, *upper_bounds).alias("box")
    return points.groupBy(*keys).agg(box, F.count("*").alias("size"))


def with_other_prefix(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except ``keys`` with ``other_``, for the right side of a self-join."""
    return df.toDF(*[name if name in keys else f"other_{name}" for name in df.columns])


def distance_to_other() -> Column:
    """Return the great-circle ``distance_km`` between the two points of a pair."""
    coordinates = [
        F.col(prefix + name) for prefix in ("", "other_") for name in LOCATION_COLUMNS
    ]
    return great_circle_km(*coordinates).alias("distance_km")


def chord_to_other() -> Column:
    """Return a pair's chord distance, which is far cheaper than the great-circle distance."""
    return euclidean_norm([F.col(axis) - F.col(f"other_{axis}") for axis in AXES])


def with_block(
    df: DataFrame, coordinate: Callable[[str], Column], block_size: Column
) -> DataFrame:
    """Add the indices of the cubic block containing the point given by ``coordinate(axis)``."""
    return df.withColumns(
        {f"block_{axis}": F.floor(coordinate(axis) / block_size) for axis in AXES}
    )


def explode_to_blocks(
    df: DataFrame,
    lower_bound: Callable[[str], Column],
    upper_bound: Callable[[str], Column],
    block_size: Column,
) -> DataFrame:
    """Explode each row into one row per cubic block that its bounding box overlaps."""
    for axis in AXES:
        block_indices = F.sequence(
            F.floor(lower_bound(axis) / block_size),
            F.floor(upper_bound(axis) / block_size),
        )
        df = df.withColumn(f"block_{axis}", F.explode(block_indices))
    return df
