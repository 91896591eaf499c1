"""Exact radius and nearest-neighbour searches over rows with ``latitude`` and ``longitude``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.geometry import (
    AXES,
    EARTH_RADIUS_KM,
    TOLERANCE_KM,
    euclidean_norm,
    z_order,
)
from barograph.operators.grid import (
    BLOCK_KEYS,
    LOCATION_COLUMNS,
    Grid,
    with_other_prefix,
    compute_bounding_boxes,
    chord_to_other,
    explode_to_blocks,
    distance_to_other,
    with_block,
    with_ecef_coordinates,
)
from barograph.operators.ranking import top_n_per_group
from barograph.operators.salting import join_dimension
from barograph.session import run_concurrently, materialize_lookup_table, materialize

POINTS_PER_SALT_BUCKET = 500
MAX_DIRECT_COMPARISONS = 2_500

# After this many splits, a subcell is a few hundredths of a millimetre wide.
_MAX_SPLIT_DEPTH = 30


@dataclass(frozen=True)
class RadiusSearchIndex:
    """A grid-based spatial index for fixed-radius searches over a static set of points.

    ``points`` includes each point's ``cell``, which is smaller in dense areas, and its ``lane``, a
    salt that splits cells that are still too large. ``near`` maps each ``cell`` to every
    ``other_cell`` within the radius, with ``all_within`` set if all their point pairs are within it.
    """

    radius_km: float
    points: DataFrame
    near: DataFrame

    @classmethod
    def around(
        cls,
        points: DataFrame,
        radius_km: float,
        points_per_lane: int = POINTS_PER_SALT_BUCKET,
        split_crowded: bool = True,
    ) -> RadiusSearchIndex:
        """Index ``points`` for searches within ``radius_km``. All columns must be numeric."""
        grid = Grid(radius_km)
        gridded_points = grid.place(points)
        gridded_points = materialize(
            grid.split_crowded(gridded_points) if split_crowded else gridded_points
        )
        boxes = compute_bounding_boxes(gridded_points, ["cell"])
        boxes = materialize(
            boxes.withColumn("lanes", F.ceil(F.col("size") / points_per_lane))
        )
        salted_points = gridded_points.join(
            boxes.select("cell", "lanes"), "cell"
        ).select(
            *points.columns,
            "cell",
            F.pmod(F.xxhash64(*LOCATION_COLUMNS), "lanes").alias("lane"),
        )
        cell_pairs = grid.near_cells(boxes).select(
            "cell", "other_cell", "other_lanes", "all_within"
        )
        lookup_tables = run_concurrently(
            points.sparkSession,
            lambda: materialize_lookup_table(salted_points),
            lambda: materialize_lookup_table(cell_pairs),
        )
        return cls(radius_km, *lookup_tables)

    def count_pairs(self, df: DataFrame) -> int:
        """Count the rows :meth:`pairs` would return for ``df``, without generating them."""
        cell_counts = df.groupBy("cell").count()
        return cell_counts.join(self.near, "cell").agg(F.sum("count")).first()[0] or 0

    def pairs(self, df: DataFrame, time_column: str, num_partitions: int) -> DataFrame:
        """Explode each row into one per ``other_cell`` in range of its ``cell``, with ``all_within``.

        Rows are range-partitioned by ``time_column`` and cell before the fan-out. This spreads out
        a skewed cell or timestamp while mostly keeping neighbouring cells in the same partition.
        """
        neighbour_cells = (
            self.near.groupBy("cell")
            .agg(F.collect_list(F.struct("other_cell", "all_within")).alias("near"))
            .select("cell", "near.other_cell", "near.all_within")
        )
        partitioned_df = df.join(neighbour_cells, "cell").repartitionByRange(
            num_partitions, time_column, "cell"
        )
        return partitioned_df.select(
            *df.columns, F.inline(F.arrays_zip("other_cell", "all_within"))
        )


def find_linked_cells(
    gridded_points: DataFrame,
    grid: Grid,
    keys: Sequence[str] = (),
    direct: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Find pairs ``cell < other_cell`` linked by two points within the radius with equal ``keys``.

    The result may contain duplicates. When the bounding-box check is inconclusive, points are
    compared only if that takes at most ``direct`` comparisons. Larger subcells are bisected along
    each axis and their boxes rechecked, so dense cells are never compared point by point.
    """

    def subcell_id(depth: int, alias: str = "part") -> Column:
        indices = [F.floor(F.col(axis) / grid.side_km * 2**depth) for axis in AXES]
        return F.xxhash64(*indices).alias(alias)

    link_keys = [*keys, "cell", "other_cell"]
    subcell_keys = [*keys, "cell", "part"]
    other_subcell_keys = [*keys, "other_cell", "other_part"]
    locations = materialize(
        gridded_points.select(*keys, "cell", *LOCATION_COLUMNS, *AXES).distinct()
    )
    cell_boxes = compute_bounding_boxes(locations, [*keys, "cell", subcell_id(0)])
    pairs = grid.near_cells(cell_boxes, keys).filter(
        F.col("cell") < F.col("other_cell")
    )

    links = []
    for depth in range(_MAX_SPLIT_DEPTH + 1):
        pairs = materialize(pairs)
        box_matches = pairs.filter("all_within").select(*link_keys)
        unresolved_pairs = pairs.filter(~F.col("all_within"))
        compare_directly = (F.col("size") * F.col("other_size") <= direct) | F.lit(
            depth == _MAX_SPLIT_DEPTH
        )
        subcell_points = locations.select(
            *keys, "cell", subcell_id(depth), *LOCATION_COLUMNS
        )
        point_matches = (
            unresolved_pairs.filter(compare_directly)
            .join(subcell_points, subcell_keys)
            .join(with_other_prefix(subcell_points, keys), other_subcell_keys)
            .filter(distance_to_other() <= grid.radius_km)
        )
        links += [box_matches, point_matches.select(*link_keys)]

        dense_pairs = unresolved_pairs.filter(~compare_directly)
        if dense_pairs.isEmpty():
            break
        child_boxes = compute_bounding_boxes(
            locations, [*keys, "cell", subcell_id(depth), subcell_id(depth + 1, "half")]
        )
        pairs = grid.in_reach(
            dense_pairs.join(box_matches, link_keys, "left_anti")
            .select(*link_keys, "part", "other_part")
            .join(child_boxes, subcell_keys)
            .join(with_other_prefix(child_boxes, keys), other_subcell_keys)
            .drop("part", "other_part")
            .withColumnsRenamed({"half": "part", "other_half": "other_part"})
        )
    return reduce(DataFrame.unionByName, links)


def find_nearest_neighbours(points: DataFrame, id_column: str, k: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, with no distance limit.

    Returns the rank (``place``), ``neighbour_id`` and ``distance_km``. Ties go to the lower ID, so
    only the first ``k + 1`` points at a location can be neighbours, and co-located points share one
    search. Each location searches at most eight surrounding blocks, which are guaranteed to contain
    its neighbours and are very small in dense areas.
    """
    points = points.select(F.col(id_column).alias("id"), *LOCATION_COLUMNS)
    pairs = (
        find_neighbour_candidates(points, k)
        .filter(chord_to_other() <= F.col("reach"))
        .select(
            *LOCATION_COLUMNS,
            F.col("other_id").alias("neighbour_id"),
            distance_to_other(),
        )
    )
    # Compare distances at micrometre precision; anything finer is floating-point noise.
    closest_first = [F.rint(F.col("distance_km") * 1e9), "neighbour_id"]
    top_candidates = (
        top_n_per_group(pairs, LOCATION_COLUMNS, closest_first, k + 1)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.collect_list(F.struct("place", "neighbour_id", "distance_km")).alias(
                "shortlist"
            )
        )
    )
    without_self = F.filter(
        F.sort_array("shortlist"), lambda n: n["neighbour_id"] != F.col("id")
    )
    return (
        points.join(materialize(top_candidates), list(LOCATION_COLUMNS))
        .select(
            "id", F.posexplode(F.slice(without_self, 1, k)).alias("index", "neighbour")
        )
        .select(
            F.col("id").alias(id_column),
            (F.col("index") + 1).alias("place"),
            "neighbour.neighbour_id",
            "neighbour.distance_km",
        )
    )


def find_neighbour_candidates(points: DataFrame, k: int) -> DataFrame:
    """Pair each location and its search radius (``reach``) with every point in its search blocks.

    An isolated location's block may contain a dense cluster. Such skewed blocks are detected by
    row count and spread across many tasks.
    """
    eligible_points = with_ecef_coordinates(
        top_n_per_group(points, LOCATION_COLUMNS, ["id"], k + 1)
    )
    eligible_points = materialize(_with_search_radius(eligible_points, k))

    block_size = F.pow(2.0, "level")
    radius = F.col("reach")
    locations = eligible_points.filter(F.col("place") == 1).select(
        *LOCATION_COLUMNS, *AXES, "reach", F.ceil(F.log2(2 * radius)).alias("level")
    )
    # Levels are powers of two between the tolerance and the Earth's size: about forty at most.
    levels = [row.level for row in locations.select("level").distinct().collect()]
    probes = explode_to_blocks(
        locations,
        lambda axis: F.col(axis) - radius,
        lambda axis: F.col(axis) + radius,
        block_size,
    )
    points_by_level = eligible_points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<bigint>"))
    )

    block_id = F.xxhash64("level", *BLOCK_KEYS).alias("cube")
    candidates = with_other_prefix(
        with_block(points_by_level, F.col, block_size).select(
            block_id, "id", *LOCATION_COLUMNS, *AXES
        ),
        ["cube"],
    )
    return join_dimension(
        candidates,
        probes.select(block_id, *LOCATION_COLUMNS, *AXES, radius),
        "cube",
        ["other_id"],
    )


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add ``reach``, an upper bound on the chord distance to the ``k``-th nearest neighbour.

    Any ``k`` points give a valid bound, and adjacent points on a Z-order curve give a tight one.
    The curve can therefore be range-partitioned without reading across partition boundaries.
    """
    sort_columns = ["curve", *LOCATION_COLUMNS, "id"]
    window = Window.partitionBy("stretch").orderBy(*sort_columns)
    chords = [
        euclidean_norm(
            [shift_fn(axis, offset).over(window) - F.col(axis) for axis in AXES]
        )
        for shift_fn in (F.lag, F.lead)
        for offset in range(1, k + 1)
    ]
    upper_bound = F.coalesce(
        F.array_sort(F.array(*chords))[k - 1], F.lit(2 * EARTH_RADIUS_KM)
    )
    return (
        points.withColumn("curve", z_order(F.col("latitude"), F.col("longitude")))
        .repartitionByRange(*sort_columns)
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("reach", upper_bound + TOLERANCE_KM)
        .drop("curve", "stretch")
    )
