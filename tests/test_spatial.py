"""Compare spatial searches with brute-force SQL on synthetic, densely clustered cities."""

from __future__ import annotations

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from barograph import schemas, session
from barograph.operators.grid import LOCATION_COLUMNS, Grid
from barograph.operators.proximity import (
    RadiusSearchIndex,
    find_linked_cells,
    find_neighbour_candidates,
)
from barograph.plans.outliers import neighbour_outliers
from barograph.plans.rollups import aggregate_daily_measures
from barograph.plans.spatial import fill_from_neighbours
from barograph.queries.catalog import all_queries, duckdb_sql
from barograph.sources.dataset import Dataset
from tests.builders import make_fact_row, make_df, write_table
from tests.comparison import assert_matches_sql, assert_rows

# Per cluster: city count, centre latitude, centre longitude and standard deviation in degrees.
POINT_CLUSTERS = [
    (260, 48.0, 11.0, 0.25),
    (70, 48.1, 11.1, 1e-4),
    (40, -20.0, 30.0, 0.0),
    (60, 0.0, 180.0, 0.3),
    (12, 0.0, 0.0, 30.0),
]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = Random(5)
    locations = [(89.8 + rng.random() / 5, rng.uniform(-180, 180)) for _ in range(40)]
    for city_count, latitude, longitude, stddev in POINT_CLUSTERS:
        for _ in range(city_count):
            wrapped_longitude = (rng.gauss(longitude, stddev) + 180) % 360 - 180
            locations.append((rng.gauss(latitude, stddev), wrapped_longitude))
    rng.shuffle(locations)
    write_table(
        data_dir,
        schemas.CITIES,
        [(n, f"Town {n}", *p) for n, p in enumerate(locations)],
    )

    stddev_by_time = {
        "01T00:00": 1.0,
        "01T01:00": 3.0,
        "01T02:00": 9.0,
        "02T00:00": 5.0,
    }
    readings = [
        make_fact_row(
            city_id,
            f"2026-01-{time}",
            round(rng.gauss(10, stddev)),
            rain=rng.choice([0, 0, 1]),
        )
        for city_id in range(len(locations))
        for time, stddev in stddev_by_time.items()
        if rng.random() < 0.7
    ]
    write_table(data_dir, schemas.HOURLY_HISTORY, readings)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    "nearest_cities city_regions rain_systems fill_from_neighbours neighbour_outliers".split(),
)
def test_spatial_queries_match_sql_on_dense_clusters(spark, crowded, name):
    assert_matches_sql(all_queries()[name](spark, crowded), crowded, duckdb_sql(name))


def test_small_lanes_find_all_neighbours_without_broadcast_joins(
    spark, crowded, setting
):
    setting(session.BROADCAST_ROWS_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    data = Dataset(spark, crowded)
    imputed = fill_from_neighbours(
        aggregate_daily_measures(data.hourly), data.cities, points_per_lane=10
    )
    assert_matches_sql(imputed, crowded, duckdb_sql("fill_from_neighbours"))
    outliers = neighbour_outliers(data.hourly, data.cities, points_per_lane=10)
    assert_matches_sql(outliers, crowded, duckdb_sql("neighbour_outliers"))

    index = RadiusSearchIndex.around(
        data.cities.select(*LOCATION_COLUMNS), radius_km=30, points_per_lane=10
    )
    assert (
        index.points.distinct()
        .groupBy("cell", "lane")
        .count()
        .filter("count > 25")
        .isEmpty()
    )


def test_cell_pair_partitions_respect_pairs_per_task_limit(spark, crowded, monkeypatch):
    original_pairs = RadiusSearchIndex.pairs
    partition_sizes = []

    def record_partition_sizes(*args):
        pairs = original_pairs(*args)
        partition_sizes.extend(
            size for _, size in pairs.groupBy(F.spark_partition_id()).count().collect()
        )
        return pairs

    monkeypatch.setattr(RadiusSearchIndex, "pairs", record_partition_sizes)
    data = Dataset(spark, crowded)
    outliers = neighbour_outliers(data.hourly, data.cities, pairs_per_task=1_000)
    assert_matches_sql(outliers, crowded, duckdb_sql("neighbour_outliers"))
    assert max(partition_sizes) <= 1_000 < sum(partition_sizes) / 8


def test_searching_dense_cluster_from_remote_cities_avoids_partition_skew(
    spark, setting
):
    setting("spark.sql.shuffle.partitions", 64)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    dense_rows = [(n, 48 + n // 50 / 1000, 11 + n % 50 / 1000) for n in range(2_500)]
    remote_rows = [(-n, 30.0, 11 + n / 100) for n in (1, 2, 3)]
    points = make_df(
        spark,
        {"id": "bigint", **dict.fromkeys(LOCATION_COLUMNS, "double")},
        dense_rows + remote_rows,
    )
    counts_by_partition = (
        find_neighbour_candidates(points, 3).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in counts_by_partition.collect()]
    assert len(partition_sizes) == 64 and max(partition_sizes) < 3 * median(
        partition_sizes
    )


def test_cell_subdivision_finds_same_links_as_pairwise_comparison(spark, crowded):
    grid = Grid(25)
    indexed_points = grid.place(
        Dataset(spark, crowded).cities.select(*LOCATION_COLUMNS)
    )
    assert_rows(
        find_linked_cells(indexed_points, grid, direct=6).distinct(),
        find_linked_cells(indexed_points, grid, direct=10**9).distinct(),
    )
