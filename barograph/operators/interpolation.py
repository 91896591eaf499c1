"""Inverse-distance weighting over many dates, computing pairwise distances once per period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.geometry import (
    AXES,
    EARTH_RADIUS_KM,
    arc_to_chord_km,
    pairwise_chord_distances,
)
from barograph.functions.numeric import floor_div
from barograph.operators.grid import LOCATION_COLUMNS, with_ecef_coordinates
from barograph.operators.proximity import RadiusSearchIndex
from barograph.session import repartition_for_fan_out, register_pickle_by_value

PERIOD_DAYS = 128

# Distances are clamped to this minimum so that a co-located donor has a finite weight.
_MIN_DISTANCE_KM = 1.0
_GAPS_PER_BATCH = 1_000

_TILE_KEYS = ["other_cell", "other_lane", "lane", "period"]
_PARTIAL_SUMS_SCHEMA = "latitude double, longitude double, day int, donors long, weighted double, weights double"


def inverse_distance_means(
    search_index: RadiusSearchIndex, gaps: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the count and weighted ``mean`` of in-radius ``donors`` per gap location and ``date``.

    Both DataFrames have the columns of ``search_index.points`` and a ``date``; ``observations``
    also has a ``value``. Weights are inverse squared distances. Exact weights need every pair of
    locations within the radius, but the pairs are never materialized as rows: each task takes one
    salt bucket of donors and one salt bucket of each neighbouring cell, computes their distances
    once, and aggregates all dates in a period with a matrix product.
    """
    salt_counts = search_index.near.select(
        F.col("other_cell").alias("cell"), "other_lanes"
    ).distinct()
    by_donor_cell = (
        search_index.near.drop("other_lanes")
        .join(salt_counts, "cell")
        .groupBy("other_cell")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("other_lanes") - 1))

    gap_df = _aggregate_by_period(gaps.withColumn("value", F.lit(0.0))).join(
        search_index.near, "cell"
    )
    donor_df = (
        _aggregate_by_period(observations)
        .withColumnsRenamed({"cell": "other_cell", "lane": "other_lane"})
        .join(
            by_donor_cell.agg(F.max("other_lanes").alias("other_lanes")), "other_cell"
        )
    )
    gap_df = gap_df.withColumn("other_lane", exploded_salt).withColumn(
        "is_gap", F.lit(True)
    )
    donor_df = donor_df.withColumn("lane", exploded_salt).withColumn(
        "is_gap", F.lit(False)
    )
    tiles = donor_df.unionByName(gap_df.select(donor_df.columns))
    max_chord_km = arc_to_chord_km(search_index.radius_km)

    def compute_partial_sums(tile: pa.Table) -> pa.Table:
        is_gap = tile["is_gap"].to_numpy()
        return _fold(tile.filter(is_gap), tile.filter(~is_gap), max_chord_km)

    register_pickle_by_value(__name__)
    partial_sums = (
        with_ecef_coordinates(repartition_for_fan_out(tiles, _TILE_KEYS))
        .groupBy(*_TILE_KEYS)
        .applyInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
    )
    return partial_sums.groupBy(
        *LOCATION_COLUMNS, F.date_from_unix_date("day").alias("date")
    ).agg(
        F.sum("donors").alias("donors"),
        (F.sum("weighted") / F.sum("weights")).alias("mean"),
    )


def _aggregate_by_period(df: DataFrame) -> DataFrame:
    """Return one row per location and period, with daily ``count`` and ``total`` in ``days``."""
    location_keys = ["cell", "lane", *LOCATION_COLUMNS]
    return (
        df.groupBy(*location_keys, F.unix_date("date").alias("day"))
        .agg(F.count("*").alias("count"), F.sum("value").alias("total"))
        .groupBy(*location_keys, floor_div(F.col("day"), PERIOD_DAYS).alias("period"))
        .agg(F.collect_list(F.struct("day", "count", "total")).alias("days"))
    )


def _fold(gaps: pa.Table, donors: pa.Table, max_chord_km: float) -> pa.Table:
    counts, totals = np.zeros((2, len(donors), PERIOD_DAYS))
    donor_idx, day, count, total = _flatten_days(donors)
    counts[donor_idx, day % PERIOD_DAYS], totals[donor_idx, day % PERIOD_DAYS] = (
        count,
        total,
    )

    batch_results = []
    for start in range(0, len(gaps) or 1, _GAPS_PER_BATCH):
        batch = gaps.slice(start, _GAPS_PER_BATCH)
        chords = pairwise_chord_distances(
            *([table[axis].to_numpy() for axis in AXES] for table in (batch, donors))
        )
        arcs = (
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_KM), 1))
        )
        weights = (chords <= max_chord_km) / np.maximum(arcs, _MIN_DISTANCE_KM) ** 2

        gap_idx, day, *_ = _flatten_days(batch)
        gap_day_idx = gap_idx, day % PERIOD_DAYS
        partial_sums = {
            **{name: batch[name].take(gap_idx) for name in LOCATION_COLUMNS},
            "day": day,
            "donors": ((chords <= max_chord_km) @ counts)[gap_day_idx].astype(np.int64),
            "weighted": (weights @ totals)[gap_day_idx],
            "weights": (weights @ counts)[gap_day_idx],
        }
        batch_results.append(pa.table(partial_sums).filter(partial_sums["donors"] > 0))
    return pa.concat_tables(batch_results)


def _flatten_days(locations: pa.Table) -> list[np.ndarray]:
    """Flatten ``days`` into arrays of parent row index, day, count and total."""
    days = locations["days"].combine_chunks()
    columns = days.value_parent_indices(), *days.flatten().flatten()
    return [column.to_numpy() for column in columns]
