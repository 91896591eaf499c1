"""Lag/lead values and run detection (gaps and islands) for keyed time series.

The series are range-partitioned into slices of roughly equal row count, so a hot key is spread
across as many tasks as it needs. The time column is in microseconds and is unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.operators.ordered import SLICE_COLUMN, OrderedGroups

_BOTH_SIDES = ("previous", "next")


def with_adjacent_values(
    df: DataFrame,
    key: str,
    time_column: str,
    value_columns: Sequence[str],
    reach: int,
    sides: Sequence[str] = _BOTH_SIDES,
) -> DataFrame:
    """Add ``previous_<column>`` and/or ``next_<column>`` for the time and value columns.

    They are null if the adjacent row is missing or more than ``reach`` microseconds away.
    """
    return _build_overlapping_slices(
        df, key, time_column, value_columns, reach, sides
    ).drop(SLICE_COLUMN)


def find_runs(
    df: DataFrame,
    key: str,
    time_column: str,
    value_column: str,
    reach: int,
    min_duration: int = 0,
) -> DataFrame:
    """Find maximal runs of the same non-null value, with consecutive rows at most ``reach`` apart.

    Returns one row per run lasting at least ``min_duration``: the key, the value, ``first_clock``,
    ``last_clock``, ``length`` and ``next_value``, the value that follows within ``reach``, if any.
    """
    adjacent_df = _build_overlapping_slices(
        df.select(key, time_column, value_column),
        key,
        time_column,
        [value_column],
        reach,
        _BOTH_SIDES,
    )
    flagged_df = adjacent_df.withColumns(
        {
            "opens": ~F.col(value_column).eqNullSafe(F.col(f"previous_{value_column}")),
            "closes": ~F.col(value_column).eqNullSafe(F.col(f"next_{value_column}")),
        }
    )
    running_frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_start_count = F.count_if("opens")
    run_segments = (
        flagged_df.withColumn(
            "piece",
            run_start_count.over(
                running_frame.partitionBy(key, SLICE_COLUMN).orderBy(time_column)
            ),
        )
        .groupBy(key, SLICE_COLUMN, "piece", value_column)
        .agg(
            F.min(time_column).alias("first_clock"),
            F.max(time_column).alias("last_clock"),
            F.count("*").alias("length"),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
            F.max(F.when(F.col("closes"), F.col(f"next_{value_column}"))).alias(
                "next_value"
            ),
        )
    )

    # Only segments of runs that span slices (at most two per slice) share a single window per key.
    is_complete_run = F.col("opens") & F.col("closes")
    meets_min_duration = F.col("last_clock") - F.col("first_clock") >= min_duration
    return (
        run_segments.filter(~is_complete_run | meets_min_duration)
        .withColumn(SLICE_COLUMN, F.when(is_complete_run, F.col(SLICE_COLUMN)))
        .withColumn(
            "run",
            run_start_count.over(
                running_frame.partitionBy(key, SLICE_COLUMN).orderBy("first_clock")
            ),
        )
        .groupBy(key, SLICE_COLUMN, "run", value_column)
        .agg(
            F.min("first_clock").alias("first_clock"),
            F.max("last_clock").alias("last_clock"),
            F.sum("length").alias("length"),
            F.max("next_value").alias("next_value"),
        )
        .filter(meets_min_duration)
        .drop(SLICE_COLUMN, "run")
    )


def _build_overlapping_slices(
    df: DataFrame,
    key: str,
    time_column: str,
    value_columns: Sequence[str],
    reach: int,
    sides: Sequence[str],
) -> DataFrame:
    """Compute lag/lead values in one window by padding each slice with its adjacent rows."""
    series = OrderedGroups.sorted_by(df, [key], [time_column])
    window = Window.partitionBy(key, SLICE_COLUMN).orderBy(time_column)
    adjacent_columns = {}
    for side in sides:
        shift_fn = F.lead if side == "next" else F.lag
        within_max_gap = (
            F.abs(shift_fn(time_column).over(window) - F.col(time_column)) <= reach
        )
        for name in (time_column, *value_columns):
            adjacent_columns[f"{side}_{name}"] = F.when(
                within_max_gap, shift_fn(name).over(window)
            )
    return (
        series.with_borders("is_lent")
        .withColumns(adjacent_columns)
        .filter("NOT is_lent")
        .drop("is_lent")
    )
