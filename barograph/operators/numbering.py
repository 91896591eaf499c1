"""Row numbering for surrogate keys and offsets, without a global window.

For gapless numbering, rows are materialized once with their index within the partition, so the
numbers are stable across retries and rereads. Partition sizes are joined in as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.session import get_broadcast_row_limit, materialize

_ROW_ID_COLUMN = "_place"
_SEGMENT_KEYS = ["_task", "_lane"]

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition ID above.
_ROW_BITS = 33


def number_rows(df: DataFrame, output_column: str, start: int) -> DataFrame:
    """Number the rows consecutively from ``start``, in their current order."""
    return _assign_row_numbers(df, output_column, F.lit(0), [start])


def number_rows_by_group(
    df: DataFrame, output_column: str, group_column: str, starts: Sequence[int]
) -> DataFrame:
    """Number the rows whose ``group_column`` is ``i`` from ``starts[i]``, in their current order."""
    indexed_df = df.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
    return _assign_row_numbers(
        indexed_df.sortWithinPartitions(group_column, _ROW_ID_COLUMN),
        output_column,
        F.col(group_column),
        starts,
    )


def number_interleaved(
    df: DataFrame, output_column: str, start: int, num_partitions: int
) -> DataFrame:
    """Assign unique numbers from ``start``, with gaps, across at most ``num_partitions`` partitions.

    Each partition uses a stride of ``num_partitions``, so no count or materialization is needed. A
    retried task must receive the same rows, as it does after a shuffle by key.
    """
    row_number = (
        start
        + _index_in_partition(F.col(_ROW_ID_COLUMN)) * num_partitions
        + F.shiftright(_ROW_ID_COLUMN, _ROW_BITS)
    )
    indexed_df = df.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
    return indexed_df.withColumn(output_column, row_number).drop(_ROW_ID_COLUMN)


def _assign_row_numbers(
    df: DataFrame, output_column: str, group_index: Column, starts: Sequence[int]
) -> DataFrame:
    """Number rows per group. Each partition of ``df`` must be sorted by ``group_index``."""
    indexed_df = materialize(
        df.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
    )
    segmented_df = indexed_df.withColumns(
        {"_task": F.shiftright(_ROW_ID_COLUMN, _ROW_BITS), "_lane": group_index}
    )
    # Offset = this group's rows in earlier partitions - earlier groups' rows in this partition.
    group_running_count = F.sum("count").over(
        Window.partitionBy("_lane").orderBy("_task")
    )
    partition_running_count = F.sum("count").over(
        Window.partitionBy("_task").orderBy("_lane")
    )
    offsets = (
        segmented_df.groupBy(*_SEGMENT_KEYS)
        .count()
        .select(
            *_SEGMENT_KEYS,
            (group_running_count - partition_running_count).alias("_shift"),
        )
    )
    if indexed_df.rdd.getNumPartitions() * len(starts) <= get_broadcast_row_limit(
        df.sparkSession
    ):
        offsets = F.broadcast(offsets)
    start = F.lit(np.array(starts, np.int64))[F.col("_lane")]
    row_number = start + F.col("_shift") + _index_in_partition(F.col(_ROW_ID_COLUMN))
    return (
        segmented_df.join(offsets, _SEGMENT_KEYS)
        .withColumn(output_column, row_number)
        .drop(_ROW_ID_COLUMN, *_SEGMENT_KEYS, "_shift")
    )


def _index_in_partition(row_id: Column) -> Column:
    return row_id.bitwiseAND(2**_ROW_BITS - 1)
