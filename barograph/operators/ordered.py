"""Running aggregates over groups that may be too large for one task.

A window partitioned by key sends each group to a single task. Instead, the rows are first
range-partitioned into slices of about one partition each. Windows run within a slice, and the
contribution of preceding slices is carried forward through one summary row per group and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.session import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order`` within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_task_per_slice: bool = False

    @classmethod
    def sorted_by(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Order each group ascending, nulls first. ``order_by`` should be unique within a group.

        Range boundaries are sampled, so the slices are materialized to stay stable across retries.
        """
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        return cls(
            materialize(
                partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
            ),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all the columns added so far."""
        return self.sliced.drop(SLICE_COLUMN)

    def total_before(self, output_column: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
        return self._fold(
            output_column,
            value,
            F.sum,
            F.sum(value),
            lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        )

    def max_before(self, output_column: str, value: Column) -> OrderedGroups:
        """Add the maximum ``value`` over the group's preceding rows, or null for the first row."""
        return self._fold(output_column, value, F.max, F.max(value), F.greatest)

    def previous(self, output_column: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value``, which must be non-null. The first row gets null."""
        return self._fold(
            output_column,
            value,
            F.last,
            F.max_by(value, F.struct(*self.order)),
            F.coalesce,
        )

    def with_borders(self, flag_column: str) -> DataFrame:
        """Partition by slice, adding flagged copies of the rows just before and after each slice."""
        columns = self.rows.columns
        row = F.struct(*columns)
        sort_key = F.struct(*self.keys, *self.order)
        slice_bounds = self.sliced.groupBy(SLICE_COLUMN).agg(
            F.min_by(row, sort_key).alias("first"),
            F.max_by(row, sort_key).alias("last"),
        )
        # This unpartitioned window holds only one row per slice.
        slice_window = Window.orderBy(SLICE_COLUMN)
        overlap_structs = [
            F.struct(
                shift_fn(SLICE_COLUMN).over(slice_window).alias(SLICE_COLUMN),
                F.col(bound).alias("row"),
            )
            for shift_fn, bound in ((F.lag, "first"), (F.lead, "last"))
        ]
        exploded_df = slice_bounds.select(
            F.array(*overlap_structs).alias("loans")
        ).select(F.inline("loans"))
        overlap_df = exploded_df.filter(F.isnotnull(SLICE_COLUMN)).select(
            "row.*", SLICE_COLUMN, F.lit(True).alias(flag_column)
        )
        return self._task_per_slice(
            self.sliced.withColumn(flag_column, F.lit(False)).unionByName(overlap_df)
        )

    def _fold(
        self,
        output_column: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        slice_summary: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        slice_keys = [*self.keys, SLICE_COLUMN]
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_slices = preceding_frame.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        preceding_rows = preceding_frame.partitionBy(*slice_keys).orderBy(*self.order)
        # Only groups that span a slice boundary carry a value over: at most one row per slice.
        carryover_df = (
            self.sliced.groupBy(*slice_keys)
            .agg(slice_summary.alias("_summary"))
            .select(
                *slice_keys,
                agg_fn(F.col("_summary")).over(preceding_slices).alias("_carried"),
            )
            .filter(F.col("_carried").isNotNull())
        )
        result_df = (
            self._task_per_slice(self.sliced)
            .withColumn(output_column, agg_fn(value).over(preceding_rows))
            .join(F.broadcast(carryover_df), slice_keys, "left")
            .withColumn(
                output_column, combine_fn(F.col(output_column), F.col("_carried"))
            )
            .drop("_carried")
        )
        return replace(self, sliced=result_df, has_task_per_slice=True)

    def _task_per_slice(self, df: DataFrame) -> DataFrame:
        """Repartition by slice ID, as hash partitioning would put some slices in the same task."""
        if self.has_task_per_slice:
            return df
        num_slices = max(self.sliced.rdd.getNumPartitions(), 1)
        return df.repartitionById(num_slices, F.col(SLICE_COLUMN))
