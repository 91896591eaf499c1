"""Select the first, latest or top-ranked rows of each group.

Groups are reduced map-side before the shuffle, so each task shuffles at most a few rows per group,
regardless of the group's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Iterable[str], order_by: Iterable[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def keep_latest(
    df: DataFrame, keys: Iterable[str], order_by: Iterable[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by``. Nulls rank lowest."""
    newest_first = [F.desc_nulls_last(column) for column in order_by]
    return top_n_per_group(df, keys, newest_first, 1).drop("place")


def min_by_label(measure: Column, label: Column) -> Column:
    """Aggregate to the label of the minimum non-null measure. Ties go to the smallest label."""
    return F.min_by(label, F.when(measure.isNotNull(), F.struct(measure, label)))


def max_by_label(measure: Column, label: Column) -> Column:
    """Aggregate to the label of the maximum non-null measure. Ties go to the smallest label."""
    return min_by_label(-measure, label)


def ensure_total_row(
    rollup_df: DataFrame, key: str, count_columns: Sequence[str]
) -> DataFrame:
    """Ensure a rollup over ``key`` has a grand total row, which Spark omits for empty input."""
    zero_total_df = rollup_df.sparkSession.range(0, 1, 1, 1).select(
        *[F.lit(0).cast("bigint").alias(name) for name in count_columns]
    )
    return keep_latest(
        rollup_df.unionByName(zero_total_df, allowMissingColumns=True),
        [key],
        count_columns,
    )
