"""Salted joins and group aggregates for skewed data, where one key may hold many of the rows.

A window over the key would send that group to a single task. So would a join to the aggregate, as
Spark splits a skewed join only if both sides come directly from a shuffle. Instead, every row gets
a salt, the aggregate collects each group's salts, and the join uses both key and salt. A small
group is replicated only for the few salts it contains.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.session import (
    get_broadcast_byte_limit,
    materialize,
    get_shuffle_partitions,
)

_SALT = "_salt"

# Split hot keys into this many salt buckets per task's worth of rows, to balance load across tasks.
_SALTS_PER_TASK = 16


class SaltedGroups:
    """Rows grouped by non-null ``keys`` and salted by the ``identity`` columns that identify them.

    The input is read twice, so materialize it first if it is expensive to compute.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], identity: Sequence[str]):
        self._rows = _with_salt(rows, identity)
        self._keys = list(keys)

    def agg(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate to one row per group. Filters and columns may be added before :meth:`join`."""
        return self._rows.groupBy(*self._keys).agg(
            *agg_exprs, F.collect_set(_SALT).alias(_SALT)
        )

    def join(self, aggregated_df: DataFrame) -> DataFrame:
        """Inner-join the per-group aggregates back to the input rows."""
        # Spark underestimates the size of rows parsed from compressed JSON and would broadcast them.
        replicated_df = aggregated_df.withColumn(_SALT, F.explode(_SALT)).hint("merge")
        return self._rows.join(replicated_df, [*self._keys, _SALT]).drop(_SALT)

    def with_figures(self, *agg_exprs: Column) -> DataFrame:
        """Add the given group aggregates to every row."""
        return self.join(self.agg(*agg_exprs))


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``right_df`` of any size, salting each key by the ``identity`` columns.

    ``how`` must be an inner join or any kind of left join. Key and identity columns are read twice.
    """
    salted_df = _with_salt(rows, identity)
    replicated_df = (
        salted_df.select(*join_keys, _SALT).distinct().join(right_df, list(join_keys))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, _SALT], how).drop(
        _SALT
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    identity: Sequence[str],
    how: str = "inner",
    likely_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a dimension table, handling skewed keys with or without AQE.

    The dimension is broadcast if its estimated size is within the session's limit. Otherwise only
    hot keys are salted by the ``identity`` columns, and their dimension rows replicated per salt.
    If ``rows`` is expensive to compute, pass a cheap single-column ``likely_keys`` to estimate key
    frequencies instead; it affects load balancing but never the result. ``how`` must be an inner
    join or any kind of left join.
    """
    spark = rows.sparkSession
    string_data = F.concat_ws(
        "", *[name for name, dtype in dimension.dtypes if dtype == "string"]
    )
    [estimated_bytes] = dimension.agg(
        F.sum(F.octet_length(string_data) + 16 * len(dimension.columns))
    ).first()
    if (estimated_bytes or 0) <= get_broadcast_byte_limit(spark):
        return rows.join(F.broadcast(dimension), key, how)

    keys_df = (rows.select(key) if likely_keys is None else likely_keys).toDF(key)
    key_fraction = F.col("count") / keys_df.agg(F.count("*")).scalar()
    salts_per_key = F.ceil(
        key_fraction * _SALTS_PER_TASK * get_shuffle_partitions(spark)
    ).alias("_lanes")
    # Safe to broadcast: there are fewer hot keys (those with multiple salts) than salt buckets.
    hot_keys = (
        keys_df.groupBy(F.xxhash64(key).alias("_key"))
        .count()
        .select("_key", salts_per_key)
    )
    hot_keys = F.broadcast(materialize(hot_keys.filter(F.col("_lanes") > 1)))

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined_df = df.withColumn("_key", F.xxhash64(key)).join(
            hot_keys, "_key", "left"
        )
        return joined_df.withColumn(_SALT, salt_fn(F.ifnull("_lanes", F.lit(1)))).drop(
            *hot_keys.columns
        )

    salted_df = add_salt(
        rows, lambda num_salts: F.pmod(F.xxhash64(*identity), num_salts)
    )
    replicated_df = add_salt(
        dimension, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, _SALT], how).drop(_SALT)


def _with_salt(rows: DataFrame, identity: Sequence[str]) -> DataFrame:
    num_salts = F.lit(get_shuffle_partitions(rows.sparkSession))
    return rows.withColumn(_SALT, F.pmod(F.xxhash64(*identity), num_salts))
