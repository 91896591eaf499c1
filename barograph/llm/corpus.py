"""Helpers for keying, materializing, joining and filtering document tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.operators.salting import salted_join
from barograph.session import (
    is_broadcastable,
    materialize_lookup_table,
    materialize,
    new_scratch_path,
)

# Composite key of a row's id and text hash. Struct equality holds even when the id is null.
ROW_KEY = "row_key"
ROW_KEY_FIELD = f"{ROW_KEY} struct<doc_id: bigint, text_hash: bigint>"


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``row_key``, a non-null ``text`` and any ``extra_cols``."""
    return docs.select(_row_key(docs).alias(ROW_KEY), text_or_empty(docs), *extra_cols)


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit("")).alias("text")


def doc_id() -> Column:
    """Extract ``doc_id`` from the ``row_key`` struct."""
    return F.col(f"{ROW_KEY}.doc_id").alias("doc_id")


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a row id, ``place``, unique even across duplicates but only stable once materialized."""
    return df.withColumn("place", F.monotonically_increasing_id())


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage so later scans can prune columns."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized DataFrame to a narrow lookup table on a potentially skewed key.

    Broadcasts the lookup table if its row count is small enough, and otherwise salts the join.
    """
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, [join_key], id_cols, how)


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is in ``keys``, with all columns."""
    return docs.join(keys, _row_key(docs) == keys[ROW_KEY], "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is not in ``keys``, with all columns."""
    return docs.join(keys, _row_key(docs) == keys[ROW_KEY], "left_anti")


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which has a ``row_key`` and ``kept`` flag for each row.

    At most one of the rows with the same id and text may be kept. The other columns break the tie.
    """
    by_key = decisions.groupBy(ROW_KEY).agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    affected_keys = materialize_lookup_table(by_key.filter(~F.col("all_stay")))
    deduplicated = (
        semi_join_keys(docs, affected_keys.filter("one_stays"))
        .select(_row_key(docs).alias(ROW_KEY), F.struct("*").alias("whole"))
        .groupBy(ROW_KEY)
        .agg(F.max_by("whole", F.xxhash64(F.to_json("whole"))).alias("whole"))
    )
    return anti_join_keys(docs, affected_keys).union(deduplicated.select("whole.*"))


def _row_key(docs: DataFrame) -> Column:
    text_hash = F.xxhash64(text_or_empty(docs)).alias("text_hash")
    return F.struct(docs["doc_id"].cast("bigint").alias("doc_id"), text_hash)
