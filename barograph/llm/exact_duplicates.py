"""Exact deduplication using a cuckoo-filter digest index, with full-text verification."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELD,
    doc_id,
    apply_keep_decisions,
    select_keyed_texts,
    join_skewed_lookup,
    semi_join_keys,
    with_row_id,
)
from barograph.llm.cuckoo import DigestIndex
from barograph.llm.tasks import Columns, map_texts
from barograph.llm.texts import to_utf8_bytes
from barograph.operators.salting import SaltedGroups
from barograph.session import materialize_lookup_table, materialize

_DIGEST_SCHEMA = f"{ROW_KEY_FIELD}, digest binary"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` and ``text_sha256``. Null and empty texts form one group. All rows are counted,
    including repeated rows, and exactly one per group is kept, even if several share the largest
    id. Null ids rank below all other ids.

    All digests are inserted into a :class:`DigestIndex`. A text whose digest has no hit is
    guaranteed to be unique, so it is never shuffled. The remaining candidates are bucketed by
    digest and compared in full.
    """
    return _mark_duplicates(docs).select(
        doc_id(), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all input columns."""
    return apply_keep_decisions(docs, _mark_duplicates(docs))


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``digest`` per row, to maintain a :class:`DigestIndex` across loads."""
    return map_texts(select_keyed_texts(docs), _hash_batch, _DIGEST_SCHEMA).select(
        doc_id(), "digest"
    )


def _mark_duplicates(docs: DataFrame) -> DataFrame:
    digests = materialize(
        map_texts(select_keyed_texts(docs), _hash_batch, _DIGEST_SCHEMA)
    )
    _, hits = DigestIndex.empty(docs.sparkSession).insert(digests)
    candidate_keys = materialize_lookup_table(
        join_skewed_lookup(digests, hits, "digest", [ROW_KEY], "left_semi").drop(
            "digest"
        )
    )

    unique_rows = digests.join(candidate_keys, ROW_KEY, "left_anti").withColumns(
        {
            "keep_id": doc_id(),
            "group_size": F.lit(1).cast("bigint"),
            "kept": F.lit(True),
        }
    )
    decisions = unique_rows.unionByName(
        _group_by_content(semi_join_keys(docs, candidate_keys))
    )
    return decisions.withColumn("text_sha256", F.lower(F.hex("digest")))


def _group_by_content(docs: DataFrame) -> DataFrame:
    hashed_texts = map_texts(
        select_keyed_texts(docs), _hash_batch, f"{_DIGEST_SCHEMA}, folded string"
    )
    content_groups = SaltedGroups(
        materialize(with_row_id(hashed_texts)), ["digest", "folded"], ["place"]
    )
    grouped = content_groups.with_figures(
        F.max(F.struct(ROW_KEY, "place")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return grouped.select(
        ROW_KEY,
        "digest",
        F.col(f"keeper.{ROW_KEY}.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keeper.place")).alias("kept"),
    )


def _hash_batch(batch: pa.RecordBatch) -> Columns:
    lowercased = pc.ascii_lower(batch["text"])
    digests = [sha256(text).digest() for text in to_utf8_bytes(lowercased)]
    return {ROW_KEY: batch[ROW_KEY], "digest": digests, "folded": lowercased}
