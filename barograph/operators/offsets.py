"""Filter a large table to the Kafka offset ranges covered by a batch of messages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_OFFSET = 2**63 - 1

# A filter with more predicates than this costs more to plan and evaluate than it saves.
MAX_OFFSET_RANGES = 256


class OffsetRange(NamedTuple):
    """An inclusive offset range in one Kafka partition, or in all if ``partition`` is None."""

    partition: int | None
    first: int
    last: int


def get_offset_ranges(messages: DataFrame) -> list[OffsetRange]:
    """Return one offset range per Kafka partition, or one overall range if there are too many."""
    bounds = [F.min("kafka_offset"), F.max("kafka_offset")]
    ranges = (
        messages.groupBy("kafka_partition").agg(*bounds).take(MAX_OFFSET_RANGES + 1)
    )
    if len(ranges) > MAX_OFFSET_RANGES:
        return [OffsetRange(None, *messages.agg(*bounds).first())]
    return [OffsetRange(*row) for row in ranges]


def filter_by_offset_ranges(df: DataFrame, ranges: Sequence[OffsetRange]) -> DataFrame:
    """Filter to the offset ranges, allowing Parquet predicate pushdown. May keep extra rows."""
    if len(ranges) > MAX_OFFSET_RANGES:
        ranges = [
            OffsetRange(None, min(r.first for r in ranges), max(r.last for r in ranges))
        ]
    predicates = [
        f"kafka_offset >= {first} AND kafka_offset <= {last}"
        + ("" if partition is None else f" AND kafka_partition = {partition}")
        for partition, first, last in ranges
    ]
    return df.filter(" OR ".join(predicates) or "false")
