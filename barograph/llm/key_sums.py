"""Sum lookup table values over the keys of each text, for tables of any size.

The most frequent keys, up to a fixed limit, are broadcast and summed while the texts are scanned.
Only occurrences of the remaining keys go through a join. That join has no hot keys, since each
remaining key is rarer than every broadcast key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray
from barograph.llm.corpus import materialize_parquet, with_row_id
from barograph.llm.tasks import Columns, map_texts, share

MAX_BROADCAST_KEYS = 2**18


@dataclass(frozen=True)
class KeyTable:
    """A lookup table and the function that extracts its keys from texts.

    ``rows`` is materialized and contains ``key``, its number of ``occurrences`` in the texts, and
    the double columns named in ``values``.
    """

    rows: DataFrame
    values: Sequence[str]
    keys_of: Callable[[pa.Array], RaggedArray]


def sum_over_keys(
    texts: DataFrame,
    tables: Mapping[str, KeyTable],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace ``text`` with each table's values summed over its keys. Missing keys contribute 0."""
    hot_lookups = {
        name: (table.keys_of, _collect_hot_keys(table, max_broadcast_keys))
        for name, table in tables.items()
    }
    broadcast_lookups = share(texts.sparkSession, hot_lookups)
    passthrough_schema = texts.drop("text").schema

    def sum_hot_keys(batch: pa.RecordBatch) -> Columns:
        columns = {name: batch[name] for name in passthrough_schema.names}
        for name, (extract_keys, lookup) in broadcast_lookups.value.items():
            keys = extract_keys(batch["text"])
            indices = lookup.index.get_indexer(keys.values)
            misses = np.flatnonzero(indices < 0)
            cold_keys = RaggedArray(
                keys.values[misses], misses.searchsorted(keys.offsets)
            )
            columns[name] = cold_keys.to_lists()
            for column in lookup.columns:
                columns[column] = keys.sums(
                    np.append(lookup[column], 0.0).take(indices), np.float64
                )
        return columns

    value_columns = [column for table in tables.values() for column in table.values]
    added_fields = [
        *(f"{name} array<bigint>" for name in tables),
        *(f"{name} double" for name in value_columns),
    ]
    scanned = materialize_parquet(
        with_row_id(
            map_texts(
                texts,
                sum_hot_keys,
                ", ".join([passthrough_schema.toDDL(), *added_fields]),
            )
        )
    )

    partial_sums = scanned.drop(*tables)
    for name, table in tables.items():
        cold_values = scanned.select("place", F.explode(name).alias("key")).join(
            table.rows, "key"
        )
        cold_values = cold_values.groupBy("place").agg(
            *[F.sum(column).alias(column) for column in table.values]
        )
        partial_sums = partial_sums.unionByName(cold_values, allowMissingColumns=True)
    aggregations = [
        *(
            F.any_value(name, ignoreNulls=True).alias(name)
            for name in passthrough_schema.names
        ),
        *(F.sum(name).alias(name) for name in value_columns),
    ]
    return partial_sums.groupBy("place").agg(*aggregations).drop("place")


def _collect_hot_keys(table: KeyTable, max_keys: int) -> pd.DataFrame:
    """Collect up to ``max_keys`` of the most frequent keys, using a histogram to avoid a sort."""
    bucket = F.floor(16 * F.log2("occurrences")).alias("level")
    histogram = sorted(table.rows.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = zip(
        histogram, accumulate(row["count"] for row in histogram), strict=True
    )
    cutoff = next(
        (row.level for row, num_keys in cumulative_counts if num_keys > max_keys), -1
    )
    hot_keys = table.rows.where(bucket > cutoff).select("key", *table.values)
    return hot_keys.toArrow().to_pandas().set_index("key")
