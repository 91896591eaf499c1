"""Helpers for running vectorized code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barograph.llm.arrays import count_values, find_run_starts
from barograph.session import repartition_for_fan_out, register_pickle_by_value

Columns = Mapping[str, Any]

# Vectorized code uses tens of bytes per byte of text, and is fastest when that fits in CPU cache.
BATCH_BYTES = 2**20

# Spark sends Python 10,000 rows at a time, which for documents is tens of megabytes. The executor
# and the worker each buffer a few such batches off-heap, and don't release the memory afterwards.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 4 * 2**20

# Number of distinct keys a task accumulates before flushing its partial counts to the shuffle.
_TALLY_KEYS = 2**20


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Transform each partition's batches into zero or more mappings of column name to values."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches):
        for columns in function(batches):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()
            pa.default_memory_pool().release_unused()

    _configure_session(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches containing about ``batch_bytes`` of the ``text`` column."""
    return map_batches(
        rows,
        lambda batches: map(function, split_batches_by_size(batches, batch_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(dict(function(group)), schema=arrow_schema)

    _configure_session(rows.sparkSession)
    return (
        repartition_for_fan_out(rows, keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def apply_text_udf(
    text: Column, function: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply ``function`` to batches of texts as an Arrow UDF, returning one struct per text."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        results = [
            pa.record_batch(dict(function(batch["text"])), arrow_schema)
            for batch in batches
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    register_pickle_by_value(__name__)
    return F.arrow_udf(process_texts, StructType.fromDDL(schema))(
        F.coalesce(text, F.lit(""))
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``batch_bytes`` of ``text``, excluding its first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // batch_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""
    _configure_session(spark)
    return spark.sparkContext.broadcast(_PickledFunction(cloudpickle.dumps(value)))


def _configure_session(spark: SparkSession) -> None:
    """Pickle this package by value with tasks, and cap the Arrow batch size if not already set."""
    register_pickle_by_value(__name__)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _MAX_ARROW_BATCH_BYTES)


class _PickledFunction:
    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def count_keys_per_partition(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]],
) -> DataFrame:
    """Count the labelled integer keys produced by ``extract_keys`` within each partition.

    Returns partial counts as ``label``, ``key`` and ``times``, which the caller must still sum.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counter = _KeyCounter()
        for batch in split_batches_by_size(batches):
            for label, keys in extract_keys(batch):
                counter.add(label, keys)
            if counter.size > 2 * _TALLY_KEYS and counter.merge() > _TALLY_KEYS:
                yield from counter.columns()
                counter = _KeyCounter()
        yield from counter.columns()

    return map_batches(rows, count_partition, "label string, key bigint, times bigint")


class _KeyCounter:
    """Counts per label and key, stored as sorted runs."""

    def __init__(self) -> None:
        self._runs: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    @property
    def size(self) -> int:
        return sum(len(keys) for runs in self._runs.values() for keys, _ in runs)

    def add(self, label: str, keys: np.ndarray) -> None:
        self._runs[label].append(count_values(keys))

    def merge(self) -> int:
        """Merge each label's runs into a single sorted run and return the new size."""
        for runs in self._runs.values():
            keys, counts = map(np.concatenate, zip(*runs, strict=True))
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            starts = find_run_starts(keys)
            runs[:] = [(keys[starts], np.add.reduceat(counts[order], starts))]
        return self.size

    def columns(self, rows: int = 2**17) -> Iterator[Columns]:
        self.merge()
        for label, [(keys, counts)] in self._runs.items():
            for start in range(0, len(keys), rows):
                chunk = slice(start, start + rows)
                labels = pa.repeat(label, len(keys[chunk]))
                yield {"label": labels, "key": keys[chunk], "times": counts[chunk]}
