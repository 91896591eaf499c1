"""A membership index of a corpus's SHA-256 digests, backed by sharded cuckoo filters."""

from __future__ import annotations

import math
import random
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.tasks import Columns, ddl_to_arrow_schema, map_batches
from barograph.session import (
    repartition_for_fan_out,
    materialize,
    register_pickle_by_value,
)

DIGEST_BYTES = 32
DIGESTS_PER_SHARD = 200_000

_BUCKET_SLOTS = 4
_MAX_KICKS = 200
_SHARD_SCHEMA = "shard int, size bigint, fingerprints binary, keys binary"


class CuckooFilter:
    """A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) that also stores full keys.

    Each digest has a 16-bit fingerprint in one of two buckets, and is stored in the same slot of a
    parallel array. That array is read only to verify a hit and to rebuild after an overflow, so
    lookups are exact and a deletion never removes another digest's fingerprint.
    """

    def __init__(self, fingerprints: bytes, keys: bytes) -> None:
        self.fingerprints = array("H", fingerprints)
        self.keys = bytearray(keys)

    @classmethod
    def sized_for(cls, capacity: int) -> CuckooFilter:
        """Create an empty filter with at least ``capacity`` slots."""
        num_slots = max(1 << (capacity - 1).bit_length(), _BUCKET_SLOTS)
        return cls(bytes(2 * num_slots), bytes(DIGEST_BYTES * num_slots))

    def __len__(self) -> int:
        return len(self.fingerprints) - self.fingerprints.count(0)

    def __iter__(self) -> Iterator[bytes]:
        return (
            self._key(slot)
            for slot, fingerprint in enumerate(self.fingerprints)
            if fingerprint
        )

    def __contains__(self, digest: bytes) -> bool:
        return self._find(digest) is not None

    def insert(self, digest: bytes) -> bool:
        """Insert a digest and return whether it was already present."""
        if digest in self:
            return True
        if (evicted := self._place(digest)) is not None:
            resized = self.sized_for(2 * len(self.fingerprints))
            for key in (*self, evicted):
                resized.insert(key)
            self.fingerprints, self.keys = resized.fingerprints, resized.keys
        return False

    def delete(self, digest: bytes) -> bool:
        """Remove a digest and return whether it was present."""
        if (slot := self._find(digest)) is not None:
            self._swap(slot, 0, bytes(DIGEST_BYTES))
        return slot is not None

    def _find(self, digest: bytes) -> int | None:
        fingerprint, bucket = self._address(digest)
        for slot in self._slots(bucket, fingerprint):
            if self.fingerprints[slot] == fingerprint and self._key(slot) == digest:
                return slot
        return None

    def _place(self, digest: bytes) -> bytes | None:
        """Insert by evicting entries to alternate buckets. Return the unplaced digest, if any."""
        fingerprint, bucket = self._address(digest)
        rng = None
        for _ in range(_MAX_KICKS):
            slots = self._slots(bucket, fingerprint)
            slot = next((slot for slot in slots if not self.fingerprints[slot]), None)
            if slot is None:
                rng = rng or random.Random(bucket)
                slot = rng.choice(slots[_BUCKET_SLOTS:])
            fingerprint, digest = self._swap(slot, fingerprint, digest)
            if not fingerprint:
                return None
            bucket = slot // _BUCKET_SLOTS
        return digest

    def _address(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) % self._buckets,
        )

    def _slots(self, bucket: int, fingerprint: int) -> list[int]:
        """Return the slots of ``bucket``, then those of the fingerprint's alternate bucket."""
        alt_bucket = (bucket ^ fingerprint * 0x5BD1E995) % self._buckets
        starts = bucket * _BUCKET_SLOTS, alt_bucket * _BUCKET_SLOTS
        return [start + slot for start in starts for slot in range(_BUCKET_SLOTS)]

    @property
    def _buckets(self) -> int:
        return len(self.fingerprints) // _BUCKET_SLOTS

    def _key(self, slot: int) -> bytes:
        return bytes(self.keys[slot * DIGEST_BYTES : (slot + 1) * DIGEST_BYTES])

    def _swap(self, slot: int, fingerprint: int, digest: bytes) -> tuple[int, bytes]:
        previous = self.fingerprints[slot], self._key(slot)
        self.fingerprints[slot] = fingerprint
        self.keys[slot * DIGEST_BYTES : (slot + 1) * DIGEST_BYTES] = digest
        return previous


@dataclass(frozen=True)
class DigestIndex:
    """An immutable digest index with one filter per shard. Updates return a new index.

    Methods take and return DataFrames with a 32-byte ``digest`` column, and skip nulls. The index
    is resharded as it grows, so that each shard holds at most about ``digests_per_shard`` digests.
    """

    shards: DataFrame
    shard_count: int
    digests_per_shard: int = DIGESTS_PER_SHARD

    @classmethod
    def empty(
        cls, spark: SparkSession, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> DigestIndex:
        """Create an empty index."""
        shards = spark.createDataFrame(ddl_to_arrow_schema(_SHARD_SCHEMA).empty_table())
        return cls(shards, 4 * spark.sparkContext.defaultParallelism, digests_per_shard)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by :meth:`save`."""
        df = spark.read.parquet(path)
        metadata = df.select("shard_count", "digests_per_shard").first()
        return (
            cls(df.drop(*metadata.asDict()), *metadata)
            if metadata
            else cls.empty(spark)
        )

    def save(self, path: str) -> None:
        """Write the index as Parquet to a path that must not exist yet."""
        metadata = {
            "shard_count": self.shard_count,
            "digests_per_shard": self.digests_per_shard,
        }
        columns = {name: F.lit(value) for name, value in metadata.items()}
        self.shards.withColumns(columns).write.parquet(path)

    def size(self) -> int:
        """Return the number of digests in the index."""
        return self.shards.agg(F.sum("size")).first()[0] or 0

    def digests(self) -> DataFrame:
        """Return all digests in the index, read from the stored keys."""

        def extract_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row in range(len(batch)):
                    yield {"digest": list(_load_filter(batch, row))}

        return map_batches(self.shards, extract_digests, "digest binary")

    def insert(self, digests: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Insert digests. Return the new index and those already present or duplicated in input."""
        index = self
        required_shards = math.ceil(
            (self.size() + digests.count()) / self.digests_per_shard
        )
        if required_shards > self.shard_count:
            resized = DigestIndex(
                self.shards.limit(0), 2 * required_shards, self.digests_per_shard
            )
            index, _ = resized._apply(self.digests(), CuckooFilter.insert)
        return index._apply(digests, CuckooFilter.insert)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Return a new index without these digests, ignoring any that are not present."""
        return self._apply(digests, CuckooFilter.delete)[0]

    def live(self, digests: DataFrame) -> DataFrame:
        """Return the distinct input digests that are present in the index."""
        return _explode_hits(self._visit(digests, CuckooFilter.__contains__))

    def _apply(
        self, digests: DataFrame, operation: Callable[[CuckooFilter, bytes], bool]
    ) -> tuple[DigestIndex, DataFrame]:
        shard_results = materialize(self._visit(digests, operation))
        updated = DigestIndex(
            shard_results.drop("hits"), self.shard_count, self.digests_per_shard
        )
        return updated, _explode_hits(shard_results)

    def _visit(
        self, digests: DataFrame, operation: Callable[[CuckooFilter, bytes], bool]
    ) -> DataFrame:
        """Apply ``operation`` to each digest and return each shard's new state and ``hits``."""
        schema = f"{_SHARD_SCHEMA}, hits array<binary>"
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_shard(
            key: tuple, existing: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            cuckoo = (
                _load_filter(existing, 0)
                if existing
                else CuckooFilter.sized_for(len(incoming))
            )
            hits = {
                digest
                for digest in incoming["digest"].to_pylist()
                if operation(cuckoo, digest)
            }
            state = len(cuckoo), cuckoo.fingerprints.tobytes(), bytes(cuckoo.keys)
            return pa.table(
                [[value] for value in (key[0].as_py(), *state, sorted(hits))],
                arrow_schema,
            )

        capped_digests = map_batches(
            digests.select("digest").dropna(), _cap_duplicate_digests, "digest binary"
        )
        shard_id = F.pmod(F.xxhash64("digest"), F.lit(self.shard_count)).cast("int")
        grouped_shards, grouped_digests = (
            repartition_for_fan_out(df, ["shard"]).groupBy("shard")
            for df in (self.shards, capped_digests.withColumn("shard", shard_id))
        )
        register_pickle_by_value(__name__)
        return grouped_shards.cogroup(grouped_digests).applyInArrow(
            process_shard, schema
        )


def _cap_duplicate_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Cap each digest at two copies per batch before the shuffle; more can't change the result."""
    for batch in batches:
        counts = Counter(batch["digest"].to_pylist())
        yield {
            "digest": [*counts, *(digest for digest in counts if counts[digest] > 1)]
        }


def _load_filter(shards: pa.Table | pa.RecordBatch, row: int) -> CuckooFilter:
    return CuckooFilter(
        shards["fingerprints"][row].as_py(), shards["keys"][row].as_py()
    )


def _explode_hits(shard_results: DataFrame) -> DataFrame:
    return shard_results.select(F.explode("hits").alias("digest"))
