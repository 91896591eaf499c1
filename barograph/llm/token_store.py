"""Store a corpus as one stream of token ids in grammar-compressed shards with random access.

A store is a directory of two Parquet tables. ``shards`` has one row per batch of whole documents,
with their ids and lengths and a :class:`Grammar`. ``parts`` has one row per write partition, with
the token offset of its first shard. It is written last, so it also marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray
from barograph.llm.grammar import Grammar
from barograph.llm.tasks import Columns, split_batches_by_size, map_batches, share
from barograph.llm.tokenizer import TextEncoder
from barograph.session import materialize_lookup_table

SHARD_TEXT_BYTES = 3 * 2**20

_GRAMMAR_COLUMNS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = ", ".join(
    [
        "part int, start_in_part bigint, n_tokens bigint",
        "doc_ids array<bigint>, doc_lengths array<bigint>",
        *(f"{name} binary" for name in _GRAMMAR_COLUMNS),
    ]
)
# Shard rows are large. Small row groups bound reader memory and allow row group pruning.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. Token ids are read as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        vocabulary_path: str | None = None,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> TokenStore:
        """Tokenize and write documents in ascending ``doc_id`` order, appending ``end_id`` to each.

        Null ids sort first, and ties are broken by a hash of the text. Rows are not deduplicated.
        A null or empty text encodes to just ``end_id``. The store must not exist yet.
        """
        encoder = share(self.spark, TextEncoder(vocabulary_path))

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            offset = 0
            for batch in split_batches_by_size(batches, shard_text_bytes):
                ids = encoder.value.encode(batch["text"], end_id)
                shard = {
                    "part": batch["part"][0].as_py(),
                    "start_in_part": offset,
                    "n_tokens": len(ids.values),
                    "doc_ids": batch["doc_id"].to_pylist(),
                    "doc_lengths": ids.lengths,
                    **Grammar.compress(ids.values).pack(),
                }
                yield {name: [value] for name, value in shard.items()}
                offset += len(ids.values)

        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        sort_keys = F.col("doc_id"), F.xxhash64("text")
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        partitioned_texts = sorted_texts.withColumn("part", F.spark_partition_id())
        shards = map_batches(partitioned_texts, build_shards, _SHARD_SCHEMA)
        shards.write.options(**_WRITE_OPTIONS).parquet(f"{self.path}/shards")

        part_sizes = (
            self._stored_shards()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("part_tokens"))
        )
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
            "part_tokens"
        )
        part_sizes.withColumn("part_start", part_start).write.parquet(
            f"{self.path}/parts"
        )
        return self

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and binary ``ids``."""

        def decompress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in _iter_rows(batches):
                ids = RaggedArray.of_lengths(
                    Grammar.unpack(shard).expand(), shard["doc_lengths"]
                )
                yield {
                    "doc_id": shard["doc_ids"],
                    "start": shard["part_start"]
                    + shard["start_in_part"]
                    + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }

        shards = self._stored_shards().join(
            materialize_lookup_table(self._parts()), "part"
        )
        return map_batches(
            shards,
            decompress_shards,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def read_range(self, start: int, end: int) -> DataFrame:
        """Read tokens in ``[start, end)`` as one ``(start, ids)`` row per overlapping shard.

        Only overlapping partitions are scanned, and only grammar rules in the range are expanded.
        """

        def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in _iter_rows(batches):
                offset = shard["first"]
                ids = Grammar.unpack(shard).extract(start - offset, end - offset)
                yield {"start": [max(start, offset)], "ids": [ids.tobytes()]}

        part_start = F.col("part_start")
        part_end = part_start + F.col("part_tokens")
        parts = self._parts().filter((part_start < end) & (part_end > start))
        min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
        shard_start = part_start + F.col("start_in_part")
        overlapping_shards = (
            self._stored_shards()
            .filter(F.col("part").between(min_part, max_part))
            .join(materialize_lookup_table(parts), "part")
            .filter(
                F.greatest(shard_start, F.lit(start))
                < F.least(shard_start + F.col("n_tokens"), F.lit(end))
            )
            .select(shard_start.alias("first"), *_GRAMMAR_COLUMNS)
        )
        return map_batches(
            overlapping_shards, extract_range, "start bigint, ids binary"
        )

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _parts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parts")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()
