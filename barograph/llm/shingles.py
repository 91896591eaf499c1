"""Word shingling, rarest-first ordering and prefix-filter bounds for a Jaccard threshold."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray, distinct
from barograph.llm.tasks import Columns, split_batches_by_size, map_batches
from barograph.llm.texts import tokenize_whitespace, word_ngrams

_SKETCH_COUNTERS = 2**22
_SKETCH_SLICES = 256

# The number of unrelated pairs sharing one shingle grows quadratically with the corpus. Requiring
# several shared shingles in a slightly longer prefix (Wang, Li and Feng, 2012) prunes nearly all.
_WITNESSES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their ``width``-word shingle sets reach the Jaccard ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``width``
    words has one shingle, and a text with no words has none. Shingles are compared by 64-bit hash.
    """

    threshold: float = 0.8
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the width positive"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text in ascending order."""
        shingles = word_ngrams(tokenize_whitespace(texts), self.width, pad_short=True)
        return [distinct(text_shingles) for text_shingles in shingles]

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the overlap and set sizes meet the threshold, using exact arithmetic."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (size + other_size - overlap) * numerator

    def prefix_length(self, size: int) -> int:
        """Return a prefix length covering the first ``witnesses`` shared shingles in any order."""
        numerator, denominator = self._ratio
        return min(size * (denominator - numerator) // denominator + _WITNESSES, size)

    def witnesses(self, size: Column) -> Column:
        """Return the minimum number of prefix shingles a set shares with any similar set."""
        numerator, denominator = self._ratio
        return F.least(
            F.call_function("div", size * numerator, F.lit(denominator)),
            F.lit(_WITNESSES),
        )

    def reach(self, size: Column, position: Column) -> Column:
        """Return the largest similar set size for which this position counts as a prefix match."""
        numerator, denominator = self._ratio
        max_overlap = F.least(size - position + _WITNESSES - 1, size)
        return (
            F.call_function(
                "div", max_overlap * (numerator + denominator), F.lit(numerator)
            )
            - size
        )


@dataclass(frozen=True)
class ShingleOrder:
    """An ordering of shingles by document frequency, estimated with a fixed-size sketch.

    Prefix filtering is exact under any order. This one keeps boilerplate out of the prefixes.
    """

    levels: np.ndarray
    crowded_level: int

    @classmethod
    def count(
        cls, texts: DataFrame, similarity: SimilarityConfig, hot_threshold: int
    ) -> ShingleOrder:
        """Count all shingles. Those in more than about ``hot_threshold`` texts are hot keys."""

        def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(_SKETCH_COUNTERS, np.uint32)
            for batch in split_batches_by_size(batches):
                shingles = np.concatenate(similarity.sets(batch["text"]))
                np.add.at(counts, shingles & (_SKETCH_COUNTERS - 1), np.uint32(1))
            if counts.any():
                yield _pack_sketch_slices(
                    dict(enumerate(counts.reshape(_SKETCH_SLICES, -1)))
                )

        schema = "slice int, counts binary"
        sketches = map_batches(texts.select("text"), build_sketch, schema).repartition(
            "slice"
        )
        merged = map_batches(
            sketches,
            lambda batches: [_pack_sketch_slices(_sum_sketch_slices(batches))],
            schema,
        )
        counts = np.zeros(
            (_SKETCH_SLICES, _SKETCH_COUNTERS // _SKETCH_SLICES), np.float32
        )
        for slice_id, slice_counts in _sum_sketch_slices(
            merged.toArrow().to_batches()
        ).items():
            counts[slice_id] = slice_counts
        excess_counts = counts.ravel() - counts.min()
        return cls(
            _quantise_counts(excess_counts),
            int(_quantise_counts(excess_counts.mean() + hot_threshold)),
        )

    def prefix(self, shingles: np.ndarray, length: int) -> tuple[np.ndarray, int]:
        """Return the ``length`` rarest shingles of a sorted set, and how many are not hot keys."""
        levels = self.levels.take(shingles & (_SKETCH_COUNTERS - 1))
        indices = levels.argsort(kind="stable")[:length]
        return shingles[indices], np.count_nonzero(
            levels[indices] <= self.crowded_level
        )


def intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` rows."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    row_indices = sets.owners[order]
    is_repeat = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = (is_repeat[1:] | is_repeat[:-1])[: len(values)]
    col_indices = np.cumsum(~is_repeat[: len(values)][is_shared]) - 1
    row_indices = row_indices[is_shared]

    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(2**22 // len(sets), 1)
    for start in range(0, col_indices[-1] + 1 if len(col_indices) else 0, chunk_size):
        chunk = slice(*col_indices.searchsorted([start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), col_indices[chunk][-1] - start + 1), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes


def _quantise_counts(counts: np.ndarray) -> np.ndarray:
    return (1024 * np.log2(1 + counts)).astype(np.uint16)


def _pack_sketch_slices(slices: dict[int, np.ndarray]) -> Columns:
    """Serialize each slice of counters using the smallest dtype that fits its values."""
    downcast = [
        counts.astype(np.min_scalar_type(counts.max())) for counts in slices.values()
    ]
    return {"slice": list(slices), "counts": [counts.tobytes() for counts in downcast]}


def _sum_sketch_slices(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, packed in zip(
            batch["slice"].to_pylist(), batch["counts"], strict=True
        ):
            buffer = packed.as_buffer()
            counts = np.frombuffer(
                buffer, f"u{len(buffer) * _SKETCH_SLICES // _SKETCH_COUNTERS}"
            )
            totals[slice_id] = totals.get(slice_id, 0) + counts.astype(np.uint64)
    return totals
