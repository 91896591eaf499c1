"""Inverted index with score-threshold search using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import attrgetter

import numpy as np
import pandas as pd

from barograph.llm.arrays import RaggedArray, concat_ranges, find_run_starts

POSTINGS_PER_BLOCK = 64


class InvertedIndex:
    """Weighted postings sorted by term and item, with the maximum weight per term and per block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = POSTINGS_PER_BLOCK,
    ) -> None:
        order = np.lexsort([items, terms])
        starts = find_run_starts(terms[order])
        self._terms = pd.Index(terms[order][starts])
        self.postings = RaggedArray(items[order], np.append(starts, len(order)))
        self.weights = weights[order]
        self.ceilings = np.maximum.reduceat(self.weights, starts)

        block_counts = -(-self.postings.lengths // block_size)
        block_starts = np.repeat(starts, block_counts) + block_size * concat_ranges(
            0, block_counts
        )
        block_ends = np.append(block_starts, len(order))[1:]
        self.last_items = RaggedArray.of_lengths(
            self.postings.values[block_ends - 1], block_counts
        )
        self.block_ceilings = np.maximum.reduceat(self.weights, block_starts)

    def numbers_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id in this index, or -1 if it is not indexed."""
        return self._terms.get_indexer(terms)

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for each item that scores at least ``threshold``.

        The score is the sum of the item's weights for ``term_ids``, which must be distinct.
        """
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors.sort(key=attrgetter("item"))
            pivot = bisect_left(
                list(accumulate(cursor.ceiling for cursor in cursors)), threshold
            )
            if pivot == len(cursors) or (item := cursors[pivot].item) == math.inf:
                return
            leading = [cursor for cursor in cursors if cursor.item <= item]
            upper_bounds, last_items = zip(
                *[cursor.block_of(item) for cursor in leading], strict=True
            )
            if sum(upper_bounds) < threshold:
                target = min(
                    [
                        min(last_items) + 1,
                        *(cursor.item for cursor in cursors[len(leading) :]),
                    ]
                )
            elif leading[0].item < item:
                target = item
            else:
                if (score := sum(cursor.weight for cursor in leading)) >= threshold:
                    yield item, score
                target = item + 1
            for cursor in leading:
                cursor.seek(target)


class _PostingCursor:
    """Cursor over one term's posting list. ``item`` is infinity once the list is exhausted."""

    def __init__(self, index: InvertedIndex, term_id: int) -> None:
        self._index = index
        self._at, self._end = index.postings.offsets[term_id : term_id + 2].tolist()
        self._blocks = index.last_items.offsets[term_id : term_id + 2].tolist()
        self.ceiling = index.ceilings.item(term_id)
        self.item = index.postings.values.item(self._at)

    @property
    def weight(self) -> float:
        return self._index.weights.item(self._at)

    def seek(self, item: float) -> None:
        items = self._index.postings.values
        self._at = bisect_left(items, item, self._at, self._end)
        self.item = items.item(self._at) if self._at < self._end else math.inf

    def block_of(self, item: int) -> tuple[float, float]:
        """Return the maximum weight and last item of the block that would contain ``item``."""
        last_items = self._index.last_items.values
        block = bisect_left(last_items, item, *self._blocks)
        if block == self._blocks[1]:
            return 0.0, math.inf
        return self._index.block_ceilings.item(block), last_items.item(block)
