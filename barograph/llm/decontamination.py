"""Detect test items in training text using BM25 retrieval and a question/answer overlap check.

The items are indexed by word trigram, ignoring case and punctuation. Every passage of every
document is a query. Passages overlap by the longest item's length, so any copy is fully contained
in one of them. The index is broadcast in shards of bounded size, and the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray, distinct, lengths_to_offsets
from barograph.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELD,
    doc_id,
    select_keyed_texts,
    join_skewed_lookup,
    anti_join_keys,
    with_row_id,
)
from barograph.llm.tasks import Columns, map_texts, share
from barograph.llm.texts import tokenize_alphanumeric, word_ngrams
from barograph.llm.wand import InvertedIndex
from barograph.session import materialize_lookup_table, materialize

# Number of test item words per broadcast shard, at about 80 bytes each.
SHARD_WORDS = 1_000_000

_WORDS_PER_TERM = 3
_MIN_STRIDE = 64
# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

_MATCH_FIELDS = {
    "item_id": "bigint",
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
    "contaminated": "boolean",
}


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a passage leaks a test item.

    An item is retrieved if the passage's BM25 score is at least ``min_score`` times that of the
    item's own text. A word overlaps if it is in an n-gram of ``run_words`` words shared with the
    passage. The item is leaked if the overlap covers at least ``min_overlap`` of its question or
    answer, and ``min_words`` words in total. Shorter items are never flagged, since they can occur
    in any text by chance.
    """

    min_score: float = 0.15
    min_overlap: float = 0.5
    run_words: int = 5
    min_words: int = 8


def split_items(passages: DataFrame) -> DataFrame:
    """Split each ``text`` in half into a ``question`` and an ``answer``, keeping ``item_id``."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    midpoint = F.ceil(F.array_size(words) / 2).cast("int")
    return passages.select(
        "item_id",
        F.array_join(F.slice(words, 1, midpoint), " ").alias("question"),
        F.array_join(F.slice(words, midpoint + 1, midpoint), " ").alias("answer"),
    )


def match_items(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return every item retrieved for each row, with metrics from the highest-overlap passage.

    ``items`` has ``item_id``, ``question`` and ``answer``. A null question or answer is treated as
    empty and has an overlap of 0, and items are deduplicated. Returns ``doc_id``, ``item_id``,
    ``score`` (0 to 1), ``question_overlap``, ``answer_overlap`` and ``contaminated``.
    """
    return _find_matches(docs, items, rule, shard_words).select(
        doc_id(), *_MATCH_FIELDS
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the sorted leaked ``item_ids`` for each input row.

    ``score``, ``question_overlap`` and ``answer_overlap`` are the maximum over those items, or 0.
    Null and empty texts are never flagged, and nothing is flagged if ``items`` is empty.
    """
    metric_cols = "score", "question_overlap", "answer_overlap"
    leaks = _find_matches(docs, items, rule, SHARD_WORDS).filter("contaminated")
    leaks_by_row = leaks.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *[F.max(name).alias(name) for name in metric_cols],
    )
    joined = (
        select_keyed_texts(docs).select(ROW_KEY).join(leaks_by_row, ROW_KEY, "left")
    )
    return joined.select(
        doc_id(),
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *[F.zeroifnull(name).alias(name) for name in metric_cols],
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    leaks = _find_matches(docs, items, rule, SHARD_WORDS).filter("contaminated")
    return anti_join_keys(docs, materialize_lookup_table(leaks.select(ROW_KEY)))


def _find_matches(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule, shard_words: int
) -> DataFrame:
    tokenized = materialize(_tokenize_items(items))
    length = F.array_size("words")
    num_items, total_words, max_length = tokenized.agg(
        F.count("*"), F.sum(length), F.max(length)
    ).first()
    mean_terms = total_words / num_items - _WORDS_PER_TERM + 1 if num_items else 1
    postings = materialize(_build_bm25_postings(tokenized, num_items, mean_terms))
    stride = max(max_length or 0, _MIN_STRIDE)
    num_shards = math.ceil((total_words or 1) / shard_words)
    schema = ", ".join([ROW_KEY_FIELD, *map(" ".join, _MATCH_FIELDS.items())])

    def search_shard(shard_id: int) -> DataFrame:
        in_shard = F.pmod(F.xxhash64("place"), F.lit(num_shards)) == shard_id
        shard_dfs = tokenized.drop("terms").filter(in_shard), postings.filter(in_shard)
        searcher = _ShardSearcher(*(df.toArrow() for df in shard_dfs), rule, stride)
        broadcast = share(docs.sparkSession, searcher)
        return map_texts(
            select_keyed_texts(docs), lambda batch: broadcast.value.match(batch), schema
        )

    return reduce(DataFrame.union, map(search_shard, range(num_shards)))


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize distinct items into ``words`` and ``terms``, dropping items with no terms."""

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(batch["text"])
        return {
            "item_id": batch["item_id"],
            "question_words": tokenize_alphanumeric(batch["question"]).lengths,
            "words": RaggedArray(words.values.view(np.int64), words.offsets).to_lists(),
            "terms": word_ngrams(words, _WORDS_PER_TERM).to_lists(),
        }

    full_text = F.concat_ws(" ", "question", "answer").alias("text")
    texts = items.select(
        F.col("item_id").cast("bigint"), "question", full_text
    ).distinct()
    schema = "item_id bigint, question_words bigint, words array<bigint>, terms array<bigint>"
    return with_row_id(
        map_texts(texts, tokenize_batch, schema).filter(F.array_size("terms") > 0)
    )


def _build_bm25_postings(
    tokenized: DataFrame, num_items: int, mean_terms: float
) -> DataFrame:
    """Compute the BM25 ``weight`` of each term in each item, normalised to sum to 1 per item."""
    length = F.col("length")
    term_freq = F.col("count")
    doc_freq = F.col("holders")
    terms = tokenized.select(
        "place", F.array_size("terms").alias("length"), F.explode("terms")
    )
    postings = terms.groupBy("place", "length", F.col("col").alias("term")).count()
    doc_frequencies = postings.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))
    bm25 = (
        idf
        * term_freq
        * (_K1 + 1)
        / (term_freq + _K1 * (1 - _B + _B * length / mean_terms))
    )
    weight = bm25 / F.sum(bm25).over(Window.partitionBy("place"))
    joined = join_skewed_lookup(postings, doc_frequencies, "term", ["place"])
    return joined.select("term", "place", weight.alias("weight"))


class _ShardSearcher:
    """Matches documents against one shard of test items using an inverted index."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, rule: ContaminationRule, stride: int
    ) -> None:
        self._rule, self._stride = rule, stride
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._words = RaggedArray.of_lists(items["words"].combine_chunks())
        item_indices = pc.index_in(
            postings["place"], value_set=items["place"].combine_chunks()
        )
        columns = postings["term"], item_indices, postings["weight"]
        self._index = InvertedIndex(*(column.to_numpy() for column in columns))

    def match(self, batch: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(batch["text"])
        best_matches: dict[tuple[int, int], tuple] = {}
        for row, start, term_ids in self._queries(word_ngrams(words, _WORDS_PER_TERM)):
            passage = words[row][
                start : start + 2 * self._stride + _WORDS_PER_TERM - 1
            ].view(np.int64)
            for item_idx, score in self._index.search(term_ids, self._rule.min_score):
                result = (*self._verify(item_idx, passage), min(round(score, 9), 1.0))
                best_matches[row, item_idx] = max(
                    best_matches.get((row, item_idx), result), result
                )
        column_names = "contaminated", "question_overlap", "answer_overlap", "score"
        return {
            ROW_KEY: batch[ROW_KEY].take(
                pa.array([row for row, _ in best_matches], pa.int64())
            ),
            "item_id": [self._item_ids[item_idx] for _, item_idx in best_matches],
            **{
                name: [result[i] for result in best_matches.values()]
                for i, name in enumerate(column_names)
            },
        }

    def _queries(self, terms: RaggedArray) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row, word offset and term ids of each passage in which WAND can find a pivot.

        A pivot requires the sum of the terms' maximum weights to reach the threshold, which is
        checked for all passages at once. Passages are two strides long and start at every stride.
        """
        term_ids = RaggedArray(self._index.numbers_of(terms.values), terms.offsets)
        hit_positions = np.flatnonzero(term_ids.values >= 0)
        rows = terms.offsets.searchsorted(hit_positions, "right") - 1
        # Pad each row with an empty stride so its last passage doesn't extend into the next row.
        stride_offsets = lengths_to_offsets(terms.lengths // self._stride + 2)
        stride_ids = (
            stride_offsets[rows] + (hit_positions - terms.offsets[rows]) // self._stride
        )
        upper_bounds = np.bincount(
            stride_ids,
            self._index.ceilings[term_ids.values[hit_positions]],
            stride_offsets[-1],
        )
        is_candidate = (upper_bounds[:-1] > 0) & (
            upper_bounds[:-1] + upper_bounds[1:] >= self._rule.min_score - 1e-9
        )
        for stride_id in np.flatnonzero(is_candidate):
            row = int(stride_offsets.searchsorted(stride_id, "right")) - 1
            start = int(stride_id - stride_offsets[row]) * self._stride
            passage_term_ids = term_ids[row][start : start + 2 * self._stride]
            yield row, start, distinct(passage_term_ids[passage_term_ids >= 0]).tolist()

    def _verify(self, item_idx: int, passage: np.ndarray) -> tuple[bool, float, float]:
        """Return whether the item is leaked, along with its question and answer overlap ratios."""
        words, rule = self._words[item_idx], self._rule
        n = min(rule.run_words, len(words))
        passage_ngrams = set(_runs(passage, n))
        is_covered = (
            np.convolve(
                [ngram in passage_ngrams for ngram in _runs(words, n)], np.ones(n)
            )
            > 0
        )
        masks = np.split(is_covered, [self._question_words[item_idx]])
        question_overlap, answer_overlap = (
            float(mask.sum() / max(len(mask), 1)) for mask in masks
        )
        is_leaked = (
            max(question_overlap, answer_overlap) >= rule.min_overlap
            and is_covered.sum() >= rule.min_words
        )
        return bool(is_leaked), question_overlap, answer_overlap


def _runs(words: np.ndarray, n: int) -> Iterator[tuple[int, ...]]:
    word_list = words.tolist()
    return zip(*(word_list[offset:] for offset in range(n)), strict=False)
