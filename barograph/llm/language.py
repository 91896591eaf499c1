"""Language identification using bit-sliced Bloom filters over byte n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray
from barograph.llm.tasks import Columns, share, count_keys_per_partition, apply_text_udf
from barograph.llm.texts import SPACE, byte_windows, to_normalised_bytes
from barograph.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# An n-gram is four bytes of letters and single spaces. Padding ensures a single letter yields one.
_NGRAM_BYTES = 4
_PADDING = b"\xff" * (_NGRAM_BYTES - 1)

# Odd multipliers, one for each hash function.
_HASH_MULTIPLIERS = tuple(map(np.uint32, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)))
_SLOTS_PER_NGRAM = 10


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language, bit-sliced so that each slot stores one bit per language.

    The bitwise AND of an n-gram's slots is the mask of all languages that contain it. ``planes[p]``
    stores the bits for languages ``8p`` to ``8p + 7``. Languages are ordered by amount of training
    text, largest first.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, min_rate: float = 1e-5, max_rate_ratio: float = 8.0
    ) -> LanguageFilters:
        """Fit the filters on the ``text`` of all rows whose ``lang`` is neither null nor ``und``.

        An n-gram is added to a language's filter if its relative frequency is at least
        ``min_rate``, unless it is over ``max_rate_ratio`` times as frequent in another language, as
        happens with quotations and mislabelled rows. Each filter therefore has at most
        ``1 / min_rate`` entries, regardless of corpus size.
        """
        labelled = docs.select(F.col("lang").cast("string"), "text")
        partial_counts = count_keys_per_partition(
            labelled.filter(F.col("lang") != UNDETERMINED), _ngrams_by_language
        )
        counts = materialize(
            partial_counts.groupBy("label", "key").agg(F.sum("times").alias("times"))
        )
        totals_df = counts.groupBy("label").agg(F.sum("times").alias("total"))
        totals = dict(
            totals_df.orderBy(F.desc("total"), "label").take(MAX_LANGUAGES + 1)
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has over {MAX_LANGUAGES} values")

        num_slots = 2 ** math.ceil(math.log2(_SLOTS_PER_NGRAM / min_rate))
        planes = np.zeros((math.ceil(len(totals) / 8), num_slots), np.uint8)
        fill_ratios = np.zeros(len(totals))
        entries = _select_distinctive_ngrams(
            counts, totals_df, min_rate, max_rate_ratio
        ).toArrow()
        for index, language in enumerate(totals):
            ngrams = entries.filter(pc.field("label") == language)["key"].to_numpy()
            plane = planes[index // 8]
            bit = np.uint8(1 << index % 8)
            for slots in _hash_to_slots(ngrams.astype(np.uint32), num_slots):
                plane[slots] |= bit
            fill_ratios[index] = np.count_nonzero(plane & bit) / num_slots
        return cls(tuple(totals), planes, fill_ratios ** len(_HASH_MULTIPLIERS))

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, predicted from the full text alone.

        The score is the fraction of the text's n-grams found in the predicted language's filter,
        corrected for expected false positives. Ties go to the language with more training text.
        Returns ``und`` and 0 if the text is null or has no letters, or if no languages were fitted.
        """
        broadcast_filters = share(spark, self)
        schema = "lang_pred string, score double"
        return apply_text_udf(
            text, lambda texts: broadcast_filters.value.decide(texts), schema
        )

    def decide(self, texts: pa.Array) -> Columns:
        """Compute the :meth:`identify` predictions for one batch."""
        scores = np.column_stack([np.full(len(texts), -1.0), self.shares(texts)])
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1) * has_letter
            ),
            "score": scores.max(axis=1, initial=0.0) * has_letter,
        }

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        ngrams = _extract_ngrams(texts)
        slots_per_hash = _hash_to_slots(ngrams.values, self.planes.shape[1])
        hits = np.zeros((len(texts), len(self.languages)))
        for index in range(len(self.languages)):
            if index % 8 == 0:
                masks = np.bitwise_and.reduce(
                    [self.planes[index // 8].take(slots) for slots in slots_per_hash]
                )
            hits[:, index] = ngrams.sums(
                masks >> np.uint8(index % 8) & np.uint8(1), np.int32
            )
        hit_rates = hits / np.maximum(ngrams.lengths, 1)[:, None]
        false_positive_rates = self.false_positive_rates
        return np.clip(
            (hit_rates - false_positive_rates) / (1 - false_positive_rates), 0, 1
        )


def drop_unrecognised(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Keep rows with a language score of at least ``min_score``, which must be greater than 0.

    Drops texts that are null, have no letters or match no fitted language. Columns are unchanged.
    If ``filters`` has no languages, texts can't be scored, so only those without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(
        filters.identify(docs.sparkSession, docs["text"])["score"] >= min_score
    )


def _select_distinctive_ngrams(
    counts: DataFrame, totals: DataFrame, min_rate: float, max_rate_ratio: float
) -> DataFrame:
    rate = F.col("times") / F.col("total")
    return (
        counts.join(F.broadcast(totals), "label")
        .filter(rate >= min_rate)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("key")))
        .filter(rate * max_rate_ratio >= F.col("highest"))
        .select("label", "key")
    )


def _ngrams_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    for language in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        yield language.as_py(), _extract_ngrams(texts).values


def _extract_ngrams(texts: pa.Array) -> RaggedArray:
    """Extract each text's byte n-grams, collapsing runs of digits and punctuation to one space."""
    normalised = to_normalised_bytes(texts, before=b" ", after=b" " + _PADDING)
    is_separator = normalised.values <= ord("9")
    data = np.where(is_separator, np.uint8(SPACE), normalised.values)
    extra_spaces = np.flatnonzero(is_separator[1:] & is_separator[:-1]) + 1
    data = np.delete(data, extra_spaces)
    offsets = normalised.offsets - extra_spaces.searchsorted(normalised.offsets)
    # Skip n-grams that start at or after the last letter, as they carry too little information.
    counts = np.maximum(np.diff(offsets) - len(_PADDING) - 2, 0)
    run_lengths = np.column_stack([counts, np.diff(offsets) - counts]).ravel()
    keep_mask = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return RaggedArray.of_lengths(
        byte_windows(data).astype(np.uint32)[keep_mask], counts
    )


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    mixed = ngrams ^ ngrams >> np.uint32(15)
    shift = np.uint32(33 - num_slots.bit_length())
    return [
        (mixed * multiplier >> shift).astype(np.intp)
        for multiplier in _HASH_MULTIPLIERS
    ]
