"""Heuristic labelling functions for text quality, and a label model to estimate their accuracy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from barograph.llm.arrays import RaggedArray, distinct
from barograph.llm.texts import hash_words, to_utf8_bytes, find_word_bounds, word_ngrams

BAD, ABSTAIN, GOOD = range(3)

_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = _SMALL
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b" \t\r\n.,;:?'\"()-")] = _PUNCTUATION


class SurfaceFeatures:
    """Language-independent byte- and word-level features for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.content = to_utf8_bytes(texts, after=b" ")
        self.words = hash_words(self.content)
        starts, ends = find_word_bounds(self.content.values)
        self.word_lengths = ends - starts
        self.first_bytes = self.content.values[starts]
        self.last_bytes = self.content.values[ends - 1]

    @cached_property
    def byte_classes(self) -> np.ndarray:
        """The character class of each byte."""
        return _BYTE_CLASSES.take(self.content.values)

    @cached_property
    def edge_classes(self) -> tuple[np.ndarray, np.ndarray]:
        """The character classes of each word's first and last byte."""
        return _BYTE_CLASSES.take(self.first_bytes), _BYTE_CLASSES.take(self.last_bytes)

    @cached_property
    def echoes(self) -> np.ndarray:
        """A boolean mask of words that repeat the previous word in the same text."""
        is_repeat = np.zeros(len(self.words.values) + 1, bool)
        is_repeat[1:-1] = self.words.values[1:] == self.words.values[:-1]
        is_repeat[self.words.offsets] = False
        return is_repeat[:-1]


@dataclass(frozen=True)
class Labeller:
    """A labelling function that applies thresholds to the ``fault`` metric.

    Votes good at or below ``good_up_to`` and bad at or above ``bad_from``. Abstains between the
    thresholds, or when the metric is NaN because there is nothing to measure.
    """

    name: str
    fault: Callable[[SurfaceFeatures], np.ndarray]
    good_up_to: float
    bad_from: float

    def vote(self, surface: SurfaceFeatures) -> np.ndarray:
        """Return ``BAD``, ``ABSTAIN`` or ``GOOD`` for each text."""
        metric = self.fault(surface)
        return np.select(
            [metric <= self.good_up_to, metric >= self.bad_from], [GOOD, BAD], ABSTAIN
        )


def _match_ratio(rows: RaggedArray, mask: np.ndarray) -> np.ndarray:
    return rows.sums(mask) / np.where(rows.lengths, rows.lengths, np.nan)


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    distinct_counts = np.array([len(distinct(row)) for row in rows])
    return 1 - distinct_counts / np.where(rows.lengths, rows.lengths, np.nan)


def _symbol_ratio(surface: SurfaceFeatures) -> np.ndarray:
    return _match_ratio(surface.content, surface.byte_classes == _SYMBOL)


def _uppercase_ratio(surface: SurfaceFeatures) -> np.ndarray:
    return _match_ratio(surface.content, surface.byte_classes == _CAPITAL)


def _non_word_ratio(surface: SurfaceFeatures) -> np.ndarray:
    first, last = surface.edge_classes
    return _match_ratio(surface.words, (first > _CAPITAL) | (last == _SYMBOL))


def _content_word_ratio(surface: SurfaceFeatures) -> np.ndarray:
    """Return the fraction of content words, treating short lowercase words as function words."""
    first, last = surface.edge_classes
    return _match_ratio(
        surface.words, (surface.word_lengths > 3) | (first != _SMALL) | (last != _SMALL)
    )


def _repeated_word_ratio(surface: SurfaceFeatures) -> np.ndarray:
    return _match_ratio(surface.words, surface.echoes)


def _duplicate_bigram_ratio(surface: SurfaceFeatures) -> np.ndarray:
    return _duplicate_ratio(word_ngrams(surface.words, 2))


def _herdan_complement(surface: SurfaceFeatures) -> np.ndarray:
    """Return 1 minus Herdan's index, which, unlike the duplicate ratio, barely grows with length."""
    word_counts = surface.words.lengths
    return 1 - np.log1p(word_counts * (1 - _duplicate_ratio(surface.words))) / np.log1p(
        word_counts
    )


def _negative_word_count(surface: SurfaceFeatures) -> np.ndarray:
    return -surface.words.lengths


LABELLERS = (
    Labeller("symbols", _symbol_ratio, good_up_to=0.01, bad_from=0.03),
    Labeller("capitals", _uppercase_ratio, good_up_to=0.05, bad_from=0.2),
    Labeller("non_words", _non_word_ratio, good_up_to=0.08, bad_from=0.2),
    Labeller("few_function_words", _content_word_ratio, good_up_to=0.8, bad_from=0.9),
    Labeller("echoes", _repeated_word_ratio, good_up_to=0.04, bad_from=0.15),
    Labeller("repeated_pairs", _duplicate_bigram_ratio, good_up_to=0.2, bad_from=0.4),
    Labeller("narrow_vocabulary", _herdan_complement, good_up_to=0.1, bad_from=0.15),
    Labeller("brevity", _negative_word_count, good_up_to=-30, bad_from=-5),
)


@dataclass(frozen=True)
class LabelModel:
    """Models votes as conditionally independent given the latent label (Dawid and Skene, 1979).

    ``confusion[label, labeller, vote]`` is the probability of a vote given the label, where label 0
    is bad and label 1 is good.
    """

    prior: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> LabelModel:
        """Fit by expectation-maximisation on distinct rows of ``votes``, weighted by ``counts``.

        Initialisation assumes that each bad vote makes a text five times less likely to be good.
        """
        one_hot_votes = np.eye(3)[votes]
        p_good = 0.99 * 0.2 ** (votes == BAD).sum(axis=1)
        # Add one pseudo-observation with correct votes per label to prevent label switching.
        pseudocounts = 0.1 + np.eye(3)[[BAD, GOOD]][:, None]
        for _ in range(max_iterations):
            weights = np.stack([1 - p_good, p_good]) * counts
            expected_counts = (
                np.einsum("cp,plv->clv", weights, one_hot_votes) + pseudocounts
            )
            prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
            model = cls(
                prior, expected_counts / expected_counts.sum(axis=2, keepdims=True)
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        log_ratios = np.log(self.confusion[1] / self.confusion[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(np.log(self.prior[1] / self.prior[0]) + log_ratios.sum(axis=1))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.prior[:, None, None] * self.confusion
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def apply_labellers(
    surface: SurfaceFeatures, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller."""
    return np.column_stack([labeller.vote(surface) for labeller in labellers]).astype(
        np.int8
    )
