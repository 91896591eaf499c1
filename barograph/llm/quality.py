"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and expectation-maximisation estimates their accuracies
from their agreement. The weighted votes then train a linear classifier on hashed word features,
which generalises to texts where the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.arrays import RaggedArray, count_values, mix64
from barograph.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    SurfaceFeatures,
    sigmoid,
    apply_labellers,
)
from barograph.llm.tasks import Columns, map_texts, share, apply_text_udf

SAMPLE_ROWS = 5_000

_FEATURE_BITS = 12
_TRAINING_STEPS = 150
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityClassifier:
    """A linear classifier with hashed feature ``weights`` and estimated labeller ``accuracies``."""

    weights: np.ndarray
    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        sample_rows: int = SAMPLE_ROWS,
    ) -> QualityClassifier:
        """Fit the label model on the votes for every ``text``, and the classifier on a sample.

        The sample holds at most ``sample_rows`` texts, chosen by lowest hash and deduplicated so
        that duplicates don't dominate it. Each has at most 4,096 features. A classifier fitted on
        empty input predicts 0.5.
        """

        def compute_votes(batch: pa.RecordBatch) -> Columns:
            return {
                "votes": list(
                    map(
                        bytes,
                        apply_labellers(SurfaceFeatures(batch["text"]), labellers),
                    )
                )
            }

        votes_df = map_texts(docs.select("text"), compute_votes, "votes binary")
        histogram = dict(sorted(votes_df.groupBy("votes").count().collect()))
        votes = np.frombuffer(b"".join(histogram), np.int8).reshape(-1, len(labellers))
        label_model = LabelModel.fit(votes, np.array(list(histogram.values())))

        def build_examples(batch: pa.RecordBatch) -> Columns:
            surface = SurfaceFeatures(batch["text"])
            indices, values = _extract_features(surface)
            return {
                "draw": batch["draw"],
                "label": label_model.posterior(apply_labellers(surface, labellers)),
                "slots": indices.to_lists(),
                "values": RaggedArray(values, indices.offsets).to_lists(),
            }

        sample_key = (F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53).alias("draw")
        n_rows = sum(histogram.values())
        sampled_docs = docs.select("text", sample_key).filter(
            F.col("draw") * n_rows < sample_rows
        )
        schema = "draw double, label double, slots array<smallint>, values array<float>"
        examples = map_texts(sampled_docs, build_examples, schema).dropDuplicates(
            ["draw"]
        )
        sample = examples.orderBy("draw").limit(sample_rows).toArrow()
        indices = RaggedArray.of_lists(sample["slots"].combine_chunks())
        values = sample["values"].combine_chunks().flatten().to_numpy()
        accuracies = zip(
            (labeller.name for labeller in labellers),
            label_model.accuracies.tolist(),
            strict=True,
        )
        return cls(
            _train(indices, values, sample["label"].to_numpy()), dict(accuracies)
        )

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is high quality, or 0 if null or blank."""
        weights = share(spark, self.weights)

        def predict(texts: pa.Array) -> Columns:
            indices, values = _extract_features(SurfaceFeatures(texts))
            return {
                "score": _predict(weights.value, indices, values)
                * (indices.lengths > 0)
            }

        return apply_text_udf(text, predict, "score double")["score"]


def classify_quality(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Fit a classifier on ``docs`` and return each row's ``doc_id``, ``score`` and ``kept``.

    Scores depend only on the text, so ids may be null or duplicated. Null and blank texts are not
    kept.
    """
    score = QualityClassifier.fit(docs).score(docs.sparkSession, docs["text"])
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("kept", F.col("score") >= min_score)


def _extract_features(surface: SurfaceFeatures) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's hashed feature indices and the square roots of their relative frequencies.

    Each word yields three features: the word itself, its last byte, and its shape, which includes
    a repetition flag.
    """
    first_class, last_class = surface.edge_classes
    shapes = (
        (np.minimum(surface.word_lengths, 4) * 8 + first_class) * 8 + last_class
    ) * 2 + surface.echoes
    hash_lookup = mix64(np.arange(1, 1025, dtype=np.uint64))
    feature_groups = (
        surface.words.values,
        hash_lookup.take(surface.last_bytes),
        hash_lookup[256 + shapes],
    )

    row_bits = surface.words.owners << _FEATURE_BITS
    keys = [
        row_bits | (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        for hashes in feature_groups
    ]
    keys, counts = count_values(np.concatenate(keys))
    row_indices, indices = np.divmod(keys, 2**_FEATURE_BITS)
    values = np.sqrt(
        counts / (len(feature_groups) * surface.words.lengths[row_indices])
    ).astype(np.float32)
    offsets = row_indices.searchsorted(np.arange(len(surface.words) + 1))
    return RaggedArray(indices.astype(np.int16), offsets), values


def _predict(
    weights: np.ndarray, indices: RaggedArray, values: np.ndarray
) -> np.ndarray:
    return sigmoid(indices.sums(weights.take(indices.values) * values, np.float64))


def _train(indices: RaggedArray, values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression on soft labels using Nesterov's accelerated gradient descent.

    Feature vectors have unit norm, so the loss curvature is at most 1/4 and a step size of 4 is safe.
    """
    indices = RaggedArray(indices.values.astype(np.intp), indices.offsets)
    weights = lookahead = np.zeros(2**_FEATURE_BITS)
    for step in range(_TRAINING_STEPS):
        errors = (_predict(lookahead, indices, values) - labels) / max(len(labels), 1)
        gradient = np.bincount(
            indices.values, np.repeat(errors, indices.lengths) * values, len(lookahead)
        )
        previous_weights = weights
        weights = lookahead - 4 * (gradient + _L2_PENALTY * lookahead)
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights
