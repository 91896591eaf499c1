"""Test the label model on simulated votes and the quality classifier against held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from barograph.llm import queries
from barograph.llm.labellers import ABSTAIN, BAD, GOOD, LabelModel
from barograph.llm.quality import QualityClassifier, classify_quality
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="module")
def labels(data_dir) -> dict[int, int]:
    return dict(
        collect_rows(
            pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "quality"])
        )
    )


def retention_rate(
    predictions: dict[int, bool], labels: dict[int, int], quality: int
) -> float:
    return np.mean(
        [predictions[doc_id] for doc_id, label in labels.items() if label == quality]
    )


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((len(is_good), 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_vote_accuracy = np.mean(
        ((votes - ABSTAIN).sum(axis=1) >= 0) == is_good.ravel()
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good.ravel())
        > majority_vote_accuracy + 0.03
    )


def test_sample_predictions_agree_with_labels(spark, data_dir, labels):
    predictions = dict(
        collect_rows(queries.quality_scores(spark, data_dir).select("doc_id", "kept"))
    )
    assert retention_rate(predictions, labels, quality=1) > 0.98
    assert retention_rate(predictions, labels, quality=0) < 0.1


def test_classifier_trained_on_small_sample_generalizes(spark, data_dir, labels):
    docs = queries.read_documents(spark, data_dir)
    classifier = QualityClassifier.fit(
        docs.filter(~docs.doc_id.isin(list(labels))), sample_rows=400
    )
    predictions = dict(
        collect_rows(
            docs.select("doc_id", classifier.score(spark, docs["text"]) >= 0.5)
        )
    )
    assert retention_rate(predictions, labels, quality=1) > 0.97
    assert retention_rate(predictions, labels, quality=0) < 0.15


def test_edge_case_scores_depend_only_on_text(spark):
    scored = collect_rows(classify_quality(documents(spark, EDGE_CASE_ROWS)))
    assert [doc_id for doc_id, *_ in scored] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= score <= 1 for _, score, _ in scored)
    assert (
        scored[:3] == [(1, 0, False), (2, 0, False), (3, 0, False)]
        and scored[7] == scored[8]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(classify_quality(documents(spark, [])), [])
