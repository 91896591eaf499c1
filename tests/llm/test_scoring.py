"""Test language-model scores against the recursive definition of context-tree weighting (CTW)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from barograph.llm import queries
from barograph.llm.scoring import score_documents
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_ascii,
    generate_text,
    words,
)

BASE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"


def iter_bit_decisions(text: str | None, depth: int):
    """Yield (bit prefix, context, bit) for each bit, with the most recent context byte first."""
    data = b"\xff" * depth + lowercase_ascii(text).encode() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], int(
                bits[bit_index]
            )


def build_ctw_model(texts: list[str | None], depth: int):
    """Train a reference CTW model and return a function that scores a text.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in texts:
        for prefix, context, bit in iter_bit_decisions(text, depth):
            for length in range(depth + 1):
                counts[prefix, context[:length]][bit] += 1
                children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def weighted_log_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value) for value, count in enumerate(counts[prefix, node])
        )
        log_kt = sum(math.log(i + 0.5) for count in (zeros, ones) for i in range(count))
        log_kt -= math.log(math.factorial(zeros + ones))
        if len(node) == depth:
            return log_kt
        path_child = context and context[: len(node) + 1]
        log_split = sum(
            weighted_log_prob(prefix, child)
            for child in children[prefix, node] - {path_child}
        )
        log_split += (
            weighted_log_prob(prefix, path_child, context, bit) if path_child else 0
        )
        return max(log_kt, log_split) + math.log(
            (1 + math.exp(-abs(log_kt - log_split))) / 2
        )

    def score(text):
        log_ratios = (
            weighted_log_prob(prefix, b"", context, bit)
            - weighted_log_prob(prefix, b"")
            for prefix, context, bit in iter_bit_decisions(text, depth)
        )
        return sum(log_ratios) / math.log(10)

    return score


def reference_unigram_rows(rows, training_texts):
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    total = counts.total()
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), total, score


@pytest.mark.parametrize(
    ("depth", "broadcast_keys"), [(0, 5), (2, 10**6), (4, 20), (6, 0)]
)
def test_scores_match_reference_models(spark, depth, broadcast_keys):
    rows = EDGE_CASE_ROWS[:-2] + [
        (20 + seed, generate_text(seed, 30, letters="ab")) for seed in range(9)
    ]
    training_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    held_out = F.col("doc_id") % 3 == 0
    scored = score_documents(
        documents(spark, rows), held_out, depth, broadcast_keys
    ).toArrow()
    score = build_ctw_model(training_texts, depth)
    assert_rows(
        scored.select(["doc_id", "score"]),
        [(doc_id, score(text)) for doc_id, text in rows],
    )
    assert_rows(
        scored.select(BASE_COLUMNS), reference_unigram_rows(rows, training_texts)
    )


def test_long_texts_are_scored_without_truncation(spark):
    rows = [
        (1, generate_text(1, 300_000, letters="abc")),
        (2, "x" * 2_000_000),
        (3, "x" * 1_000_000),
    ]
    scored = score_documents(documents(spark, rows), F.col("doc_id") == 3).toArrow()
    assert_rows(
        scored.select(BASE_COLUMNS),
        reference_unigram_rows(rows, [rows[0][1], rows[1][1]]),
    )
    random_text_bpb, *repeated_text_bpb = scored.sort_by("doc_id")[
        "bits_per_byte"
    ].to_pylist()
    assert 1.5 < random_text_bpb < 2 and max(repeated_text_bpb) < 0.001


def test_held_out_sample_documents_compress_well(spark, data_dir, sample):
    scored = queries.language_model_scores(spark, data_dir).toArrow()
    held_out = dict(collect_rows(scored.select(["doc_id", "held_out"])))
    training_texts = [text for doc_id, text in sample if not held_out[doc_id]]
    assert_rows(
        scored.select(BASE_COLUMNS), reference_unigram_rows(sample, training_texts)
    )
    assert (
        1.5 < scored.filter(scored["held_out"])["bits_per_byte"].to_numpy().mean() < 2.5
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_documents(documents(spark, [(1, "abc")]), held_out=F.lit(True))
    assert_rows(scored.select("base_score", "bits_per_byte"), [(0.0, 8.0)])
    assert_rows(score_documents(documents(spark, []), held_out=F.lit(False)), [])
