"""Test language identification on held-out documents and edge-case texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from barograph.llm import queries
from barograph.llm.language import LanguageFilters, drop_unrecognised
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages with overlapping alphabets; too many to fit in a one-byte bitmask.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrstuvwxyéñß"[2 * i :][:5] for i in range(12)}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (1, generate_text(1, 3_000, letters), lang)
        for lang, letters in ALPHABETS.items()
    ]
    rows += [
        (None, None, "l0"),
        (2, "", "mute"),
        (3, generate_text(2, 500, "шщж"), None),
    ]
    return LanguageFilters.fit(documents(spark, rows + rows[:1], "lang string"))


def identify(spark, filters, texts):
    docs = documents(spark, enumerate(texts))
    predictions_df = docs.select("doc_id", filters.identify(spark, docs["text"]))
    return [
        tuple(prediction.values())
        for _, prediction in sorted(collect_rows(predictions_df))
    ]


def test_predicts_language_of_held_out_sample_documents(spark, data_dir):
    labels = dict(
        collect_rows(queries.read_documents(spark, data_dir).select("doc_id", "lang"))
    )
    rows = collect_rows(queries.language_predictions(spark, data_dir))
    assert len(rows) == len(labels) and all(0 <= score <= 1 for *_, score in rows)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.97
    )


def test_distinguishes_many_languages(spark, filters):
    predictions = identify(
        spark,
        filters,
        [generate_text(7, 20, letters).title() for letters in ALPHABETS.values()],
    )
    assert [lang for lang, _ in predictions] == list(ALPHABETS)
    assert min(score for _, score in predictions) > 0.8


def test_long_text_is_classified_without_truncation(spark, filters):
    text = (
        generate_text(1, 100_000, ALPHABETS["l0"])
        + " "
        + generate_text(2, 200_000, ALPHABETS["l9"])
    )
    assert identify(spark, filters, [text]) == [("l9", pytest.approx(2 / 3, abs=0.02))]


def test_texts_without_letters_are_undetermined(spark, filters):
    predictions = identify(spark, filters, [None, "", " \n", "12 34 !? 🙂", "数"])
    assert predictions == [("und", 0.0)] * 4 + [("l0", 0.0)]


def test_score_is_corrected_for_false_positive_rate():
    bit_planes = np.random.default_rng(0).integers(256, size=(1, 2**16), dtype=np.uint8)
    half_full_filters = LanguageFilters(("noise",), bit_planes, np.array([0.5**3]))
    assert half_full_filters.shares(pa.array([generate_text(1, 5_000)])).item() < 0.01


def test_only_unrecognised_rows_are_dropped(spark, filters):
    recognised_rows = [(1, generate_text(9, 30, ALPHABETS["l3"]))] * 2 + [(None, "abc")]
    docs = documents(
        spark,
        [*recognised_rows, (2, None), (3, "404"), (4, generate_text(3, 30, "шщж"))],
    )
    assert_rows(
        drop_unrecognised(docs, filters), with_clashing_columns(recognised_rows)
    )


def test_empty_training_set_learns_no_languages(spark):
    empty_filters = LanguageFilters.fit(documents(spark, [], "lang string"))
    assert identify(spark, empty_filters, ["words"]) == [("und", 0.0)]
    assert identify(spark, empty_filters, []) == []
    assert (
        drop_unrecognised(documents(spark, EDGE_CASE_ROWS), empty_filters).count()
        == len(EDGE_CASE_ROWS) - 5
    )
