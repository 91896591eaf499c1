"""Test word hashing, fragment tokenization and key counting against reference implementations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barograph.llm import tasks, tokenizer
from barograph.llm.texts import tokenize_alphanumeric, tokenize_whitespace, word_ngrams
from barograph.llm.tokenizer import TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words

CHARACTERS = [
    *"aAbsz'19.,!?-_ \n\t\r\x0b\x00\x1c\x85\xa0×éßЖѿȿ数\u1680\u2003\u3000🙂\u0301"
]
CHARACTERS += [
    "  ",
    "\n\n",
    "'ll",
    "'s",
    " the",
    "<|endoftext|>",
    "abcdefgh",
    "abcdefghabcdefghi",
]
TEXT_STRATEGY = st.lists(st.sampled_from(CHARACTERS), max_size=14).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)
HYPOTHESIS_SETTINGS = settings(max_examples=400, deadline=None, database=None)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder()


@HYPOTHESIS_SETTINGS
@given(TEXT_LIST_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashed = word_ngrams(
        tokenize_whitespace(pa.array(texts, pa.string())), width, pad_short=True
    )
    shingles = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in map(words, texts)
    ]
    assert hashed.lengths.tolist() == list(map(len, shingles))
    pairs = set(zip(hashed.values.tolist(), sum(shingles, []), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({shingle for _, shingle in pairs})


def test_alphanumeric_tokenization_ignores_case_and_punctuation():
    first, second = tokenize_alphanumeric(
        pa.array(["“Straße” — ÉTÉ,\u00a0x2!!", "STRASSE été X2"])
    )
    assert len(first) == 3 and first.tolist() == second.tolist()


@HYPOTHESIS_SETTINGS
@given(TEXT_LIST_STRATEGY)
def test_fragment_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert [ids.tolist() for ids in encoded] == [
        [*token_ids(text), 7] for text in texts
    ]


def test_token_ids_are_correct_after_cache_eviction(token_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 500)
    small_cache_encoder = TextEncoder()
    for text in (generate_text(1, 20), generate_text(1, 60), generate_text(1, 30)):
        assert small_cache_encoder.encode(pa.array([text]), 0)[0].tolist() == [
            *token_ids(text),
            0,
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Rain,  then SUN.\nMore rain"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(pa.array([text]), 1)[0].tolist() == [*expected, 1]


def test_partial_counts_sum_correctly_across_flushes(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_TALLY_KEYS", 10)

    def extract_keys(batch):
        yield "word", tokenize_whitespace(batch["text"]).values.view(np.int64)

    partial_counts_df = tasks.count_keys_per_partition(
        documents(spark, EDGE_CASE_ROWS).select("text"), extract_keys
    )
    counts = partial_counts_df.groupBy("key").sum("times").toArrow()[1].to_pylist()
    expected = Counter(word for _, text in EDGE_CASE_ROWS for word in words(text))
    assert sorted(counts) == sorted(expected.values())
