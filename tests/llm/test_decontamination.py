"""Tests for block-max WAND against brute-force scoring and leak detection in synthetic documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from barograph.llm import queries
from barograph.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    match_items,
)
from barograph.llm.wand import InvertedIndex
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(11, 24)
ANSWER = generate_text(12, 12)
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, generate_text(13, 150), generate_text(14, 150)),
    (3, generate_text(15, 12), None),
    (4, None, None),
    (5, "it is so", "yes"),
    (None, generate_text(16, 20), generate_text(17, 5)),
]


@pytest.mark.parametrize("block", [1, 4, 64])
def test_wand_returns_every_item_above_the_threshold(block):
    rng = np.random.default_rng(block)
    weights = rng.random((40, 500)) ** 3 * (rng.random((40, 500)) < rng.random((40, 1)))
    terms, items = np.nonzero(weights)
    index = InvertedIndex(terms, items, weights[terms, items], block)
    for threshold in (0.2, 1.0, 2.0, 3.0, 50.0):
        query = rng.choice(np.unique(terms), 10, replace=False)
        scores = weights[query].sum(axis=0)
        expected = {
            item: score for item, score in enumerate(scores) if score >= threshold
        }
        assert dict(index.search(index.numbers_of(query), threshold)) == pytest.approx(
            expected
        )


def test_sharded_index_scores_match_reference_bm25(spark, no_broadcasts):
    def count_trigrams(text):
        return Counter(
            zip(text.split(), text.split()[1:], text.split()[2:], strict=False)
        )

    item_texts = [generate_text(seed, 10 + seed, letters="a") for seed in range(30)]
    passages = [generate_text(seed, 60, letters="a") for seed in range(20, 60)]
    term_freqs = list(map(count_trigrams, item_texts))
    doc_freqs = Counter(term for item in term_freqs for term in item)
    avg_length = np.mean([item.total() for item in term_freqs])

    def bm25(item, query):
        length_norm = 1.2 * (0.25 + 0.75 * item.total() / avg_length)
        idf = {
            term: math.log((len(term_freqs) + 1) / (doc_freqs[term] + 0.5))
            for term in query
        }
        return sum(
            idf[term] * item[term] * 2.2 / (item[term] + length_norm) for term in query
        )

    expected = [
        (doc_id, item_id, score)
        for doc_id, passage in enumerate(passages)
        for item_id, item in enumerate(term_freqs)
        if (score := bm25(item, count_trigrams(passage)) / bm25(item, item)) >= 0.15
    ]
    items = table(
        spark, [(i, text, None) for i, text in enumerate(item_texts)], ITEM_SCHEMA
    )
    matches = match_items(documents(spark, enumerate(passages)), items, shard_words=300)
    assert len(expected) > 100
    assert_rows(matches.select("doc_id", "item_id", "score"), expected)


def test_detects_leaks_regardless_of_position_or_formatting(spark):
    item_text = f"{QUESTION} {ANSWER}"
    leaks = {
        100
        + offset: (
            f"{generate_text(offset, offset)} {item_text} {generate_text(1, 70)}",
            [1],
        )
        for offset in range(0, 700, 37)
    }
    leaks |= {
        900: (item_text.upper().replace(" ", "!! \n"), [1]),
        901: (f"{generate_text(20, 9_000)} {QUESTION}", [1]),
        902: (item_text.replace(QUESTION.split()[12], "changed"), [1]),
        903: (
            f"{generate_text(15, 12)} {generate_text(21, 280)} {generate_text(13, 150)} {generate_text(14, 150)}",
            [2, 3],
        ),
        904: (generate_text(16, 20), []),
    }
    clean_rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(reversed(item_text.split()))),
        (21, "so it is so yes"),
    ]
    clean_rows.append((22, " ".join(QUESTION.split()[:7])))
    docs = documents(
        spark, clean_rows + [(doc_id, text) for doc_id, (text, _) in leaks.items()]
    )
    items = table(spark, ITEMS, ITEM_SCHEMA)

    flagged_table = flag_contaminated(docs, items).toArrow()
    expected = [(doc_id, True, item_ids) for doc_id, (_, item_ids) in leaks.items()]
    assert_rows(
        flagged_table.select([0, 1, 2]),
        expected + [(doc_id, False, []) for doc_id, _ in clean_rows],
    )
    overlaps = {
        row["doc_id"]: list(row.values())[-2:] for row in flagged_table.to_pylist()
    }
    assert overlaps[900] == overlaps[903] == [1, 1] and overlaps[901] == [1, 0]
    assert_rows(drop_contaminated(docs, items), with_clashing_columns(clean_rows))


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir, sample):
    def normalise_text(text):
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = list(
        map(
            normalise_text,
            pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {doc_id: normalise_text(text) for doc_id, text in sample}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flagged_df = queries.benchmark_contamination(spark, data_dir)
    assert_rows(flagged_df.select("doc_id", "contaminated"), expected)


def test_empty_tables(spark):
    empty_items = table(spark, [], ITEM_SCHEMA)
    items = table(spark, ITEMS, ITEM_SCHEMA)
    assert_rows(flag_contaminated(documents(spark, []), items), [])
    flagged_df = flag_contaminated(documents(spark, [(1, QUESTION)]), empty_items)
    assert_rows(flagged_df, [(1, False, [], 0.0, 0.0, 0.0)])
