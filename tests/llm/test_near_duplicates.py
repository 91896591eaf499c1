"""Test the grouped prefix join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from barograph.llm import near_duplicates, queries
from barograph.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from barograph.llm.shingles import SimilarityConfig
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)


def brute_force_near_duplicates(rows, threshold=Fraction(4, 5), width=5):
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in (words(text) for _, text in rows)
    ]
    link_counts = [0] * len(rows)
    components = [{row_index} for row_index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            for row_index in merged:
                components[row_index] = merged
    for row_index, (doc_id, _) in enumerate(rows):
        representative = min(
            components[row_index],
            key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i),
        )
        yield doc_id, len(shingle_sets[row_index]), rows[representative][
            0
        ], link_counts[row_index], representative == row_index


def without_link_counts(rows):
    return [
        (doc_id, size, component, kept) for doc_id, size, component, _, kept in rows
    ]


def corrupt_text(text: str, rng: random.Random, num_edits: int) -> str:
    """Randomly replace or delete words in the text, and sometimes truncate it."""
    tokens = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice([[], [f"typo{rng.randrange(3)}"]])
    return " ".join(tokens[: len(tokens) - rng.choice([0, 0, 3, len(tokens) // 6])])


def test_sample_matches_brute_force(spark, data_dir, sample):
    assert_rows(
        queries.near_duplicate_components(spark, data_dir),
        brute_force_near_duplicates(sample),
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain_words = generate_text(5, 300).split()
    chain_rows = [
        (200 + step, " ".join(chain_words[8 * step :][:100])) for step in range(20)
    ]
    boundary_words = generate_text(6, 104).split()
    boundary_rows = [
        (300 + num_dropped, " ".join(boundary_words[: 104 - num_dropped]))
        for num_dropped in (0, 20, 37)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (11, generate_text(4, 190_000)),
        *chain_rows,
        *boundary_rows,
    ]
    expected = list(brute_force_near_duplicates(rows))
    assert [row[2] for row in expected[-4:]] == [200, 300, 300, 337]
    assert_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_compares_distinct_documents_within_a_prefix_group(spark):
    # Shingles from the shared endings are too frequent to be in a prefix, so each pair forms one group.
    endings = [
        f"and so it ends {generate_text(seed, size)}"
        for seed, size in enumerate((3, 3, 40, 40))
    ]
    texts = [
        f"{generate_text(10 + i // 2, 100)} {ending}"
        for i, ending in enumerate(endings)
    ]
    rows = list(
        enumerate(
            texts + [f"{generate_text(20 + i, 90)} {endings[i % 4]}" for i in range(20)]
        )
    )
    expected = list(brute_force_near_duplicates(rows))
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    assert_rows(find_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.5, 2)])
def test_tiling_skewed_groups_preserves_all_links(
    spark, no_broadcasts, threshold, width
):
    rng = random.Random(width)
    originals = [
        generate_text(seed, 25 + 30 * seed) + " " + generate_text(99, 60)
        for seed in range(4)
    ]
    texts = [
        corrupt_text(originals[max(n % 6 - 2, 0)], rng, rng.randrange(5))
        for n in range(300)
    ]
    rows = list(
        enumerate(texts + [generate_text(seed, 9, letters="a") for seed in range(60)])
    )
    docs = documents(spark, rows)
    similarity = SimilarityConfig(threshold, width)
    expected = list(brute_force_near_duplicates(rows, Fraction(str(threshold)), width))
    assert_rows(find_near_duplicates(docs, similarity, tile_sets=8), expected)
    components_df = find_near_duplicates(
        docs, similarity, tile_sets=8, count_links=False
    )
    assert_rows(components_df, without_link_counts(expected))


def test_tile_row_count_stays_linear_for_large_component(spark, monkeypatch):
    tile_row_counts = []
    original_map_groups = near_duplicates.map_groups

    def map_groups_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    rows = [(i, f"{generate_text(1, 60)} visitor{i}") for i in range(4_000)]
    components_df = find_near_duplicates(
        documents(spark, rows), tile_sets=50, count_links=False
    )
    assert_rows(components_df, [(i, 57, 0, i == 0) for i in range(4_000)])
    assert sum(tile_row_counts) <= 4 * len(rows)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_rows(
        deduplicated_df,
        with_clashing_columns([(2, text + " more"), (4, None), (5, "")]),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicates(documents(spark, [])), [])


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
