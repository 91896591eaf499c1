"""Test the cutting-stock solver against known optima and sequence packing with exact round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barograph.llm import queries
from barograph.llm.cutting_stock import solve_knapsack, plan_patterns, solve_relaxation
from barograph.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def sequence_lengths(chunks: list[dict], capacity: int) -> list[int]:
    """Return each sequence's length, asserting that its chunks are contiguous and within capacity."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_knapsack_finds_optimal_pattern_for_each_size():
    sizes = np.array([9, 7, 4, 3])
    prices = np.array([0.5, 0.41, 0.22, -0.1])
    feasible_patterns = [
        np.array(counts)
        for counts in product(range(7), repeat=4)
        if sizes @ counts <= 20
    ]
    patterns = solve_knapsack(sizes, prices, 20)
    assert (sizes @ patterns <= 20).all() and (patterns.diagonal() >= 1).all()
    optimal_values = [
        max(prices @ counts for counts in feasible_patterns if counts[i])
        for i in range(4)
    ]
    assert prices @ patterns == pytest.approx(optimal_values)


def test_lp_relaxation_reaches_known_optimum():
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    assert sum(amount for _, amount in solve_relaxation(demand, 100)) == pytest.approx(
        452.25
    )
    assert plan_patterns(demand, 100).total() in (453, 454)


def test_plan_beats_first_fit_decreasing_on_its_worst_case():
    scale = 10**9
    demand = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert plan_patterns(demand, 100).total() <= 9 * scale + 1


@settings(max_examples=60, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 3) | st.integers(1, 10**10)))
def test_plan_satisfies_demand_exactly(demand):
    slot_counts = Counter()
    for pattern, num_bins in plan_patterns(demand, 40).items():
        assert sum(pattern) <= 40
        for size in pattern:
            slot_counts[size] += num_bins
    assert slot_counts == demand


def test_sample_is_packed_losslessly_with_little_padding(
    spark, data_dir, sample, token_ids
):
    packed = queries.packed_pieces(spark, data_dir).toArrow()
    expected = []
    for doc_id, text in sample:
        ids = np.array([*token_ids(text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert_rows(packed.drop(["sequence_id", "offset"]), expected)
    assert np.mean(sequence_lengths(packed.to_pylist(), 1024)) > 0.99 * 1024


def test_splits_poorly_fitting_documents_to_reduce_padding(spark, token_ids):
    text = generate_text(1, 180)
    assert 550 < len(token_ids(text)) < 700
    packed = pack_documents(
        documents(spark, enumerate([text] * 300)), end_id=0
    ).toArrow()
    assert np.mean(sequence_lengths(packed.to_pylist(), 1024)) > 0.98 * 1024
    stream = packed.sort_by([("doc_id", "ascending"), ("start", "ascending")])[
        "ids"
    ].to_pylist()
    assert (
        np.frombuffer(b"".join(stream), "<u4").tolist() == [*token_ids(text), 0] * 300
    )


def test_edge_case_rows_round_trip_through_sequences(spark, token_ids):
    config = PackingConfig(capacity=100, length_classes=16)
    packed_df = pack_documents(
        documents(spark, EDGE_CASE_ROWS), end_id=0, packing=config
    )
    sequence_lengths(packed_df.toArrow().to_pylist(), 100)
    sequences = {}
    for sequence_id, ids, length, _ in collect_rows(
        assemble_sequences(packed_df, 9, config)
    ):
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert sequences[sequence_id][length:] == [9] * (100 - length) * (
            length.bit_count() > 1
        )

    actual = Counter(
        (doc_id, start + i, sequences[sequence_id][offset + i])
        for doc_id, start, length, _, _, sequence_id, offset in collect_rows(packed_df)
        for i in range(length)
    )
    encoded = [(doc_id, [*token_ids(text), 0]) for doc_id, text in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in encoded for token in enumerate(ids)
    )


def test_empty_input_returns_no_sequences(spark):
    assert_rows(assemble_sequences(pack_documents(documents(spark, []), 0), 0), [])
