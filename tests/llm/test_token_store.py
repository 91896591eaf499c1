"""Test grammar compression and the token store with exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from barograph.llm import queries
from barograph.llm.grammar import Grammar
from barograph.llm.token_store import TokenStore
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

TOKEN_SEQUENCES = st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=5)
REPEATED_TOKEN_SEQUENCES = st.lists(
    st.builds(list.__mul__, TOKEN_SEQUENCES, st.integers(1, 40)), max_size=8
)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(REPEATED_TOKEN_SEQUENCES, st.integers(0, 300), st.integers(0, 300))
def test_grammar_round_trips_ids_and_extracts_any_range(runs, start, length):
    ids = sum(runs, [])
    grammar = Grammar.unpack(Grammar.compress(np.array(ids, "<u4")).pack())
    assert grammar.expand().tolist() == ids
    assert (
        grammar.extract(start, start + length).tolist() == ids[start : start + length]
    )


def test_nested_rules_compress_repeated_sequences():
    ids = np.random.default_rng(0).integers(50_000, size=100, dtype="<u4")
    grammar = Grammar.compress(np.tile(ids, 1_000))
    assert (
        len(grammar.sequence) + len(grammar.lefts) < 200
        and grammar.lengths.max() > 10_000
    )


def test_stored_sample_matches_tokenizer_output(spark, data_dir, sample, token_ids):
    expected, start = [], 0
    for doc_id, text in sorted(sample):
        ids = [*token_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_rows(queries.stored_token_ids(spark, data_dir), expected)


def test_edge_case_rows_form_contiguous_stream_with_random_access(
    spark, tmp_path, token_ids, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    store = TokenStore(spark, str(tmp_path / "ids"))
    store.write(documents(spark, EDGE_CASE_ROWS), end_id=5, shard_text_bytes=300)

    doc_ids, starts, lengths, ids = zip(
        *collect_rows(store.documents().orderBy("start")), strict=True
    )
    expected = [
        (doc_id, pack_token_ids([*token_ids(text), 5]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(zip(doc_ids, ids, strict=True), expected)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]

    stream = b"".join(ids)
    for start, end in [
        (0, 1),
        (3, 900),
        (50_000, 50_007),
        (9, 9),
        (sum(lengths) - 2, 10**9),
    ]:
        chunks = collect_rows(store.read_range(start, end))
        assert (
            b"".join(chunk for _, chunk in sorted(chunks))
            == stream[4 * start : 4 * end]
        )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "ids")).write(
        documents(spark, []), end_id=2
    )
    assert_rows(store.documents(), [])
    assert_rows(store.read_range(0, 10), [])
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "late")]), end_id=2)
