"""The cuckoo filter against a set, and exact duplicates against SQL."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from barograph.llm import queries
from barograph.llm.cuckoo import CuckooFilter, DigestIndex
from barograph.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_text_digests,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns

SQL = queries.duckdb_sql("exact_duplicate_groups")


def digest(number: int) -> bytes:
    return sha256(str(number).encode()).digest()


def test_cuckoo_filter_matches_set_across_inserts_deletes_and_resizes():
    rng = random.Random(0)
    cuckoo = CuckooFilter.sized_for(1)
    expected_keys = set()
    for _ in range(20_000):
        key = digest(rng.randrange(4_000))
        if rng.random() < 0.7:
            assert cuckoo.insert(key) == (key in expected_keys)
            expected_keys.add(key)
        else:
            assert cuckoo.delete(key) == (key in expected_keys)
            expected_keys.discard(key)
    assert set(cuckoo) == expected_keys and len(cuckoo) == len(expected_keys)
    assert len(cuckoo.fingerprints) == 4_096


def test_fingerprint_collision_is_not_treated_as_a_match():
    cuckoo = CuckooFilter.sized_for(8)
    same_fingerprint_and_bucket = digest(1)[:-1] + b"?"
    cuckoo.insert(digest(1))
    assert not cuckoo.delete(same_fingerprint_and_bucket)
    assert not cuckoo.insert(same_fingerprint_and_bucket)
    assert len(cuckoo) == 2


def test_digest_index_persists_across_incremental_loads(spark, tmp_path):
    def make_digests(numbers):
        return compute_text_digests(
            documents(spark, [(number, str(number)) for number in numbers])
        )

    empty_index = DigestIndex.empty(spark, digests_per_shard=5)
    first_index, hits = empty_index.insert(make_digests([*range(60), 7, 7]))
    assert_rows(hits, [[digest(7)]])
    first_index.delete(make_digests([0, 1, 999])).save(str(tmp_path / "index"))

    second_index, hits = DigestIndex.load(spark, str(tmp_path / "index")).insert(
        make_digests(range(58, 200))
    )
    assert (
        second_index.shard_count > first_index.shard_count
        and second_index.size() == 198
    )
    assert_rows(hits, [[digest(58)], [digest(59)]])
    assert_rows(
        second_index.live(make_digests([1, 2, 199, 200])), [[digest(2)], [digest(199)]]
    )


def test_sample_matches_sql(spark, data_dir):
    assert_matches_sql(queries.exact_duplicate_groups(spark, data_dir), data_dir, SQL)


def test_edge_cases_and_skewed_group_match_sql(spark, tmp_path, no_broadcasts):
    docs = documents(
        spark, EDGE_CASE_ROWS + [(100 + number, "Copy") for number in range(500)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(find_exact_duplicates(docs), str(tmp_path), SQL)


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (3, "c"),
        (3, "c"),
        (None, "c"),
        (None, "d"),
        (4, None),
    ]
    docs = documents(spark, rows).withColumn("tags", F.create_map(F.lit("k"), F.lit(1)))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, "A"), (2, "b"), (3, "c"), (None, "d"), (4, None)]
    assert_rows(deduplicated_df.drop("tags"), with_clashing_columns(expected))


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
