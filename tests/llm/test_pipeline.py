"""Test the corpus pipeline on synthetic data, per stage and end to end."""

from __future__ import annotations

import corpus_pipeline
from barograph.llm.corpus import materialize_parquet
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(50, 30)


def write_tables(spark, directory, rows) -> str:
    documents(spark, rows, "lang string").write.parquet(
        f"{directory}/documents.parquet"
    )
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


def test_each_stage_drops_only_expected_rows(spark, tmp_path, token_ids):
    texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(10)}
    texts |= {
        10: "0123 4567",
        11: None,
        12: texts[0].upper(),
        13: texts[1] + " and more",
    }
    texts[14] = f"{generate_text(14, 200)} {BENCHMARK_ITEM}"
    input_dir = write_tables(spark, tmp_path, [(*row, "xx") for row in texts.items()])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{10, 11}, {0}, {13}, {14}], strict=True
    ):
        docs = materialize_parquet(stage(spark, docs, input_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert_rows(docs, with_clashing_columns((*row, "xx") for row in texts.items()))
    lengths = [(doc_id, len(token_ids(text)) + 1) for doc_id, text in texts.items()]
    assert_rows(pack(spark, docs, input_dir).groupBy("doc_id").sum("length"), lengths)


def test_handles_edge_case_rows_end_to_end(spark, tmp_path, no_broadcasts):
    input_dir = write_tables(
        spark, tmp_path, [(*row, "xx") for row in EDGE_CASE_ROWS[:-2]]
    )
    packed = collect_rows(
        corpus_pipeline.run(spark, input_dir).filter("start = 0").select("doc_id")
    )
    assert_rows(packed, [[doc_id] for doc_id in (5, 6, 7, 8, 8, None, 2**63 - 1)])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])), [])
