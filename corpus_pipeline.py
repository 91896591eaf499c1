"""Pipeline that turns raw documents into a manifest of packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Every stage except the last is a filter that returns rows unchanged, including any extra columns.
Ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barograph.llm.corpus import materialize_parquet
from barograph.llm.decontamination import drop_contaminated
from barograph.llm.exact_duplicates import drop_exact_duplicates
from barograph.llm.language import LanguageFilters, drop_unrecognised
from barograph.llm.near_duplicates import drop_near_duplicates
from barograph.llm.queries import (
    build_packing_manifest,
    read_documents,
    read_test_items,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit filters to the labelled languages; drop texts that are null, lack letters or match none."""
    return drop_unrecognised(docs, LanguageFilters.fit(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. All blank texts are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_test_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 1,024-token sequences and return one row per document segment."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
