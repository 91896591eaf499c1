"""Queries that run the operators with default parameters on the tables in a directory.

Each query takes a Spark session and a directory containing ``documents.parquet`` and, for
decontamination, ``benchmark.parquet``. Large outputs are reported as counts and digests.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.decontamination import flag_contaminated, split_items
from barograph.llm.exact_duplicates import find_exact_duplicates
from barograph.llm.identifiers import RULES
from barograph.llm.language import LanguageFilters
from barograph.llm.near_duplicates import find_near_duplicates
from barograph.llm.packing import pack_documents
from barograph.llm.personal_data import find_personal_data
from barograph.llm.quality import classify_quality
from barograph.llm.scoring import score_documents
from barograph.llm.token_store import TokenStore
from barograph.session import new_scratch_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark passages and split them into questions and answers."""
    return split_items(spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with test items and list the matching items."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_test_items(spark, data_dir)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based ones."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_rule_spans(kind: str) -> Column:
        return F.array_size(
            F.filter(rule_spans, lambda span: span["kind"] == kind)
        ).cast("bigint")

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in RULES],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edges and connected component at a Jaccard threshold of 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a compressed token store, read it back and checksum each document."""
    store = TokenStore(spark, new_scratch_path(spark)).write(
        read_documents(spark, data_dir), end_id=2
    )
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality, using only heuristic labels."""
    return classify_quality(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    return score_documents(read_documents(spark, data_dir), held_out=_in_fold(2, of=7))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    language = LanguageFilters.fit(docs.filter(~held_out)).identify(spark, docs["text"])
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and the retained member of each document's exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within packed sequences of 1,024 tokens."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return the pieces with a checksum in place of their token ids."""
    return pack_documents(docs, end_id=0, summarise=F.crc32).withColumnRenamed(
        "ids", "ids_crc32"
    )


def duckdb_sql(name: str) -> str:
    """Load the equivalent DuckDB SQL for a query. It reads from a view named ``documents``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
