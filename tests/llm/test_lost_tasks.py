"""Test that each operator returns the same rows when its input tasks fail once and are retried."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barograph.llm.decontamination import flag_contaminated, split_items
from barograph.llm.exact_duplicates import find_exact_duplicates
from barograph.llm.language import LanguageFilters, drop_unrecognised
from barograph.llm.near_duplicates import find_near_duplicates
from barograph.llm.packing import pack_documents
from barograph.llm.personal_data import redact
from barograph.llm.quality import classify_quality
from barograph.llm.scoring import score_documents
from barograph.llm.token_store import TokenStore
from barograph.session import run_concurrently, new_scratch_path
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.test_lost_work import inject_task_failures


def stored_ids(docs):
    spark = docs.sparkSession
    return TokenStore(spark, new_scratch_path(spark)).write(docs, end_id=2).documents()


def leaks_of_own_texts(docs):
    items = split_items(
        docs.withColumnRenamed("doc_id", "item_id").filter("item_id = 8")
    )
    return flag_contaminated(docs, items)


OPERATORS = {
    "decontamination": leaks_of_own_texts,
    "personal data": redact,
    "near duplicates": find_near_duplicates,
    "token store": stored_ids,
    "quality": classify_quality,
    "scoring": lambda docs: score_documents(docs, F.col("doc_id") == 8),
    "language": lambda docs: drop_unrecognised(docs, LanguageFilters.fit(docs)),
    "exact duplicates": find_exact_duplicates,
    "packing": lambda docs: pack_documents(docs, end_id=0),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_output(spark, name):
    docs = documents(
        spark, [(*row, "xx") for row in EDGE_CASE_ROWS[:-2]], "lang string"
    ).drop("a.b")
    operator = OPERATORS[name]
    jobs = (
        lambda df=df: operator(df).toArrow()
        for df in (inject_task_failures(docs), docs)
    )
    assert_rows(*run_concurrently(spark, *jobs))
