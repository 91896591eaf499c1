"""Shared sample corpus and tokenizer fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barograph.llm.tokenizer import DEFAULT_VOCABULARY
from barograph.session import BROADCAST_ROWS_SETTING


@pytest.fixture(scope="session")
def sample(data_dir) -> list[tuple[int, str]]:
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(), strict=True))


@pytest.fixture(scope="session")
def token_ids():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(setting):
    """Disable broadcast joins to exercise the code path for large tables."""
    setting(BROADCAST_ROWS_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
