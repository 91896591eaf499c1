"""Small synthetic corpora and pure-Python reference implementations of text processing."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.tasks import ddl_to_arrow_schema

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row_key place digest kept score size spans label key whole part ids a.b".split()
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "oNE"),
    (6, "ÉCOLE straße\u00a0Ωμέγα 数据 🙂 \x00 end \n"),
    (7, "école straße\u00a0Ωμέγα 数据 🙂 \x00 END \n"),
    (8, generate_text(1, 40)),
    (8, generate_text(1, 40)),
    (8, generate_text(1, 40).upper()),
    (8, generate_text(2, 40)),
    (None, generate_text(3, 30)),
    (None, generate_text(3, 30)),
    (None, generate_text(2, 40)),
    (None, None),
    (-(2**63), "12345 67890 !!!"),
    (2**63 - 1, "before <|endoftext|> it's  'll\n\n after"),
    (9, generate_text(4, 200_000)),
    (10, "x" * 30_000),
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame with at most three partitions from rows and a DDL schema."""
    arrow_schema = ddl_to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, any extra columns and ``CLASHING_COLUMNS``."""
    docs = table(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def with_clashing_columns(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the clashing column values that a filter over :func:`documents` must preserve."""
    return [(*row, *CLASHING_COLUMNS) for row in rows]


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
