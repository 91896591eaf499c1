"""Strict parsing of JSON objects."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.json_values import STRICT_JSON_OPTIONS
from barograph.session import PARSE_TASKS_SETTING

# Random field name, so that input documents cannot collide with or forge it.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Repartition documents to the session's parse task count, if one is configured.

    Clusters leave it unset and size scans with ``spark.sql.files.maxPartitionBytes``. Scan settings
    cannot split an export with only one row group, which is a common input on a single machine.
    """
    num_tasks = documents.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return documents.repartition(int(num_tasks)) if num_tasks else documents


def with_json_object(
    df: DataFrame, name: str, text: Column, data_type: str
) -> DataFrame:
    """Add ``text`` parsed as a struct or map, or null unless it is exactly one JSON object.

    A field of the wrong type becomes null without affecting the other fields.

    ``from_json`` alone ignores trailing content and cannot distinguish a malformed object from
    an empty one. The text is therefore parsed as the first element of an array, and is accepted
    only if the second element is a sentinel that the input cannot forge.
    """
    payload = F.get(_SENTINEL_FIELD, 0)
    sentinel = F.get(_SENTINEL_FIELD, 1)
    if data_type.startswith("struct<"):
        data_type = data_type.replace("<", f"<{_SENTINEL_FIELD}: string, ", 1)
        payload = payload.dropFields(_SENTINEL_FIELD)
    suffix = f',{{"{_SENTINEL_FIELD}":""}}],"_complete":true}}'
    envelope = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":['), text, F.lit(suffix))
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL_FIELD} array<{data_type}>, _complete boolean",
        STRICT_JSON_OPTIONS,
    )
    valid_payload = F.when(
        F.col("_complete") & sentinel[_SENTINEL_FIELD].isNotNull(), payload
    )
    return (
        _expand_struct(df, parsed)
        .withColumn(name, valid_payload)
        .drop(_SENTINEL_FIELD, "_complete")
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not recompute them.

    With ``withColumns``, the optimizer inlines an expression into every filter on its column.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return _expand_struct(df, values)


def _expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns using a generator, which blocks filter pushdown on them."""
    return df.select("*", F.inline(F.array(struct)))
