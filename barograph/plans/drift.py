"""Schema drift detection for the fields and JSON types of staged payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.clock import utc_date
from barograph.operators.documents import repartition_documents, with_json_object
from barograph.schemas import PAYLOAD_FIELDS

# Maps a value's first character to its JSON type. Assumes strings have been prefixed with "s".
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def with_field_types(df: DataFrame) -> DataFrame:
    """Add ``shape``: each top-level ``field_name`` of ``raw_payload`` with its ``json_type``.

    Values are read as strings so nested content can't break parsing. That would make "1" and 1
    indistinguishable, so every JSON string is first prefixed with "s".
    """

    def infer_field_type(field: Column) -> Column:
        inferred_type = F.when(field["value"].isNull(), "null")
        for prefix, json_type in _JSON_TYPES.items():
            inferred_type = inferred_type.when(
                field["value"].startswith(prefix), json_type
            )
        inferred_type = inferred_type.when(
            field["value"].rlike(r"^-?\d+$"), "integer"
        ).otherwise("decimal")
        return _typed(F.substr(field["key"], F.lit(2)), inferred_type)

    prefixed_payload = F.regexp_replace(
        "raw_payload", r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"s$1'
    )
    parsed = with_json_object(df, "shape", prefixed_payload, "map<string, string>")
    field_types = F.transform(F.map_entries("shape"), infer_field_type)
    return parsed.withColumn("shape", F.coalesce(field_types, F.array()))


def detect_payload_schema_drift(staging: DataFrame) -> DataFrame:
    """Count payloads per load date, top-level field and JSON type.

    Expected fields that are missing are counted too. There are few distinct payload schemas, so
    rows are aggregated by schema before being exploded into fields.
    """
    schema_counts = (
        with_field_types(repartition_documents(staging))
        .withColumn("load_date", utc_date(F.col("ingested_at")))
        .groupBy("load_date", "shape")
        .agg(F.count("*").alias("payloads"))
    )
    field_names = F.col("shape.field_name")
    deduplicated_fields = F.filter(
        "shape",
        lambda field, index: F.array_position(
            F.reverse(field_names), field["field_name"]
        )
        == F.array_size(field_names) - index,
    )
    missing_fields = F.transform(
        F.array_except(F.lit(list(PAYLOAD_FIELDS)), field_names),
        lambda name: _typed(name, F.lit("missing")),
    )
    return (
        schema_counts.select(
            "load_date",
            "payloads",
            F.inline(F.concat(deduplicated_fields, missing_fields)),
        )
        .withColumn("is_expected", F.col("field_name").isin(*PAYLOAD_FIELDS))
        .groupBy("load_date", "field_name", "json_type", "is_expected")
        .agg(F.sum("payloads").alias("payloads"))
    )


def _typed(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field_name"), json_type.alias("json_type"))
