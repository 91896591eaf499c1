"""Serialize and deserialize readings as Kafka messages with a city key and a UTF-8 JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.json_values import json_string
from barograph.functions.text import utf8_text
from barograph.operators.documents import with_json_object
from barograph.schemas import MEASURES, MESSAGE_KEY, PAYLOAD_FIELDS, READINGS

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_COLUMN_TO_FIELD = dict(zip(READINGS.columns, PAYLOAD_FIELDS, strict=True))


def message_key(city_name: Column) -> Column:
    """Return the key that routes a city's messages to one partition, or null for an empty name."""
    return F.nullif(city_name, F.lit("")).cast("binary")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each flat reading as a message, including null fields.

    ``fetched_at`` may be a string or a timestamp.
    """
    fields = [F.col(column).alias(field) for column, field in _COLUMN_TO_FIELD.items()]
    return _build_messages(readings, F.to_json(F.struct(*fields), _JSON_OPTIONS))


def encode_raw_readings(readings: DataFrame) -> DataFrame:
    """Like :func:`encode_readings`, but the time and measures are already JSON-encoded."""
    raw_json_columns = ["local_time", *MEASURES]
    metadata = F.struct(
        *[column for column in READINGS.columns if column not in raw_json_columns]
    )
    parts = [F.rtrim(F.to_json(metadata, _JSON_OPTIONS), F.lit("}"))]
    for column in raw_json_columns:
        parts += [F.lit(f',"{_COLUMN_TO_FIELD[column]}":'), F.col(column)]
    return _build_messages(readings, F.concat(*parts, F.lit("}")))


def _build_messages(readings: DataFrame, payload: Column) -> DataFrame:
    key = message_key(F.col("city_name"))
    return readings.select(
        key.alias("msg_key"), payload.cast("binary").alias("msg_value")
    )


def with_flat_reading(df: DataFrame, payload: Column) -> DataFrame:
    """Add the ten flat reading columns from a JSON payload. Type mismatches become null."""
    fields, columns = [], {}
    for column, field in _COLUMN_TO_FIELD.items():
        data_type = READINGS.columns[column]
        value = F.col("payload")[field]
        fields.append(f"`{field}`: {'variant' if data_type == 'string' else data_type}")
        columns[column] = json_string(value) if data_type == "string" else value
    parsed = with_json_object(df, "payload", payload, f"struct<{', '.join(fields)}>")
    return parsed.withColumns(columns).drop("payload")


def decode_readings(deliveries: DataFrame) -> DataFrame:
    """Deserialize each delivery into its string key, field count and flat reading."""
    payload = utf8_text(F.col("msg_value"))
    return with_flat_reading(deliveries, payload).select(
        *MESSAGE_KEY,
        utf8_text(F.col("msg_key")).alias("msg_key"),
        F.array_size(F.json_object_keys(payload)).alias("field_count"),
        *READINGS.columns,
    )


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Return one row per partition and offset, with a ``deliveries`` count.

    Assumes that all deliveries of a message are identical.
    """
    value_columns = [
        F.first(name).alias(name)
        for name in deliveries.columns
        if name not in MESSAGE_KEY
    ]
    return deliveries.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("deliveries"), *value_columns
    )


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Add ``raw_payload``, ``city_name`` and a rejection ``reason`` (null for loadable messages).

    The city comes from the message value. The key is only used for routing and is not trusted.
    """
    decoded = messages.withColumn("raw_payload", utf8_text(F.col("msg_value")))
    reason = (
        F.when(F.isnull("msg_value"), "null_value")
        .when(F.isnull("raw_payload"), "bad_utf8")
        .when(F.isnull("payload"), "bad_json")
        .when(F.isnull("city_name"), "no_city")
    )
    return (
        with_json_object(
            decoded, "payload", F.col("raw_payload"), "struct<city_name: variant>"
        )
        .withColumn("city_name", json_string(F.col("payload.city_name")))
        .withColumn("reason", reason)
        .drop("payload")
    )
