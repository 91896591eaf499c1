"""Builders for small test tables. All cities, readings and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barograph import schemas
from barograph.schemas import TableDefinition

NOON = datetime(2026, 1, 5, 12, tzinfo=UTC)

CITIES = [(1, "Alder", 50.0, 8.0), (2, "Birch", 51.0, 0.0), (4, "Cedar", 35.0, 139.0)]

ABSENT = object()

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

Columns = TableDefinition | Mapping[str, str]


def make_arrow_table(columns: Columns, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the given columns from row tuples."""
    columns = columns.columns if isinstance(columns, TableDefinition) else columns
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with the given columns from row tuples."""
    schema = (
        columns.schema
        if isinstance(columns, TableDefinition)
        else schemas.to_ddl(columns)
    )
    return spark.createDataFrame(make_arrow_table(columns, rows), schema)


def write_table(
    directory: Path, definition: TableDefinition, rows: Iterable[Sequence]
) -> None:
    """Write a table as Parquet in the layout that the built-in queries expect."""
    pq.write_table(
        make_arrow_table(definition, rows), directory / f"{definition.name}.parquet"
    )


def parse_local_time(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock time."""
    return datetime.fromisoformat(text)


def make_measures(
    time: object = "2026-01-05T12:00", temperature: object = 5.0, **other
) -> dict:
    """Build a timestamp and five measures in the weather API's format. ``ABSENT`` omits a field."""
    fields = {
        "time": time,
        "temperature_2m": temperature,
        "relative_humidity_2m": 80,
        "precipitation": 0.0,
        "weather_code": 0,
        "wind_speed_10m": 10.0,
        **other,
    }
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_payload(city: object = "Alder", *values: object, **other: object) -> str:
    """Build the JSON payload for a reading; see :func:`make_measures`."""
    fields = {"city_name": city, "fetched_at": NOON.isoformat(), **other}
    return json.dumps(make_measures(*values, **fields))


def make_delivery(
    offset: int, value: str | bytes | None, partition: int = 0, minute: float = 0
) -> tuple:
    """Build a topic row published ``minute`` minutes after ``NOON``."""
    raw_value = value.encode() if isinstance(value, str) else value
    return (
        b"key",
        raw_value,
        "weather_raw",
        partition,
        offset,
        NOON + timedelta(minutes=minute),
    )


def staged(staging_id: int, payload: str, day: int = 0) -> tuple:
    """Build a staging row whose offset equals its id, ingested ``day`` days after ``NOON``."""
    return staging_id, "as loaded", payload, 0, staging_id, NOON + timedelta(days=day)


def make_fact_row(
    city_id: int, time: str | datetime, temperature: float = 5.0, **other: object
) -> tuple:
    """Build an hourly history row."""
    values = {"humidity": 80.0, "rain": 0.0, "wind": 10.0, "category": "Clear", **other}
    return (
        city_id,
        parse_local_time(time) if isinstance(time, str) else time,
        temperature,
        *values.values(),
    )
