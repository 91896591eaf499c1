"""Definitions of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from barograph.functions.clock import utc_date


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives it."""

    column: str
    derive: Callable[[], Column]
    data_type: str = "date"


@dataclass(frozen=True)
class TableDefinition:
    """A table's columns, constraints and storage layout.

    ``key`` is the primary key (unique and non-null), and ``required`` lists the other non-nullable
    columns. Files are sorted by key. With ``key_ranges``, each write is also range-partitioned by
    key, which costs a sampling pass but enables file skipping and early aggregation on read.
    ``buckets`` splits each partition into subdirectories, the smallest unit that a merge rewrites.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    buckets: Partitioning | None = None
    key_ranges: bool = False

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return to_ddl(self.columns)

    @property
    def stored_columns(self) -> dict[str, str]:
        """The table's columns, including the partition column if there is one."""
        if self.partitioning is None:
            return dict(self.columns)
        return {**self.columns, self.partitioning.column: self.partitioning.data_type}

    @property
    def levels(self) -> list[Partitioning]:
        """The directory partitioning levels, outermost first."""
        return [level for level in (self.partitioning, self.buckets) if level]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def partition_by_local_date(partition_col: str, source_col: str) -> Partitioning:
    """Partition by the calendar date of a local (timezone-naive) column."""
    return Partitioning(partition_col, lambda: F.col(source_col).cast("date"))


def partition_by_utc_date(partition_col: str, source_col: str) -> Partitioning:
    """Partition by the UTC date of a timezone-aware timestamp column."""
    return Partitioning(partition_col, lambda: utc_date(F.col(source_col)))


# Blocks of 1,024 consecutive IDs are assigned round-robin to 256 buckets, so a small city dimension
# needs only one directory while a large one spreads across all of them.
CITY_BUCKETS = Partitioning(
    "city_bucket",
    lambda: F.shiftright("city_id", 10).bitwiseAND(255).cast("int"),
    "int",
)

# The five measures as named by the weather service, in request order.
MEASURES = {
    "temperature_2m": "double",
    "relative_humidity_2m": "double",
    "precipitation": "double",
    "weather_code": "int",
    "wind_speed_10m": "double",
}

# The ten fields in a reading's JSON payload.
PAYLOAD_FIELDS = ("city_name", "latitude", "longitude", "fetched_at", "time", *MEASURES)

# Value columns of the hourly fact table.
FACT_VALUES = {
    "temperature_c": "double",
    "humidity_pct": "double",
    "precipitation_mm": "double",
    "wind_speed_kmh": "double",
    "weather_category": "string",
}

_LOCATION_COLUMNS = {"city_name": "string", "latitude": "double", "longitude": "double"}
_RESPONSE_COLUMNS = {
    "fetched_at": "timestamp_ltz",
    "http_status": "int",
    "body": "string",
}

MESSAGE_POSITION = {"kafka_partition": "int", "kafka_offset": "bigint"}
MESSAGE_KEY = tuple(MESSAGE_POSITION)

# Ordering columns for deduplication: the version of a reading that sorts highest is the latest.
RECENCY_COLUMNS = {"fetched_at": "timestamp_ltz", **MESSAGE_POSITION}

CITIES = TableDefinition(
    "dim_city",
    {"city_id": "bigint", **_LOCATION_COLUMNS},
    key=("city_id",),
    required=tuple(_LOCATION_COLUMNS),
)

# A copy of the city dimension keyed by city name, which is also unique.
CITY_NAMES = replace(CITIES, name="dim_city_names", key=("city_name",))

REGISTRY = TableDefinition(
    "city_registry",
    _LOCATION_COLUMNS,
    key=("city_name",),
    required=("latitude", "longitude"),
)

CITY_ADDITIONS = TableDefinition(
    "city_additions", {"entry_no": "bigint", **_LOCATION_COLUMNS}, key=("entry_no",)
)

CURRENT_RESPONSES = TableDefinition(
    "current_responses",
    {"request_id": "bigint", "city_name": "string", **_RESPONSE_COLUMNS},
    key=("request_id",),
)

HISTORY_RESPONSES = TableDefinition(
    "history_responses",
    {
        "request_id": "bigint",
        "city_name": "string",
        "days_back": "int",
        **_RESPONSE_COLUMNS,
    },
    key=("request_id",),
)

LANDED_RESPONSES = TableDefinition(
    "responses",
    {
        "feed": "string",
        **HISTORY_RESPONSES.columns,
        "attempts": "int",
        "error": "string",
    },
    key=("request_id",),
)

CALL_LOG = TableDefinition(
    "call_log",
    {
        "feed": "string",
        "request_id": "bigint",
        "city_name": "string",
        "days_back": "int",
        "fetched_at": "timestamp_ltz",
        "http_status": "int",
        "reason": "string",
        "published": "int",
        "logged_at": "timestamp_ltz",
    },
    partitioning=partition_by_utc_date("log_date", "logged_at"),
)

READINGS = TableDefinition(
    "weather_readings",
    {**_LOCATION_COLUMNS, "fetched_at": "string", "local_time": "string", **MEASURES},
)

REJECTED_READINGS = TableDefinition(
    "refused_readings", {**READINGS.columns, "outcome": "string"}
)

SERVICE_RECORDINGS = TableDefinition(
    "service_recordings",
    {
        "recording_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "measures_param": "string",
        "past_days": "int",
        "attempt": "int",
        "elapsed_ms": "int",
        "http_status": "int",
        "body": "string",
    },
    key=("recording_id",),
)

TOPIC = TableDefinition(
    "weather_topic",
    {
        "msg_key": "binary",
        "msg_value": "binary",
        "topic": "string",
        **MESSAGE_POSITION,
        "published_at": "timestamp_ltz",
    },
)

STAGING = TableDefinition(
    "weather_raw",
    {
        "id": "bigint",
        "city_name": "string",
        "raw_payload": "string",
        **MESSAGE_POSITION,
        "ingested_at": "timestamp_ltz",
    },
    key=MESSAGE_KEY,
    required=("id", "city_name", "raw_payload", "ingested_at"),
    partitioning=partition_by_utc_date("load_date", "ingested_at"),
    key_ranges=True,
)

STAGING_ARCHIVE = replace(STAGING, name="weather_raw_archive")

QUARANTINE = TableDefinition(
    "weather_quarantine",
    {
        **MESSAGE_POSITION,
        "reason": "string",
        "deliveries": "bigint",
        "msg_key": "binary",
        "msg_value": "binary",
        "published_at": "timestamp_ltz",
    },
    key=MESSAGE_KEY,
    required=("reason",),
)

SKETCHES = TableDefinition(
    "reading_sketches",
    {"load_date": "date", "staged": "bigint", "sketch": "binary"},
    key=("load_date",),
    partitioning=partition_by_local_date("load_date", "load_date"),
)

HOURLY_HISTORY = TableDefinition(
    "hourly_facts",
    {"city_id": "bigint", "reading_time": "timestamp_ntz", **FACT_VALUES},
    key=("city_id", "reading_time"),
    required=(
        "temperature_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "weather_category",
    ),
)

# The stored fact table includes the recency columns, so a later load can tell whether an incoming
# record is newer without re-reading staging.
HOURLY_FACT = replace(
    HOURLY_HISTORY,
    name="fact_weather_hourly",
    columns={**HOURLY_HISTORY.columns, **RECENCY_COLUMNS},
    partitioning=partition_by_local_date("reading_date", "reading_time"),
    buckets=CITY_BUCKETS,
    key_ranges=True,
)

DAILY_FACT = TableDefinition(
    "fact_weather_daily",
    {
        "city_id": "bigint",
        "reading_date": "date",
        "min_temperature_c": "double",
        "max_temperature_c": "double",
        "avg_temperature_c": "double",
        "total_precipitation_mm": "double",
        "avg_wind_speed_kmh": "double",
        "dominant_weather_category": "string",
    },
    key=("city_id", "reading_date"),
    partitioning=partition_by_local_date("reading_date", "reading_date"),
    buckets=CITY_BUCKETS,
)
