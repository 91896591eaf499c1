"""Parse, validate and deduplicate raw payloads into the hourly fact, and audit dropped rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.clock import parse_instant, parse_local_time
from barograph.functions.codes import CATEGORIES, CodeTable, weather_category
from barograph.functions.json_values import json_string
from barograph.operators.documents import (
    repartition_documents,
    with_columns_once,
    with_json_object,
)
from barograph.operators.ranking import keep_latest
from barograph.operators.salting import SaltedGroups, join_dimension
from barograph.schemas import HOURLY_FACT, MEASURES, MESSAGE_KEY, RECENCY_COLUMNS
from barograph.session import materialize

# Maps each API measure to its fact table column.
FACT_COLUMNS = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "precipitation": "precipitation_mm",
    "weather_code": "weather_code",
    "wind_speed_10m": "wind_speed_kmh",
}

# Missing precipitation or wind speed is treated as zero. Humidity has no natural default.
ZERO_FILLS = {"precipitation_mm": 0.0, "wind_speed_kmh": 0.0}

READING_KEY = ["city_name", "reading_time"]

# The two timestamp fields don't need variant: non-string JSON values fail timestamp parsing anyway.
_PAYLOAD_SCHEMA = (
    "struct<city_name: variant, fetched_at: string, `time`: string, {}>".format(
        ", ".join(f"{name}: {data_type}" for name, data_type in MEASURES.items())
    )
)


def parse_readings(df: DataFrame) -> DataFrame:
    """Replace ``raw_payload`` with typed columns. Missing or unparseable fields become null."""
    payload = F.col("payload")
    key_columns = {
        "city_name": json_string(payload["city_name"]),
        "reading_time": parse_local_time(payload["time"]),
    }
    value_columns = {
        "fetched_at": parse_instant(payload["fetched_at"]),
        **{column: payload[measure] for measure, column in FACT_COLUMNS.items()},
    }
    documents = repartition_documents(df).drop("city_name")
    parsed = with_json_object(
        documents, "payload", F.col("raw_payload"), _PAYLOAD_SCHEMA
    )
    return (
        with_columns_once(parsed, key_columns)
        .withColumns(value_columns)
        .drop("payload", "raw_payload")
    )


def parse_valid_readings(df: DataFrame) -> DataFrame:
    """Return parsed readings with a city, time and temperature. Values are not range-checked."""
    return parse_readings(df).filter(_rejection_reason().isNull())


def build_fact_candidates(
    df: DataFrame,
    cities: DataFrame,
    fill_values: Mapping[str, float] = ZERO_FILLS,
    categories: CodeTable = CATEGORIES,
) -> DataFrame:
    """Return valid readings for known cities in the hourly fact schema, including duplicates.

    The join key comes from the payload. The input ``city_name`` is only used to detect hot keys.
    """
    valid = parse_valid_readings(df)
    city_lookup = cities.select("city_id", "city_name")
    likely_keys = df.select("city_name")
    matched = join_dimension(
        valid, city_lookup, "city_name", MESSAGE_KEY, likely_keys=likely_keys
    )
    return to_fact_rows(matched, fill_values, categories)


def to_fact_rows(
    readings: DataFrame,
    fill_values: Mapping[str, float] = ZERO_FILLS,
    categories: CodeTable = CATEGORIES,
) -> DataFrame:
    """Convert valid readings with a ``city_id`` to fact rows: fill nulls and add the category."""
    return (
        readings.fillna(dict(fill_values))
        .withColumn(
            "weather_category", weather_category(F.col("weather_code"), categories)
        )
        .select(*HOURLY_FACT.columns)
    )


def deduplicate_readings(candidates: DataFrame) -> DataFrame:
    """Keep the latest row per city and time, ordered by fetch time and then topic position."""
    return keep_latest(candidates, HOURLY_FACT.key, RECENCY_COLUMNS)


def build_hourly_fact(staging: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the hourly fact table from staging for a full refresh.

    Invalid rows are dropped first so they never supersede valid ones. City names are resolved to
    ids before deduplication, so the single shuffle excludes both names and unknown cities.
    """
    return deduplicate_readings(build_fact_candidates(staging, cities))


def find_dropped_readings(staging: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the reason for each dropped staging row and, for duplicates, the retained row's id."""
    parsed = materialize(
        parse_readings(staging).select(
            "id", *READING_KEY, *RECENCY_COLUMNS, _rejection_reason().alias("reason")
        )
    )
    invalid = parsed.filter(F.isnotnull("reason")).select("id", "reason")
    valid_groups = SaltedGroups(parsed.filter(F.isnull("reason")), READING_KEY, ["id"])

    latest_id = F.max_by("id", F.struct(*RECENCY_COLUMNS, "id"))
    duplicate_or_unknown_keys = join_dimension(
        valid_groups.agg(latest_id.alias("winner"), F.count("*").alias("copies")),
        cities.select("city_name", "city_id"),
        key="city_name",
        identity=["reading_time"],
        how="left",
        likely_keys=parsed.select("city_name"),
    ).filter((F.col("copies") > 1) | F.isnull("city_id"))
    is_duplicate = F.col("id") != F.col("winner")
    return (
        valid_groups.join(duplicate_or_unknown_keys)
        .filter(is_duplicate | F.isnull("city_id"))
        .select(
            "id",
            F.when(is_duplicate, "duplicate").otherwise("unknown_city").alias("reason"),
            F.when(is_duplicate, F.col("winner")).alias("kept_id"),
        )
        .unionByName(invalid, allowMissingColumns=True)
    )


def count_rows_by_stage(staging: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the rows remaining after each refresh stage in a single scan of staging."""
    is_valid = F.isnotnull("city_name")
    is_known = F.isnotnull("city_id")
    key_if_valid = [
        F.when(_rejection_reason().isNull(), F.col(name)).alias(name)
        for name in READING_KEY
    ]
    city_days = (
        parse_readings(staging)
        .groupBy(*key_if_valid)
        .agg(F.count("*").alias("copies"))
        .groupBy("city_name", F.col("reading_time").cast("date"))
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("readings"))
        .join(cities.select("city_name", "city_id"), "city_name", "left")
    )
    stage_counts = {
        "staged": F.sum("copies"),
        "valid": F.sum(F.when(is_valid, F.col("copies"))),
        "deduplicated": F.sum(F.when(is_valid, F.col("readings"))),
        "hourly": F.sum(F.when(is_known, F.col("readings"))),
        "daily": F.count_if(is_known),
    }
    totals = city_days.agg(
        *[F.zeroifnull(count).alias(name) for name, count in stage_counts.items()]
    )
    return totals.unpivot([], list(stage_counts), "stage", "row_count")


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("city_name"), "no_city")
        .when(F.isnull("reading_time"), "bad_time")
        .when(F.isnull("temperature_c"), "no_temperature")
    )
