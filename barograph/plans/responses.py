"""Parse and validate weather API responses and flatten them into readings.

Live and history responses are first normalized to a common *call* schema with these columns:

- ``feed``, ``request_id``, ``city_name``, ``days_back``, ``fetched_at``: request metadata;
- ``latitude`` and ``longitude``: coordinates from the registry, not the API's grid point;
- ``utc_offset_seconds``: local time minus UTC, if present in the body;
- ``http_status``, and the failure ``reason``, which is null on success;
- ``entries``: parsed times and measures, with mistyped values as null, or null if the call failed;
- ``received``: the same entries, with each value as the raw JSON returned by the API;
- ``published``: the number of leading entries that are readings. The rest are forecasts.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.clock import HOUR, floor_timestamp, utc_date
from barograph.functions.json_values import (
    JSON_READERS,
    STRICT_JSON_OPTIONS,
    parse_json_array,
    json_source,
    json_string,
)
from barograph.functions.numeric import clamp
from barograph.operators.documents import (
    repartition_documents,
    with_columns_once,
    with_json_object,
)
from barograph.operators.salting import join_dimension
from barograph.plans.requests import (
    DEFAULT_DAYS_BACK,
    HISTORY,
    LIVE,
    is_retryable,
    build_requests_for_calls,
)
from barograph.schemas import MEASURES

_FIELDS = {"time": "string", **MEASURES}


def validate_live_responses(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Validate current weather responses. Each valid response contains a single reading."""
    normalized = responses.withColumn("days_back", F.lit(None).cast("int"))
    parsed = _parse(normalized, registry, "current", "string")
    section, texts = F.col("section"), F.col("texts")
    values = [
        JSON_READERS[dtype](section[name]).alias(name)
        for name, dtype in _FIELDS.items()
    ]
    raw_values = [
        json_source(texts[name], json_string(section[name])).alias(name)
        for name in _FIELDS
    ]
    entries = F.array(F.struct(*values)), F.array(F.struct(*raw_values))
    return _build_calls(parsed, LIVE, _failure_reason(), *entries, F.lit(1))


def validate_history_responses(
    responses: DataFrame, registry: DataFrame, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Validate historical weather responses. ``days_back`` is the default where that column is null."""
    normalized = responses.withColumn(
        "days_back", F.coalesce("days_back", F.lit(days_back))
    )
    section = F.col("section")
    string_arrays = {
        name: parse_json_array(section[name], "string") for name in _FIELDS
    }
    parsed = with_columns_once(
        _parse(normalized, registry, "hourly", "array<string>"), string_arrays
    )
    hour_count = F.array_size("time")
    has_invalid_array = reduce(
        or_, [F.isnull(name) | (F.array_size(name) < hour_count) for name in _FIELDS]
    )
    past_hours = F.least(hour_count, F.col("days_back").cast("bigint") * 24).cast("int")
    values = [
        parse_json_array(section[name], dtype).alias(name)
        for name, dtype in MEASURES.items()
    ]
    raw_values = [
        F.zip_with(F.col("texts")[name], name, json_source).alias(name)
        for name in _FIELDS
    ]
    entries = F.arrays_zip("time", *values), F.arrays_zip(*raw_values)
    reason = _failure_reason().when(has_invalid_array, "bad_array")
    return _build_calls(parsed, HISTORY, reason, *entries, past_hours)


def readings(calls: DataFrame) -> DataFrame:
    """Return one flat, uncleaned reading per published entry, with its ``position`` in the response."""
    return _explode_entries(calls, F.slice("entries", 1, F.col("published")))


def extract_raw_readings(calls: DataFrame) -> DataFrame:
    """Return the same rows as :func:`readings`, with the time and measures as raw JSON."""
    return _explode_entries(calls, F.slice("received", 1, F.col("published")))


def extract_forecasts(calls: DataFrame) -> DataFrame:
    """Return the forecast entries after the readings, with ``position`` relative to the first one."""
    return _explode_entries(
        calls, F.slice("entries", F.col("published") + 1, F.array_size("entries"))
    )


def failures(calls: DataFrame) -> DataFrame:
    """Return the failed calls, each with the first matching failure reason."""
    return calls.filter(F.isnotnull("reason")).select(
        "feed", "request_id", "city_name", "reason"
    )


def build_retry_requests(
    calls: DataFrame, registry: DataFrame, today: date | None = None
) -> DataFrame:
    """Build a retry request for each city and feed with an unresolved, retryable failure.

    A later call that succeeds or gets a non-retryable HTTP error resolves a failure, but a history
    call must also go back at least as far. The retry goes back from ``today`` to the earliest
    unresolved day. ``today`` defaults to the UTC date of the latest call for that city and feed.
    """
    reason = F.col("reason")
    sort_key = F.struct("fetched_at", "request_id")
    is_terminal = F.isnull(reason) | (
        (reason == "http_error") & ~is_retryable(F.col("http_status"))
    )
    fetch_day = F.unix_date(utc_date(F.col("fetched_at"))).cast("bigint")
    coverage_window = Window.partitionBy("feed", "city_name").orderBy("first_day")
    last_day = F.max("last_day") if today is None else F.unix_date(F.lit(today))
    is_unresolved = F.isnotnull("failed") & F.ifnull(
        F.col("failed") > F.col("closed"), F.lit(True)
    )
    days_back = last_day - F.min(F.when(is_unresolved, F.col("first_day")))
    retry_candidates = (
        calls.filter(~reason.eqNullSafe("bad_days_back"))
        .groupBy(
            "feed", "city_name", (fetch_day - F.col("days_back")).alias("first_day")
        )
        .agg(
            F.max(F.when(~is_terminal, sort_key)).alias("failed"),
            F.max(F.when(is_terminal, sort_key)).alias("closed"),
            F.max(fetch_day).alias("last_day"),
        )
        .withColumn("closed", F.max("closed").over(coverage_window))
        .groupBy("feed", "city_name")
        .agg(
            F.bool_or(is_unresolved).alias("is_open"),
            clamp(days_back, 0, 2**31 - 1).cast("int").alias("days_back"),
        )
    )
    return build_requests_for_calls(retry_candidates.filter("is_open"), registry)


def compute_publish_metrics(calls: DataFrame) -> DataFrame:
    """Count calls, failures and published readings per feed and city, with a total per feed."""
    return (
        calls.groupingSets([["feed", "city_name"], ["feed"]], "feed", "city_name")
        .agg(
            (F.grouping("city_name") == 1).alias("is_total"),
            F.count("*").alias("responses"),
            F.count("reason").alias("failed"),
            F.sum("published").alias("published"),
        )
        .select("feed", "is_total", "city_name", "responses", "failed", "published")
    )


def compute_service_availability(calls: DataFrame) -> DataFrame:
    """Count failures by type, and cities with no successful call, per feed and UTC hour.

    Calls with an unknown city or a negative ``days_back`` are caller errors and are excluded.
    """
    reason = F.ifnull("reason", F.lit(""))
    counts = {
        "calls": F.count("*"),
        "timeouts": F.count_if(reason == "no_response"),
        "http_errors": F.count_if(reason == "http_error"),
        "bad_bodies": F.count_if(reason.isin("bad_json", "missing_field", "bad_array")),
    }
    return (
        calls.filter(~reason.isin("unknown_city", "bad_days_back"))
        .groupBy(
            "feed",
            floor_timestamp(F.col("fetched_at"), HOUR).alias("utc_hour"),
            "city_name",
        )
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.bool_and(reason != "").alias("was_missed"),
        )
        .groupBy("feed", "utc_hour")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.count("*").alias("cities"),
            F.count_if("was_missed").alias("missed_cities"),
        )
    )


def _parse(
    responses: DataFrame, registry: DataFrame, section: str, text_type: str
) -> DataFrame:
    """Parse a section's fields as variants, which distinguish a JSON null from a missing key.

    A variant does not preserve the decimal point in 3.0, so ``texts`` holds the raw values.
    Spark parses those only if the query plan uses them.
    """

    def build_section_schema(dtype: str) -> str:
        fields = ", ".join(f"`{name}`: {dtype}" for name in _FIELDS)
        return f"`{section}`: struct<{fields}>"

    registered = registry.withColumn("is_registered", F.lit(True))
    enriched = join_dimension(
        responses, registered, "city_name", ["request_id"], "left"
    )
    body_schema = f"struct<utc_offset_seconds: int, {build_section_schema('variant')}>"
    texts = F.from_json(
        "body", f"struct<{build_section_schema(text_type)}>", STRICT_JSON_OPTIONS
    )
    parsed = with_json_object(
        repartition_documents(enriched), "document", F.col("body"), body_schema
    )
    return parsed.withColumns(
        {"section": F.col("document")[section], "texts": texts[section]}
    )


def _failure_reason() -> Column:
    has_missing_field = reduce(
        or_, [F.col("section")[name].isNull() for name in _FIELDS]
    )
    return (
        F.when(F.isnull("is_registered"), "unknown_city")
        .when(F.col("days_back") < 0, "bad_days_back")
        .when(F.isnull("http_status"), "no_response")
        .when(F.col("http_status") >= 400, "http_error")
        .when(F.isnull("document"), "bad_json")
        .when(has_missing_field, "missing_field")
    )


def _build_calls(
    parsed: DataFrame,
    feed: str,
    reason: Column,
    entries: Column,
    raw_entries: Column,
    published_count: Column,
) -> DataFrame:
    is_valid = F.isnull("reason")
    return parsed.withColumn("reason", reason).select(
        F.lit(feed).alias("feed"),
        "request_id",
        "city_name",
        "days_back",
        "fetched_at",
        "latitude",
        "longitude",
        "document.utc_offset_seconds",
        "http_status",
        "reason",
        F.when(is_valid, entries).alias("entries"),
        F.when(is_valid, raw_entries).alias("received"),
        F.when(is_valid, published_count).otherwise(0).alias("published"),
    )


def _explode_entries(calls: DataFrame, entries: Column) -> DataFrame:
    return calls.select("*", F.posexplode(entries).alias("position", "entry")).select(
        "feed",
        "request_id",
        "position",
        "utc_offset_seconds",
        "city_name",
        "latitude",
        "longitude",
        "fetched_at",
        F.col("entry.time").alias("local_time"),
        *[f"entry.{name}" for name in MEASURES],
    )
