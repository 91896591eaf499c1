"""Arrival metrics for staged readings: ingest latency, freshness, late data and revisions.

Staging may be heavily skewed by city, load hour or reading key, so all order-dependent
computations use ``OrderedGroups``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    floor_timestamp,
    parse_instant,
    ntz_to_micros,
)
from barograph.functions.numeric import floor_div
from barograph.operators.documents import repartition_documents, with_json_object
from barograph.operators.ordered import OrderedGroups
from barograph.operators.salting import SaltedGroups, join_dimension
from barograph.plans.cleaning import READING_KEY, parse_valid_readings
from barograph.schemas import RECENCY_COLUMNS
from barograph.session import materialize


def compute_ingest_latency(staging: DataFrame) -> DataFrame:
    """Compute exact percentiles of fetch-to-staging latency per UTC load hour."""
    ingested_at = F.col("ingested_at")
    fetched_at = parse_instant(F.col("payload.fetched_at"))
    payload_schema = "struct<fetched_at: string>"
    histogram = (
        with_json_object(
            repartition_documents(staging),
            "payload",
            F.col("raw_payload"),
            payload_schema,
        )
        .groupBy(
            floor_timestamp(ingested_at, HOUR).alias("load_hour"),
            (F.unix_micros(ingested_at) - F.unix_micros(fetched_at)).alias("latency"),
        )
        .agg(F.count("*").alias("count"))
    )
    latency_count = F.when(F.isnotnull("latency"), F.col("count")).otherwise(0)
    ordered_groups = OrderedGroups.sorted_by(histogram, ["load_hour"], ["latency"])
    hourly_totals = ordered_groups.rows.groupBy("load_hour").agg(
        F.sum("count").alias("staged"), F.sum(latency_count).alias("timed")
    )

    def percentile(percent: int) -> Column:
        """Return the highest latency with fewer than ``percent`` percent of rows below it."""
        return F.max(
            F.when(F.col("below") * 100 < F.col("timed") * percent, F.col("latency"))
        )

    ranked = ordered_groups.total_before("below", latency_count).rows
    load_hours = ordered_groups.rows.select("load_hour")
    return (
        join_dimension(
            ranked, hourly_totals, "load_hour", ["latency"], likely_keys=load_hours
        )
        .groupBy("load_hour", "staged", "timed")
        .agg(
            percentile(50).alias("p50_micros"),
            percentile(95).alias("p95_micros"),
            F.max("latency").alias("max_micros"),
        )
    )


def find_stale_cities(
    staging: DataFrame, cities: DataFrame, hours: int = 2, as_of: datetime | None = None
) -> DataFrame:
    """Return cities with no rows staged in the ``hours`` before ``as_of``.

    ``as_of`` defaults to the latest ingest time, which suits an export. For a live warehouse, pass
    the current time; otherwise an outage of all feeds would go undetected.
    """
    if as_of is not None:
        staging = staging.filter(F.col("ingested_at") <= F.lit(as_of))
    reference_time = (
        staging.agg(F.max("ingested_at")).scalar() if as_of is None else F.lit(as_of)
    )
    hours_since_load = floor_div(
        F.unix_micros(reference_time) - F.unix_micros("last_ingested_at"), HOUR
    )
    last_loads = staging.groupBy("city_name").agg(
        F.max("ingested_at").alias("last_ingested_at")
    )
    return (
        cities.join(last_loads, "city_name", "left")
        .select(
            "city_id",
            "city_name",
            "last_ingested_at",
            hours_since_load.alias("hours_silent"),
        )
        .filter(F.isnull("hours_silent") | (F.col("hours_silent") >= hours))
    )


def summarize_late_arrivals(staging: DataFrame) -> DataFrame:
    """Count out-of-order readings per city and report their maximum event-time lateness."""
    event_micros = ntz_to_micros(F.col("reading_time")).alias("clock")
    arrivals = materialize(
        parse_valid_readings(staging).select(
            "city_name", "ingested_at", "id", event_micros
        )
    )
    lateness = F.greatest(F.col("newest") - F.col("clock"), F.lit(0))
    return (
        OrderedGroups.sorted_by(arrivals, ["city_name"], ["ingested_at", "id"])
        .max_before("newest", F.col("clock"))
        .rows.groupBy("city_name")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(lateness > 0).alias("late_readings"),
            F.count_if(lateness > DAY).alias("over_one_day"),
            floor_div(F.max(lateness), SECOND).alias("max_late_seconds"),
        )
    )


def build_revision_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each reading whose temperature was revised.

    Consecutive records with the same temperature form one version. Reverting to an earlier value
    starts a new version.
    """
    temperature = F.col("temperature_c")
    readings = materialize(
        parse_valid_readings(staging).select(
            *READING_KEY, *RECENCY_COLUMNS, "id", temperature
        )
    )
    salted_groups = SaltedGroups(readings, READING_KEY, ["id"])
    was_revised = (F.min(temperature) < F.max(temperature)).alias("was_revised")
    revised = salted_groups.join(salted_groups.agg(was_revised).filter("was_revised"))

    starts_version = ~temperature.eqNullSafe(F.col("previous_c"))
    versioned = (
        OrderedGroups.sorted_by(revised, READING_KEY, [*RECENCY_COLUMNS, "id"])
        .previous("previous_c", temperature)
        .total_before("opened", starts_version.cast("int"))
        .rows.withColumn(
            "own_version", (F.col("opened") + starts_version.cast("int")).cast("int")
        )
    )

    # The row that starts a version also closes the previous one, so explode it into both groups.
    row_version = F.col("own_version")
    version = F.col("version_no")
    affected_versions = F.when(
        starts_version & (row_version > 1), F.array(row_version, row_version - 1)
    ).otherwise(F.array(row_version))
    return (
        versioned.withColumn("version_no", F.explode(affected_versions))
        .groupBy(*READING_KEY, "version_no")
        .agg(
            F.min(F.when(row_version == version, temperature)).alias("temperature_c"),
            F.count_if(row_version == version).alias("copies"),
            F.min(
                F.when((row_version == version) & starts_version, F.col("fetched_at"))
            ).alias("valid_from"),
            F.min(F.when(row_version > version, F.col("fetched_at"))).alias("valid_to"),
            F.bool_and(row_version == version).alias("is_current"),
        )
    )
