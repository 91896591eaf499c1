"""Approximate aggregations using sketches built during the scan to avoid shuffling rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.clock import utc_date
from barograph.functions.json_values import json_string
from barograph.operators.documents import repartition_documents, with_json_object
from barograph.operators.ranking import ensure_total_row

# 2**15 registers give a standard error of 0.6% in at most 32 KB per sketch.
_HLL_REGISTER_BITS = 15

# Sketches are merged in this many groups first, so that no task gets one from every input split.
_MERGE_GROUPS = 256


def estimate_temperature_quantiles(
    hourly: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per date and overall (null date).

    Each estimate is an observed temperature with a relative rank error of at most ``rank_error``.
    """
    quantiles = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
    accuracy = math.ceil(1 / rank_error)
    estimates = F.percentile_approx("temperature_c", list(quantiles.values()), accuracy)
    rolled_up = (
        hourly.withColumn("reading_date", F.col("reading_time").cast("date"))
        .rollup("reading_date")
        .agg(
            F.count("*").alias("readings"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
    return ensure_total_row(rolled_up, "reading_date", ["readings"])


def build_reading_sketches(staging: DataFrame) -> DataFrame:
    """Count rows and build a HyperLogLog sketch of raw (city, time) keys per load date."""
    city = json_string(F.col("payload.city_name"))
    time = json_string(F.col("payload.time"))
    key_hash = F.when(city.isNotNull() & time.isNotNull(), F.xxhash64(city, time))
    payload_schema = "struct<city_name: variant, `time`: variant>"
    return (
        with_json_object(
            repartition_documents(staging),
            "payload",
            F.col("raw_payload"),
            payload_schema,
        )
        .select(
            utc_date(F.col("ingested_at")).alias("load_date"),
            key_hash.alias("identity"),
        )
        .groupBy("load_date")
        .agg(
            F.count("*").alias("staged"),
            F.hll_sketch_agg("identity", _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_readings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readings per load date and cumulatively. The window has one sketch per date."""
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "load_date",
        "staged",
        F.hll_sketch_estimate("sketch").alias("distinct_readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )


def find_frequent_cities(staging: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every city name with more than ``min_share`` of the rows, and none below half of that.

    A frequent-items sketch that tracks ``k`` names has an error of at most ``3.5 / k`` of the rows.
    It is sized to keep that within a quarter of ``min_share``, with the cutoff halfway between the
    two bounds.
    """
    max_items_tracked = math.ceil(14 / min_share)
    partial_sketches = staging.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(city_name, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count("*").alias("count"),
    )
    # Spark can't combine zero sketches. Group by a constant so that empty input yields no groups.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("count").alias("total_rows"),
    )
    frequent_items = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    )
    return merged.select(
        F.inline(frequent_items).alias("city_name", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * min_share))
