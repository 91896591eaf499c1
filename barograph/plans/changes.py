"""Change detection between newly cleaned readings and the stored hourly fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.schemas import FACT_VALUES, HOURLY_FACT

_KEY = list(HOURLY_FACT.key)


def classify_merge_outcomes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming key by merge outcome: 'inserted', 'unchanged' or 'updated'."""
    return _compare(stored, incoming, "right").select(*_KEY, "outcome")


def reconcile(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count removed, added, unchanged and updated rows per city from ``stored`` to ``rebuilt``."""
    outcome = F.col("outcome")
    temperature_diff = F.abs(
        F.col("incoming.temperature_c") - F.col("stored.temperature_c")
    )
    return (
        _compare(stored, rebuilt, "full")
        .groupBy("city_id")
        .agg(
            F.count_if(outcome == "kept").alias("only_stored"),
            F.count_if(outcome == "inserted").alias("only_rebuilt"),
            F.count_if(outcome == "unchanged").alias("same"),
            F.count_if(outcome == "updated").alias("changed"),
            F.max(temperature_diff).alias("max_temperature_shift_c"),
        )
    )


def _compare(stored: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
    """Join on the fact key and add ``outcome``. Struct comparison is null-safe for each field."""
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("incoming"), "kept")
        .when(F.col("stored") == F.col("incoming"), "unchanged")
        .otherwise("updated")
    )
    values = F.struct(*FACT_VALUES)
    return (
        stored.select(*_KEY, values.alias("stored"))
        .join(incoming.select(*_KEY, values.alias("incoming")), _KEY, how)
        .withColumn("outcome", outcome)
    )
