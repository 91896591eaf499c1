"""Build requests for the weather API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.schemas import MEASURES

LIVE = "live"
HISTORY = "history"

DEFAULT_DAYS_BACK = 10
LIVE_TIMEOUT_SECONDS = 15
HISTORY_TIMEOUT_SECONDS = 30

# The API includes at least one forecast day in every history response.
FORECAST_DAYS = 1


def is_retryable(status: int | Column) -> bool | Column:
    """Return whether an HTTP status is retryable: rate limiting (429) or a server error."""
    return (status == 429) | (status >= 500)


def build_request_table(
    registry: DataFrame,
    days_back: int = DEFAULT_DAYS_BACK,
    feeds: tuple[str, ...] = (LIVE, HISTORY),
) -> DataFrame:
    """Build one request per registered city and feed."""
    if days_back < 0:
        raise ValueError(f"days_back must not be negative: {days_back}")
    calls = registry.withColumn("feed", F.explode(F.lit(list(feeds))))
    return _to_requests(calls.withColumn("days_back", F.lit(days_back)))


def build_requests_for_calls(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Build requests from rows of ``city_name``, ``feed`` and ``days_back``.

    Cities missing from the registry are dropped because they have no coordinates.
    """
    return _to_requests(
        calls.select("city_name", "feed", "days_back").join(registry, "city_name")
    )


def _to_requests(calls: DataFrame) -> DataFrame:
    is_history = F.col("feed") == HISTORY
    timeout = F.when(is_history, HISTORY_TIMEOUT_SECONDS).otherwise(
        LIVE_TIMEOUT_SECONDS
    )
    return calls.select(
        "city_name",
        "feed",
        "latitude",
        "longitude",
        F.lit("auto").alias("timezone"),
        F.when(is_history, "hourly").otherwise("current").alias("measures_param"),
        F.lit(",".join(MEASURES)).alias("measures"),
        F.when(is_history, F.col("days_back")).alias("past_days"),
        F.when(is_history, FORECAST_DAYS).alias("forecast_days"),
        timeout.alias("timeout_seconds"),
    )
