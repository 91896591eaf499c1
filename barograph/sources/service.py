"""Weather service client that sends requests from Spark executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.plans.requests import is_retryable
from barograph.session import register_pickle_by_value

# Takes query parameters and a timeout in seconds. Returns the status and body, or raises OSError.
Transport = Callable[[Mapping[str, str], float], tuple[int, str]]

# The public weather service whose request and response format the feeds follow.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

# Historical response bodies can reach 100 KB, so they are returned to Spark in small batches.
_RESPONSES_PER_BATCH = 200

_RESPONSE_COLUMNS = {
    "feed": ("string", pa.string()),
    "city_name": ("string", pa.string()),
    "days_back": ("int", pa.int32()),
    "fetched_at": ("timestamp_ltz", pa.timestamp("us", "UTC")),
    "http_status": ("int", pa.int32()),
    "body": ("string", pa.string()),
    "attempts": ("int", pa.int32()),
    "error": ("string", pa.string()),
}


class Service(Protocol):
    """Interface for fetching responses to a DataFrame of requests."""

    calls_per_landing: int

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per request with its final response."""


@dataclass(frozen=True)
class HttpTransport:
    """A transport that sends GET requests to the service's forecast endpoint."""

    url: str = FORECAST_URL

    def __call__(
        self, parameters: Mapping[str, str], timeout: float
    ) -> tuple[int, str]:
        request_url = (
            self.url + ("&" if "?" in self.url else "?") + urlencode(parameters)
        )
        try:
            response = urlopen(request_url, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """A weather service client that makes at most ``tasks * threads`` concurrent calls.

    Responses are persisted about every ``calls_per_landing`` calls, capping work lost in a crash.
    """

    transport: Transport
    tasks: int = 8
    threads: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    calls_per_landing: int = 10_000

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per request with its final response. Failures are returned, not raised.

        Every action on the result calls the service again, so write it out before reusing it.
        """

        def send_request(request: dict[str, Any]) -> dict[str, Any]:
            return self.call(dict(request["parameters"]), request["timeout_seconds"])

        repartitioned_df = requests_df.repartition(self.tasks, "city_name", "feed")
        return execute_requests(repartitioned_df, send_request, self.threads)

    def call(self, parameters: Mapping[str, str], timeout: float) -> dict[str, Any]:
        """Send one request, retrying transient failures with exponential backoff."""
        for attempt in range(1, self.attempts + 1):
            status = body = error = None
            try:
                status, body = self.transport(parameters, timeout)
            except (OSError, HTTPException) as exc:
                error = repr(exc)
            if (
                status is not None and not is_retryable(status)
            ) or attempt == self.attempts:
                break
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        return {
            "fetched_at": datetime.now(UTC),
            "http_status": status,
            "body": body,
            "attempts": attempt,
            "error": error,
        }


def execute_requests(
    requests_df: DataFrame,
    answer: Callable[[dict[str, Any]], dict[str, Any]],
    threads: int = 1,
) -> DataFrame:
    """Call ``answer`` with each request's columns and query ``parameters``; return the responses."""
    arrow_schema = pa.schema(
        {name: dtype for name, (_, dtype) in _RESPONSE_COLUMNS.items()}
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                    responses = pool.map(
                        lambda request: request | answer(request), chunk
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    query_params = F.create_map(
        F.col("measures_param"),
        F.col("measures"),
        *[
            expr
            for name in (
                "latitude",
                "longitude",
                "timezone",
                "past_days",
                "forecast_days",
            )
            for expr in (F.lit(name), F.col(name).cast("string"))
        ],
    )
    non_null_params = F.map_filter(query_params, lambda _, value: value.isNotNull())
    calls_df = requests_df.withColumns(
        {"days_back": F.col("past_days"), "parameters": non_null_params}
    )
    register_pickle_by_value(__name__)
    spark_schema = ", ".join(
        f"{name} {dtype}" for name, (dtype, _) in _RESPONSE_COLUMNS.items()
    )
    return calls_df.mapInArrow(fetch_partition, spark_schema)
