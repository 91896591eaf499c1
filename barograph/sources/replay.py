"""Replay of recorded weather service responses, for testing timeouts and retries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.operators.ranking import keep_latest
from barograph.operators.salting import salted_join
from barograph.sources.service import Transport, WeatherService, execute_requests

# The columns that identify a request from the service's point of view.
_REQUEST_KEY = ["latitude", "longitude", "measures_param", "past_days"]


@dataclass(frozen=True)
class RecordedService:
    """A service that replays ``recordings`` for each request attempt, using the real retry policy.

    A response slower than the request's timeout is treated as a timeout. An attempt with no status
    or no recording is treated as a connection error. For duplicate recordings, the latest is used.
    """

    recordings: DataFrame
    attempts: int = WeatherService.attempts

    # Replayed calls are cheap to repeat, so they are landed in much larger batches.
    calls_per_landing: int = 10_000_000

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per request with its final response, like :meth:`WeatherService.fetch`."""
        max_attempts = self.attempts
        request_key = F.struct(*_REQUEST_KEY).alias("asked")
        eligible_df = self.recordings.filter(F.col("attempt").between(1, max_attempts))
        response_struct = F.struct("attempt", "elapsed_ms", "http_status", "body")
        responses_df = (
            keep_latest(eligible_df, [*_REQUEST_KEY, "attempt"], ["recording_id"])
            .groupBy(request_key)
            .agg(F.collect_list(response_struct).alias("replies"))
        )

        def replay_request(request: dict[str, Any]) -> dict[str, Any]:
            transport = _make_replay_transport(request["replies"] or [])
            service = WeatherService(
                transport, attempts=max_attempts, backoff_seconds=0
            )
            return service.call(dict(request["parameters"]), request["timeout_seconds"])

        keyed_df = requests_df.select("*", request_key)
        return execute_requests(
            salted_join(keyed_df, responses_df, ["asked"], ["city_name"], "left"),
            replay_request,
        )


def _make_replay_transport(responses: list[dict[str, Any]]) -> Transport:
    responses_by_attempt = {response["attempt"]: response for response in responses}
    attempt = 0

    def transport(_: Mapping[str, str], timeout: float) -> tuple[int, str]:
        nonlocal attempt
        attempt += 1
        response = responses_by_attempt.get(attempt)
        if response and response["elapsed_ms"] > 1000 * timeout:
            raise TimeoutError(f"no answer within {timeout} s")
        if not response or response["http_status"] is None:
            raise ConnectionError("the connection broke")
        return response["http_status"], response["body"]

    return transport
