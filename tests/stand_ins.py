"""A fake weather service for tests that runs inside Spark tasks without network access."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from barograph.session import register_pickle_by_value
from tests.builders import make_measures

TODAY = datetime(2026, 1, 5)


@dataclass(frozen=True)
class FakeWeatherService:
    """Returns a city's latitude as its temperature. Requests for ``silent_latitude`` time out."""

    silent_latitude: float | None = None

    def __post_init__(self) -> None:
        register_pickle_by_value(__name__)

    def __call__(
        self, parameters: Mapping[str, str], timeout: float
    ) -> tuple[int, str]:
        latitude = float(parameters["latitude"])
        if latitude == self.silent_latitude:
            raise TimeoutError(f"no answer within {timeout} s")
        if "current" in parameters:
            return 200, json.dumps(
                {"asked": parameters, "current": make_measures(temperature=latitude)}
            )
        hours = range(
            -24 * int(parameters["past_days"]), 24 * int(parameters["forecast_days"])
        )
        times = [
            (TODAY + timedelta(hours=hour)).isoformat(timespec="minutes")
            for hour in hours
        ]
        return 200, json.dumps(
            {"asked": parameters, "hourly": make_hourly_arrays(times, latitude)}
        )


def make_hourly_arrays(times: list[str], temperature: float = 5.0) -> dict[str, list]:
    """Build the six parallel arrays of a history response."""
    entries = [make_measures(time, temperature) for time in times]
    return {name: [entry[name] for entry in entries] for name in make_measures()}
