"""Timestamp helpers that are independent of the session time zone.

A *wall-clock time* (``timestamp_ntz``) is a city's local time. It is never converted between
zones, and every day has 24 hours. An *instant* (``timestamp``) is an absolute time, dated in UTC.
``date_trunc`` and ``timestampdiff`` would apply the session time zone to both, so this module
works with epoch hours and microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barograph.functions.numeric import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_AND_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_LOCAL_TIME_PATTERN = _DATE_AND_MINUTE_PATTERN + r"(?::\d\d)?\z"
_UTC_TIMESTAMP_PATTERN = _DATE_AND_MINUTE_PATTERN + r":\d\d(?:\.\d{6})?\+00:00\z"

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_local_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM[:SS]`` as a ``timestamp_ntz``. Return null for any other input."""
    return F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` as a timestamp. Return null for any other input."""
    # Parse as timestamp_ntz, since a per-row time zone lookup costs more than the rest of the parse.
    utc_ntz = F.substring_index(text, "+", 1).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), F.timestamp_micros(ntz_to_micros(utc_ntz))
    )


def ntz_to_micros(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock microseconds since the epoch."""
    return F.call_function(
        "div", timestamp_ntz - F.expr(_NTZ_EPOCH), F.expr(_MICROSECOND)
    )


def micros_to_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of :func:`ntz_to_micros`."""
    return F.expr(_NTZ_EPOCH) + F.expr(_MICROSECOND) * micros


def ntz_to_epoch_hour(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock hours since the epoch, rounded down."""
    return F.unix_date(timestamp_ntz.cast("date")) * 24 + F.hour(timestamp_ntz)


def epoch_hour_to_ntz(epoch_hour: Column) -> Column:
    """Return the start of an hour from :func:`ntz_to_epoch_hour` as a ``timestamp_ntz``."""
    return micros_to_ntz(epoch_hour.cast("bigint") * HOUR)


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(instant), DAY).cast("int"))


def floor_timestamp(instant: Column, step_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``step_micros`` since the Unix epoch."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(instant), step_micros) * step_micros
    )
