"""A small synthetic export with deliberately malformed data and skew (one city has a third of the rows)."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from tests.builders import ABSENT, write_table

SKEWED_CITY = "Busy"

# Names that differ only in case, whitespace or Unicode normalization, or sort differently in UTF-16.
EDGE_CASE_CITY_NAMES = [
    "Ås",
    "Ås",
    "ås",
    "Ås ",
    "",
    "ΟΔΟΣ",
    'O"Hare, a\\b',
    "～",
    "\U0001f326",
]
UNMATCHED_CITY_NAMES = ["Nowhere", " busy ", "ÅS", "οδος"]

COORDINATES = [
    *[(48.0, 11.0)] * 5,
    *[(90.0, 0.0), (89.9, -120.0), (89.85, 60.0), (-90.0, 0.0)],
    *[(-10.0, 179.95), (-10.1, -179.9), (-10.05, 180.0)],
    *[(-0.1, -0.1), (0.0, 0.0), (5.0, -5.0)],
    *[(-30 + 0.2 * step + 0.001 * step**2, 20.0) for step in range(6)],
]

# DST gaps: 02:00 is skipped on 8 March in the test session's time zone and on 29 March in most of Europe.
TIMES = [
    f"2026-03-{day:02}T{hour:02}:00" for day in (8, 28, 29) for hour in (0, 1, 2, 3, 23)
]
EDGE_CASE_TIMES = [
    "2026-03-08T02:00:00",
    "2026-03-08T02:15",
    "2026-03-28T23:59:59",
    "1969-12-31T23:00",
]
INVALID_TIMES = [
    *[
        "",
        "soon",
        "2026-02-30T00:00",
        "2026-03-08T24:00",
        "2026-03-08 02:00",
        "2026-03-08",
    ],
    *[
        "2026-03-08T02:00Z",
        "2026-03-08T02:00:60",
        " 2026-03-08T02:00",
        "2026-03-08T02:00\n",
    ],
    *[None, ABSENT, 20260308, ["2026-03-08T02:00"]],
]
INVALID_NUMBERS = [None, ABSENT, "1.5", "NaN", "", True, False, [1], {"value": 1}]
INVALID_INSTANTS = [
    None,
    ABSENT,
    "",
    "2026-03-29T01:00:00Z",
    "2026-03-29T01:00:00.5+00:00",
    7,
]
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "{'city_name': 'Busy'}",
    "<html>",
]
NON_UTF8_PAYLOADS = [b"\xff\xfe", b'{"city_name": "\xc3"}']

TEMPERATURES = [9.5, 10.0, 10.1, 12.25, 15.0]

FEEDS = [("current", None), ("hourly", 10), ("hourly", 3)]

START = datetime(2026, 3, 28, 22, tzinfo=UTC)
