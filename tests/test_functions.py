"""Tests for column expressions. The malformed timestamps, numbers and JSON are synthetic."""

from __future__ import annotations
from datetime import UTC, date, datetime
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barograph.functions import clock, json_values, numeric
from barograph.functions.text import folded_name, utf8_text
from barograph.operators.documents import with_json_object
from tests.builders import parse_local_time, make_df
from tests.comparison import collect_rows


def apply_column_function(spark, function, data_type: str, values) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    df = make_df(spark, {"value": data_type}, [(value,) for value in values])
    return dict(collect_rows(df.select("value", function(F.col("value")))))


def test_parse_local_time_is_strict_and_ignores_time_zone(spark):
    expected = {
        "2026-03-08T02:30": parse_local_time("2026-03-08T02:30"),
        "2026-11-01T01:30:59": parse_local_time("2026-11-01T01:30:59"),
        "2024-02-29T00:00": parse_local_time("2024-02-29T00:00"),
        **dict.fromkeys(
            ["", "2026", "2026-02-29T00:00", "2026-01-01T24:00", "0000-01-01T00:00"]
        ),
        **dict.fromkeys(
            ["2026-01-01 00:00", "2026-01-01T00:00+05:30", "2026-01-01T00:00\n", None]
        ),
    }
    assert (
        apply_column_function(spark, clock.parse_local_time, "string", expected)
        == expected
    )


def test_parse_instant_requires_zero_utc_offset(spark):
    expected = {
        "2026-03-08T02:30:00+00:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "1969-12-31T23:59:59.000001+00:00": datetime(
            1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC
        ),
        **dict.fromkeys(
            ["2026-03-08T02:30:00Z", "2026-03-08T02:30:00+01:00", "2026-03-08T02:30"]
        ),
    }
    assert (
        apply_column_function(spark, clock.parse_instant, "string", expected)
        == expected
    )


def test_epoch_hours_and_utc_dates_ignore_session_time_zone(spark):
    def truncate_to_hour(timestamp):
        return clock.epoch_hour_to_ntz(clock.ntz_to_epoch_hour(timestamp))

    times = [
        parse_local_time("2026-03-08T02:30"),
        parse_local_time("1969-12-31T23:59:59.999999"),
    ]
    assert list(
        apply_column_function(spark, truncate_to_hour, "timestamp_ntz", times).values()
    ) == [
        parse_local_time("2026-03-08T02:00"),
        parse_local_time("1969-12-31T23:00"),
    ]
    instants = [
        datetime(2026, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    dates = apply_column_function(spark, clock.utc_date, "timestamp_ltz", instants)
    assert list(dates.values()) == [date(2026, 1, 1), date(1969, 12, 31)]


def test_json_type_mismatch_returns_null(spark):
    expected = {
        '"3"': ("3", None, None),
        "3": (None, 3.0, 3),
        "3.0": (None, 3.0, None),
        "3e0": (None, 3.0, None),
        "4294967296": (None, 4294967296.0, None),
        **dict.fromkeys(["true", "null", "[3]", '{"a": 3}'], (None, None, None)),
    }
    value = F.parse_json("text")
    parsed_df = make_df(
        spark, {"text": "string"}, [(text,) for text in expected]
    ).select(
        "text",
        json_values.json_string(value).alias("text_value"),
        json_values.json_number(value).alias("number"),
        json_values.json_integer(value).alias("integer"),
    )
    assert {
        text: tuple(values) for text, *values in collect_rows(parsed_df)
    } == expected


def test_parse_json_array_nulls_only_mismatched_elements(spark):
    expected = {
        "[3, null]": ([None, None], [3.0, None], [3, None]),
        "[3.0, 4]": ([None, None], [3.0, 4.0], [None, 4]),
        "[4294967296, 4]": ([None, None], [4294967296.0, 4.0], [None, 4]),
        '["3", 4]': (["3", None], [None, 4.0], [None, 4]),
        '["NaN", ""]': (["NaN", ""], [None, None], [None, None]),
        '[[1], {"a": 1}, true, 4]': (
            [None] * 4,
            [None, None, None, 4.0],
            [None, None, None, 4],
        ),
        "[]": ([], [], []),
        **dict.fromkeys(['"[3]"', "3", "null", '{"a": [3]}'], (None, None, None)),
    }
    data_types = ("string", "double", "int")
    parsed_df = make_df(
        spark, {"text": "string"}, [(text,) for text in expected]
    ).select(
        "text",
        *[
            json_values.parse_json_array(F.parse_json("text"), dtype).alias(dtype)
            for dtype in data_types
        ],
    )
    assert {
        text: tuple(values) for text, *values in collect_rows(parsed_df)
    } == expected


def test_with_json_object_requires_single_complete_object(spark):
    expected = {
        ' {"a": 1, "b": 2, "extra": [{}]}\n': {"a": 1, "b": 2},
        '{"a": "1", "b": 2}': {"a": None, "b": 2},
        "{}": {"a": None, "b": None},
        **dict.fromkeys(
            [None, "", "1", "null", '[{"a": 1}]', '{"a": 1', '{"a": 1}}', "{'a': 1}"]
        ),
        **dict.fromkeys(
            ['{"a": 1} {"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1,}', '{"a": NaN}']
        ),
        **dict.fromkeys(['{"a": 1}]', '{"a": 1}]}', '{"a": 1}], "other": [']),
        # JSON injection attempts that close the parser's wrapper object early.
        **dict.fromkeys(['{"a": 1},null],"_complete":true}', '{"a": 1},null],"x":[1']),
        **dict.fromkeys(['{"a": 1},{}],"_complete":true}', '1],"_values":[{"a": 1}']),
    }
    df = make_df(spark, {"text": "string"}, [(text,) for text in expected])
    parsed_df = with_json_object(
        df, "document", F.col("text"), "struct<a: int, b: int>"
    )
    assert dict(collect_rows(parsed_df)) == expected


def test_rounded_aggregates_are_exact_with_large_values_in_any_order(spark):
    groups = [
        (1e15, 0.3, -1e15),
        (1e17, 3.0, -1e17),
        (3.4e38, -0.015, -3.4e38),
        (4e9, 0.1, 5e7),
    ]
    orderings = [ordering for values in groups for ordering in permutations(values)]
    rows = [
        (key, value) for key, ordering in enumerate(orderings) for value in ordering
    ]
    value = F.col("value")
    by_key = make_df(spark, {"key": "int", "value": "double"}, rows).groupBy("key")
    agg_df = by_key.agg(
        numeric.rounded_sum(value).alias("sum"), numeric.rounded_mean(value)
    )
    expected = [(0.3, 0.1), (3.0, 1.0), (-0.02, -0.01), (4050000000.1, 1350000000.03)]
    assert sorted(collect_rows(agg_df)) == [
        (key, *expected[key // 6]) for key in range(len(orderings))
    ]


def test_mean_difference_subtracts_before_overflow_check(spark):
    daily_df = make_df(
        spark, {"high": "double", "low": "double"}, [(10.01, 10.0), (1e300, 1e300)]
    )
    assert collect_rows(
        daily_df.agg(numeric.rounded_mean_difference(daily_df.high, daily_df.low))
    ) == [(0.01,)]
    with pytest.raises(PySparkException, match="summed exactly"):
        daily_df.agg(numeric.rounded_sum(daily_df.high)).collect()


def test_aggregates_round_half_away_from_zero(spark):
    groups = {
        1: [1.005],
        2: [-0.125],
        3: [0.1, 0.2, 0.005],
        4: [0.004999],
        5: [1e36, 1e36],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    agg_df = (
        make_df(spark, {"key": "int", "value": "double"}, rows)
        .groupBy("key")
        .agg(
            numeric.rounded_sum(F.col("value")).alias("total"),
            numeric.rounded_mean(F.col("value")).alias("mean"),
        )
    )
    assert sorted(collect_rows(agg_df)) == [
        (1, 1.01, 1.01),
        (2, -0.13, -0.13),
        (3, 0.31, 0.1),
        (4, 0.0, 0.0),
        (5, 2e36, 1e36),
    ]


def test_invalid_utf8_returns_null(spark):
    text = "Å\U0001f326"
    expected = {text.encode(): text, b"": "", b"\xc3": None, b"\xed\xa0\x80": None}
    assert apply_column_function(spark, utf8_text, "binary", expected) == expected


def test_name_normalization_preserves_accents_and_inner_spaces(spark):
    expected = {
        " ÅS ": "ås",
        "As  By": "as  by",
        "\tAs": "\tas",
        "ΟΔΟΣ": "οδος",
        None: None,
    }
    assert apply_column_function(spark, folded_name, "string", expected) == expected
