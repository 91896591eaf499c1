"""Tests for the relational database backend, run against an embedded database."""

from __future__ import annotations

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from barograph import schemas
from barograph.sources.database import DatabaseTable, embedded_database
from barograph.streaming.staging import stage_deliveries
from tests.builders import CITIES, make_fact_row, make_df, make_payload, staged
from tests.comparison import assert_rows


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_round_trip_preserves_edge_case_values(spark, database):
    cities = [(2**40, "Å\U0001f326 'a'" * 60, -0.5, 180.0), (-1, "", 0.0, 0.0)]
    staging = [staged(2**50, make_payload(note="x" * 100_000))]
    hourly = [make_fact_row(2**40, "2026-03-08T02:30:00.000001", humidity=None)]
    for table, rows in [(database.cities, cities), (database.staging, staging)]:
        table.append(make_df(spark, table.definition, rows))
        assert_rows(table.read(), rows)
    database.hourly.replace(make_df(spark, schemas.HOURLY_HISTORY, hourly))
    assert_rows(database.hourly.read(), hourly)


def test_replace_writes_in_chunks_and_handles_task_retries_after_commit(
    spark, database, monkeypatch
):
    database.cities.append(make_df(spark, schemas.CITIES, CITIES))
    database.hourly.append(
        make_df(spark, schemas.HOURLY_HISTORY, [make_fact_row(1, "2025-01-01T00:00")])
    )
    original_save = DatabaseTable._save
    row_counts = []

    def save_with_duplicates(table, df, mode):
        row_counts.append(df.count())
        if len(row_counts) % 2:
            original_save(table, df.limit(3), mode)
        original_save(table, df, "append")

    monkeypatch.setattr(DatabaseTable, "_save", save_with_duplicates)
    hourly = replace(database, connections=1, rows_per_transaction=30).hourly
    rows = [
        make_fact_row(1, f"2026-01-05T12:{minute:02}", humidity=None)
        for minute in range(60)
    ]
    hourly.replace(make_df(spark, schemas.HOURLY_HISTORY, rows))
    assert_rows(hourly.read(), rows)
    assert row_counts == [
        row_counts[0],
        row_counts[0] - 3,
        60 - row_counts[0],
        57 - row_counts[0],
    ]


def test_replace_with_failing_empty_or_duplicate_input(spark, database):
    existing_rows = [make_fact_row(1, "2026-01-05T12:00")]
    df = make_df(spark, schemas.HOURLY_HISTORY, existing_rows)
    database.cities.append(make_df(spark, schemas.CITIES, CITIES))
    database.hourly.append(df)

    with pytest.raises(Exception, match="unreadable"):
        database.hourly.replace(df.filter(F.raise_error(F.lit("unreadable")).isNull()))
    assert_rows(database.hourly.read(), existing_rows)
    database.hourly.replace(df.limit(0))
    assert_rows(database.hourly.read(), [])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.hourly.replace(df.union(df))
