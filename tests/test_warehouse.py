"""Tests for warehouse seeding, refresh modes and reports, using synthetic readings."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from barograph import schemas
from barograph.jobs import seed
from barograph.jobs.batches import load_checked_batch
from barograph.plans import cleaning, quality, rollups
from barograph.plans.drift import detect_payload_schema_drift
from barograph.sources.table import Table
from barograph.sources.warehouse import Warehouse
from barograph.streaming.staging import stage_deliveries
from tests.builders import CITIES, NOON, parse_local_time, make_df, make_payload, staged
from tests.comparison import assert_rows, collect_rows

# Partition, offset, city, time, temperature, humidity, precipitation, weather code and wind speed.
DELIVERIES = [
    (0, 0, "Birch", "2026-01-01T00:00", 2.0, 80, 0.5, 61, 10.0),
    (0, 1, "Birch", "2026-01-01T01:00", 4.0, None, None, 63, None),
    (0, 2, "Birch", "2026-01-01T01:15", 6.0, 70, 1.0, 85, 20.0),
    (0, 2, "Birch", "2026-01-01T01:15", 6.0, 70, 1.0, 85, 20.0),
    (0, 3, "Birch", "2026-01-01T00:00", 2.0, 80, 0.5, 61, 10.0),
    (0, 4, "Birch", "2026-01-01T01:00", None, 75, 9.0, 95, 50.0),
    (0, 5, "Birch", "2026-01-02T00:00", -1.0, 90, 2.0, 71, 6.0),
    (1, 0, "Cedar", "2026-01-01T00:00", 1.0, 50, 0.0, 0, 4.0),
    (1, 1, "Cedar", "2026-01-01T23:00", 11.0, 40, 0.25, 0, 8.0),
    (1, 2, "Cedar", "not-a-time", 5.0, 45, 0.0, 1, 3.0),
    (1, 3, "Nowhere", "2026-01-01T00:00", 30.0, 60, 0.0, 2, 5.0),
    (1, 4, None, "2026-01-01T00:00", 7.0, 60, 0.0, 3, 5.0),
]

ONE_HOUR_BEFORE_NOON = (NOON - timedelta(hours=1)).isoformat()

# Three loads: the second has a valid update for one date and a stale update for another;
# the third contains a reading that arrives years late.
STAGED_ROWS = [
    staged(1, make_payload("Alder", "2026-01-01T00:00", 1.0)),
    staged(2, make_payload("Alder", "2026-01-02T00:00", 2.0)),
    staged(3, make_payload("Alder", "2026-01-03T00:00", 3.0)),
    staged(
        4,
        make_payload("Alder", "2026-01-02T00:00:00", 20.0, relative_humidity_2m=None),
        day=1,
    ),
    staged(
        5,
        make_payload(
            "Alder", "2026-01-03T00:00", 30.0, fetched_at=ONE_HOUR_BEFORE_NOON
        ),
        day=1,
    ),
    staged(6, make_payload("Birch", "2020-01-01T00:00", 6.0), day=2),
]


@pytest.fixture
def cities(spark):
    return make_df(spark, schemas.CITIES, CITIES)


@pytest.fixture
def staging(spark):
    return make_df(spark, schemas.STAGING, STAGED_ROWS)


def assert_up_to_date(warehouse, staging, cities):
    hourly = cleaning.build_hourly_fact(staging, cities)
    assert_rows(warehouse.hourly.read().select(*hourly.columns), hourly)
    assert_rows(warehouse.daily.read(), rollups.build_daily_fact(hourly))


def list_partition_files(warehouse, reading_date: str) -> set[Path]:
    return set(
        Path(warehouse.root).glob(
            f"warehouse/*/reading_date={reading_date}/*/*.parquet"
        )
    )


def test_integrity_check_reports_duplicate_staging_id(spark, cities):
    rows = [staged(1, make_payload()), (1, *staged(2, make_payload())[1:])]
    hourly = make_df(spark, schemas.HOURLY_HISTORY, [])
    audits = quality.check_integrity(
        make_df(spark, schemas.STAGING, rows), cities, hourly
    )
    assert_rows(audits.filter("duplicate_rows > 0"), [("weather_raw", 2, 0, 1, 0)])


def test_payload_type_inference_handles_nested_fields(spark):
    payload = (
        make_payload(temperature="7")[:-1]
        + r', "extra": {"a": 1, "a": 2}, "\"": "{}", "e": 1e400}'
    )
    drift = detect_payload_schema_drift(
        make_df(spark, schemas.STAGING, [staged(1, payload)])
    )
    types = dict(collect_rows(drift.select("field_name", "json_type")))
    expected = {
        "extra": "object",
        '"': "string",
        "e": "decimal",
        "temperature_2m": "string",
    }
    assert len(types) == 13 and types == types | expected | {"weather_code": "integer"}


def test_batch_load_is_idempotent(spark, cities, warehouse):
    reading = ("Alder", 1.0, 2.0, None, "2026-01-05T12:00", 5.0, None, None, None, None)
    batch = make_df(
        spark, schemas.READINGS, [reading, reading, ("Nowhere", *reading[1:])]
    )
    for _ in range(2):
        report = load_checked_batch(batch, cities, warehouse, "monday")
        assert report.outcomes == {"loaded": 1, "duplicate": 1, "unknown_city": 1}
        assert collect_rows(report.loaded) == [reading] and report.refused.count() == 2


def test_seeding_preserves_existing_cities_and_registers_catalog_tables(
    spark, cities, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="seeded")
    seed.import_cities(warehouse, cities)
    seed_rows = [(5, "Fir", 5.0, 5.0), (1, "Alder", 0.0, 0.0), (2, "Fir", None, 2.0)]
    seed_rows += [(3, "Fir", 3.0, 3.0), (4, "", 4.0, 4.0)]
    additions = make_df(spark, schemas.CITY_ADDITIONS, seed_rows)

    reports = [seed.init_warehouse(warehouse, additions) for _ in range(2)]
    assert [report.inserted for report in reports] == [2, 0]
    assert collect_rows(reports[0].refused.select("entry_no", "null_columns")) == [
        (2, "latitude")
    ]
    assert_rows(
        spark.table("seeded_warehouse.dim_city"),
        [*CITIES, (5, "Fir", 3, 3), (6, "", 4, 4)],
    )
    assert spark.table("seeded_warehouse.fact_weather_daily").isEmpty()
    warehouse.staging.append(make_df(spark, schemas.STAGING, STAGED_ROWS))
    assert spark.table("seeded_staging.weather_raw").count() == len(STAGED_ROWS)
