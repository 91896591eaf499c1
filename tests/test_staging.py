"""Tests for the staging loader and archive job. The malformed messages are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from barograph import schemas
from barograph.jobs.archive import (
    ArchiveMismatchError,
    archive_staging,
    summarise_storage,
)
from barograph.sources.table import Table
from barograph.streaming.recovery import stream_in_batches, run_recovery_drill
from barograph.streaming.staging import LoadReport, stage_deliveries
from tests.builders import ABSENT, make_delivery, make_df, make_payload, staged
from tests.comparison import assert_rows, collect_rows

MULTI_DAY_STAGED_ROWS = [
    staged(row_id, make_payload(), day=row_id // 2) for row_id in range(6)
]


@pytest.fixture
def stage(spark, warehouse):
    return lambda *rows: stage_deliveries(
        make_df(spark, schemas.TOPIC, rows), warehouse
    )


def test_invalid_messages_are_quarantined_with_raw_bytes(stage, warehouse):
    invalid_by_reason = {
        "null_value": [None],
        "bad_utf8": [b'{"city_name": "\xff"}'],
        "bad_json": [b"", make_payload()[:-1].encode(), f"[{make_payload()}]".encode()],
        "no_city": [make_payload(city).encode() for city in (None, ABSENT, 7)],
    }
    expected = [
        (reason, b"key", value)
        for reason, values in invalid_by_reason.items()
        for value in values
    ]
    values = [value for _, _, value in expected] + [
        make_payload(""),
        make_payload(" Å", "no time"),
    ]
    deliveries = [make_delivery(offset, value) for offset, value in enumerate(values)]

    assert stage(*deliveries, deliveries[0]) == LoadReport(
        11, inserted=2, quarantined=8
    )
    assert stage(*deliveries).duplicates == 10
    assert_rows(
        warehouse.quarantine.read().select("reason", "msg_key", "msg_value"), expected
    )
    assert_rows(
        warehouse.staged().select("city_name", "raw_payload"),
        [("", values[8]), (" Å", values[9])],
    )


def test_first_write_wins_and_offset_gaps_are_backfilled(stage, warehouse):
    stage(make_delivery(1, make_payload("first")), make_delivery(5, make_payload()))
    before = collect_rows(warehouse.staged())
    redelivery = make_delivery(1, make_payload("second"))
    gap_delivery = make_delivery(3, make_payload())
    report = stage(
        redelivery, gap_delivery, make_delivery(1, make_payload(), partition=1)
    )

    after = sorted(collect_rows(warehouse.staged()))
    assert report == LoadReport(delivered=3, inserted=2)
    assert after[:2] == sorted(before)
    assert {row[3:5] for row in after[2:]} == {(0, 3), (1, 1)}
    assert len({row[0] for row in after}) == 4


def test_old_date_partitions_are_scanned_only_on_replay(spark, stage, warehouse):
    old_rows = [
        staged(50, make_payload(), day=-9001),
        staged(1, make_payload(), day=-9000),
    ]
    warehouse.staging.append(make_df(spark, schemas.STAGING, old_rows))
    old_files = list(Path(warehouse.staging.path).glob("*/*.parquet"))
    assert stage(
        make_delivery(50, make_payload()), make_delivery(7, make_payload())
    ) == LoadReport(2, inserted=1)

    for path in old_files:
        path.write_bytes(b"made unreadable for the test")
    assert (
        stage(
            make_delivery(51, make_payload()),
            make_delivery(0, make_payload(), partition=1),
        ).inserted
        == 2
    )
    assert stage(make_delivery(51, make_payload())).inserted == 0
    assert_rows(
        warehouse.staged(after="2002-01-01").select("id"), [(51,), (52,), (53,)]
    )


def test_future_dated_rows_do_not_exclude_today_from_deduplication(
    spark, stage, warehouse
):
    future_rows = [
        staged(row_id, make_payload(), day=90_000 + row_id) for row_id in range(4)
    ]
    warehouse.staging.append(make_df(spark, schemas.STAGING, future_rows))
    assert [stage(make_delivery(9, make_payload())).inserted for _ in range(2)] == [
        1,
        0,
    ]


def test_loader_is_idempotent_across_crash_restart_and_replay(spark, warehouse):
    rows = [
        make_delivery(offset % 40, make_payload(), offset % 2) for offset in range(60)
    ]
    report = run_recovery_drill(
        stream_in_batches(make_df(spark, schemas.TOPIC, rows), 3), warehouse
    )
    assert 0 < report.interrupted.inserted < 40
    assert report.interrupted.inserted + report.resumed.inserted == 40
    assert (report.resumed.delivered, report.idle) == (60, LoadReport())
    assert report.replayed == LoadReport(delivered=60)
    assert (
        warehouse.staged().select("id").distinct().count()
        == warehouse.staged().count()
        == 40
    )


def test_archived_messages_are_not_restaged_and_ids_are_not_reused(
    spark, stage, warehouse
):
    warehouse.staging.append(make_df(spark, schemas.STAGING, MULTI_DAY_STAGED_ROWS))
    assert len(archive_staging(warehouse, date(2027, 1, 1))) == 3
    assert (
        stage(
            make_delivery(5, make_payload()), make_delivery(6, make_payload())
        ).inserted
        == 1
    )
    assert collect_rows(warehouse.staging.read().select("id", "kafka_offset")) == [
        (6, 6)
    ]


def test_interrupted_archive_completes_on_retry(spark, warehouse, monkeypatch):
    warehouse.staging.append(make_df(spark, schemas.STAGING, MULTI_DAY_STAGED_ROWS))
    warehouse.archive.append(make_df(spark, schemas.STAGING, MULTI_DAY_STAGED_ROWS[:1]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "empty_partitions", lambda *_: 1 / 0)
        archive_staging(warehouse, date(2026, 1, 7))

    assert archive_staging(warehouse, date(2026, 1, 7)) == ["2026-01-05", "2026-01-06"]
    assert archive_staging(warehouse, date(2026, 1, 7)) == []
    assert_rows(
        warehouse.staged().select(*schemas.STAGING.columns), MULTI_DAY_STAGED_ROWS
    )
    assert_rows(
        summarise_storage(warehouse).select("store", "min_id", "max_id"),
        [("archive", 0, 1), ("archive", 2, 3), ("staging", 4, 5)],
    )


def test_staging_is_preserved_on_archive_mismatch(spark, warehouse):
    warehouse.staging.append(make_df(spark, schemas.STAGING, MULTI_DAY_STAGED_ROWS))
    warehouse.archive.append(
        make_df(spark, schemas.STAGING, [staged(0, make_payload("altered"))])
    )
    with pytest.raises(ArchiveMismatchError):
        archive_staging(warehouse, date(2026, 1, 7))
    assert_rows(
        warehouse.staging.read().select(*schemas.STAGING.columns), MULTI_DAY_STAGED_ROWS
    )
