"""Test that streaming results don't depend on batch boundaries, arrival order or restarts."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from barograph.queries.catalog import duckdb_sql
from barograph.schemas import CITIES, HOURLY_HISTORY, STAGING, TOPIC, TableDefinition
from barograph.sources.dataset import Dataset
from barograph.sources.files import BATCH_BYTES_SETTING
from barograph.sources.warehouse import Warehouse
from barograph.streaming import alerts, facts, monitors
from barograph.streaming.staging import LoadReport, load_staging
from tests.builders import (
    make_arrow_table,
    make_delivery,
    make_fact_row,
    make_df,
    make_payload,
    staged,
)
from tests.comparison import assert_rows


def hourly_fact(data: Dataset, cities: DataFrame, warehouse: Warehouse) -> DataFrame:
    facts.follow_hourly_fact(data.stream(TOPIC), cities, warehouse)
    return warehouse.hourly.read().select(*HOURLY_HISTORY.columns)


def daily_fact(data: Dataset, cities: DataFrame, warehouse: Warehouse) -> DataFrame:
    facts.follow_facts(data.stream(TOPIC), cities, warehouse)
    return warehouse.daily.read()


STREAM_QUERY_BUILDERS: dict[
    str, Callable[[Dataset, DataFrame, Warehouse], DataFrame]
] = {
    "stream_hourly_fact": hourly_fact,
    "stream_daily_fact": daily_fact,
    "stream_latest_conditions": lambda data, cities, warehouse: facts.follow_latest_conditions(
        data.stream(TOPIC), cities, warehouse
    ),
    "stream_topic_throughput": lambda data, _, warehouse: monitors.follow_throughput(
        data.stream(TOPIC), warehouse
    ),
    "stream_feed_sessions": lambda data, _, warehouse: monitors.follow_feed_sessions(
        data.stream(TOPIC), warehouse
    ),
    "stream_rain_alerts": lambda data, _, warehouse: alerts.follow_rain_alerts(
        data.stream(HOURLY_HISTORY), warehouse
    ),
    "stream_delivery_audit": lambda data, _, warehouse: monitors.follow_delivery_audit(
        data.stream(TOPIC), data.stream(STAGING), warehouse
    ),
}


def append_stream_file(
    source_dir: Path, definition: TableDefinition, rows: pa.Table
) -> None:
    """Add a Parquet file to a table's streaming source directory."""
    table_dir = source_dir / f"{definition.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def crash_once_before_commit(foreach_batch: Callable) -> Callable:
    """Make each job fail once, after writing its second micro-batch but before committing it."""
    crashed_jobs = set()

    def patched_foreach_batch(
        writer: DataStreamWriter, write_batch: Callable
    ) -> DataStreamWriter:
        def write_then_fail(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, batch_id)
            if batch_id == 1 and write_batch.__qualname__ not in crashed_jobs:
                crashed_jobs.add(write_batch.__qualname__)
                raise InterruptedError("stopped by the test")

        return foreach_batch(writer, write_then_fail)

    return patched_foreach_batch


def test_late_message_merges_two_sessions(spark, tmp_path, warehouse):
    def publish_and_get_sessions(*minutes: int) -> DataFrame:
        rows = [
            make_delivery(minute, make_payload(), minute=minute) for minute in minutes
        ]
        append_stream_file(tmp_path, TOPIC, make_arrow_table(TOPIC, rows))
        deliveries = Dataset(spark, str(tmp_path)).stream(TOPIC)
        return monitors.follow_feed_sessions(deliveries, warehouse).select("messages")

    assert_rows(publish_and_get_sessions(0, 180), [(1,), (1,)])
    assert_rows(publish_and_get_sessions(90, 180), [(3,)])


def test_late_correction_retracts_alerts_for_affected_windows(
    spark, tmp_path, warehouse
):
    def publish_and_get_alerts(time: str, precipitation_mm: float) -> DataFrame:
        append_stream_file(
            tmp_path,
            HOURLY_HISTORY,
            make_arrow_table(
                HOURLY_HISTORY, [make_fact_row(1, time, rain=precipitation_mm)]
            ),
        )
        readings = Dataset(spark, str(tmp_path)).stream(HOURLY_HISTORY)
        return alerts.follow_rain_alerts(readings, warehouse).selectExpr(
            "hour(window_start)"
        )

    assert_rows(
        publish_and_get_alerts("2026-01-02T00:30", 20.0),
        [(19,), (20,), (21,), (22,), (23,), (0,)],
    )
    assert_rows(publish_and_get_alerts("2026-01-01T23:00", -0.5), [(0,)])


def test_redelivery_writes_nothing_and_update_rewrites_only_its_bucket(
    spark, tmp_path, warehouse
):
    cities = make_df(
        spark, CITIES, [(1, "Alder", 0.0, 0.0), (5_000, "Birch", 0.0, 0.0)]
    )

    def publish_and_list_files(*rows: tuple) -> set[Path]:
        append_stream_file(tmp_path, TOPIC, make_arrow_table(TOPIC, rows))
        for run_stream in (facts.follow_facts, facts.follow_latest_conditions):
            run_stream(Dataset(spark, str(tmp_path)).stream(TOPIC), cities, warehouse)
        return set(Path(warehouse.root, "warehouse").rglob("*.parquet"))

    initial_files = publish_and_list_files(
        make_delivery(0, make_payload("Alder")), make_delivery(1, make_payload("Birch"))
    )
    stale_delivery = make_delivery(
        2, make_payload("Birch", temperature=9.0, fetched_at=None)
    )
    assert (
        publish_and_list_files(make_delivery(0, make_payload("Alder")), stale_delivery)
        == initial_files
    )
    updated_files = publish_and_list_files(
        make_delivery(3, make_payload("Birch", temperature=7.0))
    )
    assert [path.parent.name for path in initial_files - updated_files] == [
        "city_bucket=4"
    ] * 3
    assert_rows(warehouse.daily.read().select("max_temperature_c"), [(5.0,), (7.0,)])


def test_failed_stream_resumes_backlog_from_checkpoint(
    spark, tmp_path, warehouse, setting
):
    setting(BATCH_BYTES_SETTING, 1)
    for offset in range(3):
        append_stream_file(
            tmp_path,
            TOPIC,
            make_arrow_table(TOPIC, [make_delivery(offset, make_payload())]),
        )
    backlog = Dataset(spark, str(tmp_path)).stream(TOPIC)
    batch_reports = []

    def fail_on_second_batch(report: LoadReport) -> None:
        batch_reports.append(report)
        assert len(batch_reports) < 2

    with pytest.raises(StreamingQueryException):
        load_staging(backlog, warehouse, on_batch=fail_on_second_batch)
    assert load_staging(backlog, warehouse) == LoadReport(delivered=2, inserted=1)
