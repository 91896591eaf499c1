"""Tests that task failures and cache loss (e.g. a lost executor) do not change job results."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barograph import schemas, session
from barograph.plans.messages import decode_readings, encode_readings
from barograph.queries.catalog import duckdb_sql
from barograph.streaming.staging import stage_deliveries
from tests.builders import (
    make_arrow_table,
    make_delivery,
    make_df,
    make_payload,
    staged,
)


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def fail_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(batch.num_rows // 2)
                raise ConnectionError("lost by the test")
            yield batch

    return df.mapInArrow(fail_once, df.schema)


def test_uncommitted_files_from_killed_write_are_not_published(spark, topic, warehouse):
    def write_uncommitted_file(
        table_path: str, relative_path: str, table: pa.Table
    ) -> None:
        path = Path(
            table_path, "_temporary/0/task_202601050000_0001_m_000000", relative_path
        )
        path.parent.mkdir(parents=True)
        pq.write_table(table, path)

    message = make_delivery(1, make_payload())
    row = staged(1, make_payload())
    write_uncommitted_file(
        topic.path, "part-0.parquet", make_arrow_table(schemas.TOPIC, [message])
    )
    write_uncommitted_file(
        warehouse.staging.path,
        "load_date=2026-01-05/part-0.parquet",
        make_arrow_table(schemas.STAGING, [row]),
    )
    topic.publish(make_df(spark, schemas.TOPIC, [message]))
    stage_deliveries(make_df(spark, schemas.TOPIC, [message]), warehouse)
    assert (topic.read().count(), warehouse.staged().count()) == (1, 1)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.new_scratch_path(spark).startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_rejects_cluster_without_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.barograph.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.new_scratch_path(spark)
