"""Tests that leases serialize concurrent jobs and expire when the holder crashes."""

from __future__ import annotations

import multiprocessing
import os
import time
from functools import partial

import pytest

from barograph import schemas
from barograph.session import build_session, run_concurrently, local_mode_settings
from barograph.sources.lease import (
    ACQUIRE_TIMEOUT_SETTING,
    LEASE_DURATION_SETTING,
    Lease,
    LeaseLostError,
)
from barograph.sources.topic import FolderTopic
from barograph.streaming.staging import load_staging
from tests.builders import make_delivery, make_df, make_payload


def test_lease_enforces_mutual_exclusion(spark, tmp_path):
    active_holders, holder_counts = [], []

    def hold_lease() -> None:
        with Lease(spark, str(tmp_path)):
            active_holders.append(None)
            time.sleep(0.05)
            holder_counts.append(len(active_holders))
            active_holders.pop()

    run_concurrently(spark, *[hold_lease] * 6)
    assert holder_counts == [1] * 6 and not list(tmp_path.iterdir())


def test_stale_lease_expires_and_active_lease_blocks_acquisition(
    spark, tmp_path, setting
):
    setting(LEASE_DURATION_SETTING, 2)
    setting(ACQUIRE_TIMEOUT_SETTING, 3)
    (tmp_path / "dead").touch()
    os.utime(tmp_path / "dead", (0, time.time() - 1.5))
    with Lease(spark, str(tmp_path)), pytest.raises(TimeoutError), Lease(
        spark, str(tmp_path)
    ):
        pass


def hold_until_killed(folder: str, is_held) -> None:
    spark = build_session(
        "local[1]", {**local_mode_settings(1), LEASE_DURATION_SETTING: "2"}
    )
    with Lease(spark, folder):
        is_held.set()
        time.sleep(300)


def test_other_process_holds_lease_until_killed(spark, tmp_path, setting):
    setting(LEASE_DURATION_SETTING, 2)
    setting(ACQUIRE_TIMEOUT_SETTING, 3)
    mp_context = multiprocessing.get_context("spawn")
    is_held = mp_context.Event()
    holder = mp_context.Process(target=hold_until_killed, args=(str(tmp_path), is_held))
    holder.start()
    try:
        assert is_held.wait(60)
        with pytest.raises(TimeoutError), Lease(spark, str(tmp_path)):
            pass
    finally:
        holder.kill()
        holder.join()
    with Lease(spark, str(tmp_path)) as lease:
        lease.confirm()


def test_missed_renewal_raises_lease_lost_error(spark, tmp_path, setting, monkeypatch):
    setting(LEASE_DURATION_SETTING, 0.1)
    monkeypatch.setattr(Lease, "_keep_renewing", lambda _: None)
    with pytest.raises(LeaseLostError), Lease(spark, str(tmp_path)):
        time.sleep(0.2)


def test_concurrent_publishers_and_loaders_do_not_lose_messages(
    spark, topic, warehouse, monkeypatch
):
    original_next_offsets = FolderTopic._next_offsets

    def slow_next_offsets(self):
        offsets = original_next_offsets(self)
        time.sleep(1)
        return offsets

    def publish_and_load(job_name: str) -> None:
        rows = [
            make_delivery(0, make_payload("Alder", job=job_name, number=i))
            for i in range(100)
        ]
        topic.publish(make_df(spark, schemas.TOPIC, rows))
        load_staging(topic.stream(), warehouse, consumer=job_name)

    monkeypatch.setattr(FolderTopic, "_next_offsets", slow_next_offsets)
    run_concurrently(
        spark,
        partial(publish_and_load, "hourly"),
        partial(publish_and_load, "backfill"),
    )
    count_exprs = "count(*)", "count(DISTINCT id)", "count(DISTINCT raw_payload)"
    assert warehouse.staged().selectExpr(*count_exprs).first() == (200, 200, 200)
