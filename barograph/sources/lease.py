"""Mutual exclusion between jobs using only shared storage."""

from __future__ import annotations

import random
import threading
import time

from pyspark.sql import SparkSession

from barograph.sources import files

LEASE_DURATION_SETTING = "spark.barograph.lease.termSeconds"
ACQUIRE_TIMEOUT_SETTING = "spark.barograph.lease.patienceSeconds"


class LeaseLostError(RuntimeError):
    """The lease expired before it was renewed, so another job may have written concurrently."""


class Lease:
    """A context manager that holds an exclusive lock across threads, processes and machines.

    A job creates its own lock file in ``lock_dir``, then lists the directory. If it finds another
    unexpired file, it deletes its own and retries with backoff. When two jobs race, the last to
    list always sees the other, so no atomic file operation is needed. The holder renews its file in
    the background. A crashed job's file expires after one lease duration, per the storage clock.
    """

    def __init__(self, spark: SparkSession, lock_dir: str) -> None:
        self._spark, self._folder = spark, lock_dir
        self._term = float(spark.conf.get(LEASE_DURATION_SETTING, "120"))
        self._patience = float(spark.conf.get(ACQUIRE_TIMEOUT_SETTING, "21600"))
        self._claim = files.UniqueFile(spark, lock_dir)
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._renewed_at = 0.0

    def __enter__(self) -> Lease:
        deadline = time.monotonic() + self._patience
        backoff_seconds = 0.05
        while not self._try_to_take():
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"Another job still holds the lease in {self._folder}"
                )
            time.sleep(random.uniform(0, backoff_seconds))
            backoff_seconds = min(1.2 * backoff_seconds, 10)
        self._renewer.start()
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._released.set()
        self._renewer.join()
        self._claim.remove()
        if exc_type is None:
            self.confirm()

    def confirm(self) -> None:
        """Raise ``LeaseLostError`` if the lease expired at any point. Call this before writing."""
        if self._has_lapsed():
            raise LeaseLostError(
                f"The lease in {self._folder} lapsed; check what was written under it"
            )

    def _try_to_take(self) -> bool:
        self._renewed_at = time.monotonic()
        self._claim.touch()
        mtimes = files.get_modification_times(self._spark, self._folder)
        now = mtimes.pop(self._claim.name)
        if is_contended := any(now - mtime < self._term for mtime in mtimes.values()):
            self._claim.remove()
        return not is_contended

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._term / 4):
            started_at = time.monotonic()
            self._claim.touch()
            if self._has_lapsed():
                return
            self._renewed_at = started_at

    def _has_lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at >= self._term
