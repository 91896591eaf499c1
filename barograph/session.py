"""Spark session configuration and helpers for checkpointing and caching intermediate results."""

from __future__ import annotations

import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARSE_TASKS_SETTING = "spark.barograph.parseTasks"

# About 10 MB at six numeric columns per row, matching Spark's default broadcast threshold.
DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_ROWS_SETTING = "spark.barograph.broadcastRows"

# Task size bounds: smaller tasks aren't worth the overhead, and larger ones should be split.
_MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 1_000_000

_MAX_CONCURRENT_ACTIONS = 16

# These settings tune performance and checkpoint cleanup. They do not affect results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A stream reuses a few hundred generated classes in every micro-batch. These two settings let
    # them compile once, avoiding cache eviction and recompilation for the stream's own session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` chooses the cluster."""
    builder = SparkSession.builder.appName("barograph")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def local_mode_settings(cores: int) -> dict[str, str]:
    """Return settings for small tables in local mode, giving each stage about one task per core."""
    return {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        PARSE_TASKS_SETTING: str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="barograph-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/barograph-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss.

    A checkpointed aggregate is reshuffled for a join, so Spark can split skewed keys on the other side.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow numeric DataFrame and add a broadcast hint if its row count allows.

    A checkpoint inherits its plan's size estimate, which is far too high for the output of a join.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df.hint("broadcast")
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Count a materialized, narrow numeric DataFrame and check it against the broadcast row limit."""
    return materialized_df.count() <= get_broadcast_row_limit(
        materialized_df.sparkSession
    )


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the row limit for broadcasting narrow numeric DataFrames, or -1 if disabled."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def get_broadcast_byte_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or -1 if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(
    spark: SparkSession, rows: int, most_per_task: int = MAX_ROWS_PER_TASK
) -> int:
    """Scale the task count with ``rows``: up to one per core, or more to respect ``most_per_task``."""
    useful_parallelism = min(
        rows // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return max(1, useful_parallelism, math.ceil(rows / most_per_task))


def repartition_for_fan_out(
    rows: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition before a fan-out, since Spark otherwise sizes tasks by their input alone."""
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), min_partitions), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block. Lost partitions are recomputed, so the plan must be deterministic."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's top-level package by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name.partition(".")[0]])
