"""Hadoop file system utilities for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import json
import re
import secrets
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

BATCH_BYTES_SETTING = "spark.barograph.batchBytes"
DEFAULT_BATCH_BYTES = 4 * 2**30


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_modification_times(spark: SparkSession, directory: str) -> dict[str, float]:
    """Map each file name to its modification time in seconds, per the storage system's clock."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(hadoop_path)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


class UniqueFile:
    """An empty, uniquely named file in ``directory`` that only this instance writes or deletes."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self.name = uuid.uuid4().hex
        self._file_system, self._location = _resolve_hadoop_path(
            spark, f"{directory}/{self.name}"
        )

    def touch(self) -> None:
        """Create or overwrite the file."""
        self._file_system.create(self._location, True).close()

    def remove(self) -> None:
        """Delete the file."""
        self._file_system.delete(self._location, False)


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary directory that is deleted on success and left in place on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def isolated_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Return a writer that commits only its own output files.

    All Spark jobs stage completed task output under ``_temporary/0``, so by default an append also
    commits files left by a killed job. A random attempt ID gives this write its own directory.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return df.write.mode(mode).option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, oldest file first.

    Micro-batches are limited to ``files_per_batch`` files if set, or else to the session's byte
    limit. This splits a backlog into several batches, so an interruption loses only one's work.
    """
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    parent, _, name = re.sub(r"([\\{}\[\]*?,])", r"\\\1", path.rstrip("/")).rpartition(
        "/"
    )
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


@dataclass(frozen=True)
class ProgressMarker:
    """A small JSON file that records a job's progress.

    A marker left partially written by a crash is treated as missing. Jobs only use markers to skip
    idempotent work, so this causes reprocessing but never data loss.
    """

    spark: SparkSession
    path: str

    def read(self) -> Any:
        """Return the stored value, or None if the marker is missing or corrupt."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        finally:
            stream.close()

    def write(self, value: Any) -> None:
        """Overwrite the stored value."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
