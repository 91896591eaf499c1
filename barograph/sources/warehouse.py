"""Warehouse layout: the staging area and star schema under one root directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph import schemas
from barograph.session import new_scratch_path
from barograph.sources.database import Database
from barograph.sources.files import ProgressMarker
from barograph.sources.lease import Lease
from barograph.sources.table import Table


class Warehouse:
    """The tables for one topic's readings, and the checkpoints of the jobs that load them.

    If ``catalog_prefix`` is set, the tables are also registered in the catalog namespaces
    ``<prefix>_staging`` and ``<prefix>_warehouse``.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        if catalog_prefix is not None and not re.fullmatch(
            r"\w+", catalog_prefix, re.ASCII
        ):
            raise ValueError(f"Not a valid catalog prefix: {catalog_prefix!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix
        self.staging = self.table("staging", schemas.STAGING)
        self.archive = self.table("staging", schemas.STAGING_ARCHIVE)
        self.quarantine = self.table("staging", schemas.QUARANTINE)
        self.call_log = self.table("staging", schemas.CALL_LOG)
        self.sketches = self.table("staging", schemas.SKETCHES)
        self.cities = self.table("warehouse", schemas.CITIES)
        self.hourly = self.table("warehouse", schemas.HOURLY_FACT)
        self.daily = self.table("warehouse", schemas.DAILY_FACT)

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared scratch directory."""
        root = new_scratch_path(spark)
        prefix = root.rpartition("/")[2].replace("-", "_")
        return cls(spark, root, prefix if in_catalog else None)

    def table(self, area: str, definition: schemas.TableDefinition) -> Table:
        """Return a table in ``area``, which determines its parent directory and namespace."""
        namespace = f"{self.catalog_prefix}_{area}" if self.catalog_prefix else None
        return Table(self.spark, definition, f"{self.root}/{area}", namespace)

    def create(self) -> None:
        """Create any missing staging, dimension and fact tables, preserving existing rows."""
        for table in (self.staging, self.cities, self.hourly, self.daily):
            table.create()

    def staged(self, after: str | None = None) -> DataFrame:
        """Read staging and archived rows, optionally only for load dates later than ``after``."""
        dates = [day for day in self.load_dates() if day > after] if after else None
        return self.staging.read(dates).unionByName(self.archive.read(dates))

    def load_dates(self) -> list[str]:
        """Return the sorted UTC load dates of the staging and archive partitions."""
        return sorted({*self.staging.partitions(), *self.archive.partitions()})

    def highest_staging_id(self, after: str | None = None) -> int:
        """Return an upper bound on the IDs of the rows in :meth:`staged`."""
        return self.staged(after).agg(F.max("id")).first()[0] or 0

    def landing(self, run_id: str) -> Table:
        """Return the landing table for the responses fetched by one feed run."""
        return Table(
            self.spark, schemas.LANDED_RESPONSES, f"{self.root}/landing/{run_id}"
        )

    def batch_table(
        self, batch_name: str, definition: schemas.TableDefinition
    ) -> Table:
        """Return a table scoped to a named batch of flat readings."""
        return Table(self.spark, definition, f"{self.root}/batches/{batch_name}")

    def lease(self, name: str) -> Lease:
        """Return the lease that a job must acquire before writing to the named resource."""
        return Lease(self.spark, f"{self.root}/leases/{name}")

    def topic_path(self, name: str) -> str:
        """Return the storage path for a topic when no broker is used."""
        return f"{self.root}/topics/{name}"

    def report_path(self, name: str) -> str:
        """Return the output path for a report."""
        return f"{self.root}/reports/{name}"

    def progress_path(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/progress/{job_name}"

    def marker(self, name: str) -> ProgressMarker:
        """Return the progress marker for a batch job."""
        return ProgressMarker(self.spark, f"{self.root}/progress/{name}.json")


class DatabaseWarehouse(Warehouse):
    """A warehouse whose staging, dimension and fact tables are in a relational database.

    Everything else is stored under ``root``. It supports jobs that read, append to or overwrite
    whole tables: seeding, ingestion, full refresh and reporting.
    """

    def __init__(self, database: Database, root: str):
        super().__init__(database.spark, root)
        self.database = database
        self.staging = database.staging
        self.cities = database.cities
        self.hourly = database.hourly
        self.daily = database.daily

    def create(self) -> None:
        """Create any missing database schemas and tables, preserving existing rows."""
        self.database.create()

    def staged(self, after: str | None = None) -> DataFrame:
        """Read staging rows, optionally only for load dates later than ``after``."""
        df = self.staging.read()
        return df.filter(schemas.STAGING.partitioning.derive() > after) if after else df

    def load_dates(self) -> list[str]:
        """Return an empty list, since the database uses indexes instead of date partitions."""
        return []

    def highest_staging_id(self, after: str | None = None) -> int:
        """Return the overall maximum staging ID, ignoring ``after``. This needs no table scan."""
        return max(self.database.staging.id_range())
