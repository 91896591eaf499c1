"""Input tables for the built-in queries, read from an export directory or a warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barograph import schemas
from barograph.sources.files import exists, stream_parquet
from barograph.sources.topic import TOPIC_NAME
from barograph.sources.warehouse import Warehouse


def _table_property(definition: schemas.TableDefinition) -> property:
    return property(
        lambda self: self.read(definition), doc=f"The ``{definition.name}`` table."
    )


@dataclass(frozen=True)
class Dataset:
    """Read-only access to tables, always using their declared schemas.

    ``folder`` either contains a ``<table>.parquet`` file or directory per table, or is a warehouse
    root. A warehouse has every table except responses, recordings, flat readings and city additions.
    """

    spark: SparkSession
    folder: str

    cities = _table_property(schemas.CITIES)
    registry = _table_property(schemas.REGISTRY)
    city_additions = _table_property(schemas.CITY_ADDITIONS)
    current_responses = _table_property(schemas.CURRENT_RESPONSES)
    history_responses = _table_property(schemas.HISTORY_RESPONSES)
    recordings = _table_property(schemas.SERVICE_RECORDINGS)
    readings = _table_property(schemas.READINGS)
    topic = _table_property(schemas.TOPIC)
    staging = _table_property(schemas.STAGING)
    hourly = _table_property(schemas.HOURLY_HISTORY)

    def read(self, definition: schemas.TableDefinition) -> DataFrame:
        """Read a table as a batch DataFrame."""
        df = self.spark.read.schema(definition.schema).parquet(self._path(definition))
        return df.selectExpr(*definition.columns)

    def stream(self, definition: schemas.TableDefinition) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return stream_parquet(self.spark, self._path(definition), definition.schema)

    def _path(self, definition: schemas.TableDefinition) -> str:
        export_path = f"{self.folder}/{definition.name}.parquet"
        warehouse = Warehouse(self.spark, self.folder)
        if not exists(self.spark, warehouse.cities.path):
            return export_path
        warehouse_paths = {
            schemas.CITIES.name: warehouse.cities.path,
            schemas.REGISTRY.name: warehouse.cities.path,
            schemas.TOPIC.name: warehouse.topic_path(TOPIC_NAME),
            schemas.STAGING.name: warehouse.staging.path,
            schemas.HOURLY_HISTORY.name: warehouse.hourly.path,
        }
        return warehouse_paths.get(definition.name, export_path)
