"""Initialise the warehouse and seed the city dimension."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.operators.constraints import audit, enforce
from barograph.operators.numbering import number_rows
from barograph.plans.dimension import find_new_cities, find_rejected_additions
from barograph.schemas import CITIES, CITY_NAMES
from barograph.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeedReport:
    """The number of cities inserted, and the entries rejected for missing values."""

    inserted: int
    refused: DataFrame


def init_warehouse(warehouse: Warehouse, additions: DataFrame) -> SeedReport:
    """Create missing tables and insert cities whose names are not yet in the dimension.

    Existing cities keep their ids and coordinates. New cities get the next ids, in entry order.
    """
    warehouse.create()
    cities = warehouse.cities.read()
    max_id = cities.agg(F.max("city_id")).first()[0] or 0
    new_cities = number_rows(find_new_cities(additions, cities), "city_id", max_id + 1)
    report = SeedReport(new_cities.count(), find_rejected_additions(additions))
    if report.inserted:
        warehouse.cities.append(new_cities)
    log.info(
        "Inserted %d cities, refused %d entries",
        report.inserted,
        report.refused.count(),
    )
    return report


def register_cities(warehouse: Warehouse, registry: DataFrame) -> SeedReport:
    """Assign entry numbers to ``registry`` in row order, then run :func:`init_warehouse`."""
    return init_warehouse(warehouse, number_rows(registry, "entry_no", 1))


def import_cities(warehouse: Warehouse, cities: DataFrame) -> None:
    """Insert cities with preassigned ids into the dimension, skipping names that already exist."""
    existing_cities = warehouse.cities.read()
    new_cities = cities.join(existing_cities, "city_name", "left_anti")
    all_cities = existing_cities.unionByName(new_cities)
    enforce(audit(all_cities, CITIES), audit(all_cities, CITY_NAMES))
    warehouse.cities.append(new_cities)
