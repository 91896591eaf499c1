"""Run the end-to-end pipeline, from recorded responses to reports, as a single job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barograph.jobs.ingest import IngestReport, ingest_calls
from barograph.jobs.refresh import RefreshReport, refresh_warehouse
from barograph.jobs.reporting import write_reports
from barograph.jobs.seed import import_cities
from barograph.plans.responses import (
    validate_history_responses,
    validate_live_responses,
)
from barograph.session import run_concurrently
from barograph.sources.dataset import Dataset
from barograph.sources.topic import Topic
from barograph.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """Results of each pipeline stage, and the written reports keyed by name."""

    ingest: IngestReport
    refresh: RefreshReport
    reports: dict[str, DataFrame]


def run_all(dataset: Dataset, topic: Topic, warehouse: Warehouse) -> RunReport:
    """Initialise the warehouse, publish and stage both feeds, refresh the facts and write reports.

    Safe to rerun after a failure at any stage: republished readings are duplicated in staging and
    deduplicated by the refresh.
    """
    warehouse.create()
    history, live = run_concurrently(
        warehouse.spark,
        lambda: validate_history_responses(dataset.history_responses, dataset.registry),
        lambda: validate_live_responses(dataset.current_responses, dataset.registry),
    )
    ingest_report, _ = run_concurrently(
        warehouse.spark,
        lambda: ingest_calls(history.unionByName(live), topic, warehouse),
        lambda: import_cities(warehouse, dataset.cities),
    )
    refresh_report = refresh_warehouse(warehouse)
    return RunReport(
        ingest_report, refresh_report, write_reports(warehouse, warehouse.cities.read())
    )
