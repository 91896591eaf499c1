"""Write the standard reports and the daily sketches of the staging table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from barograph.plans.reports import standard_reports
from barograph.plans.sketches import build_reading_sketches
from barograph.session import run_concurrently
from barograph.sources.warehouse import Warehouse


def write_reports(warehouse: Warehouse, cities: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the five standard reports from the fact tables and return the written results.

    Reading a report's files in filename order preserves its row order.
    """
    reports = standard_reports(warehouse.hourly.read(), warehouse.daily.read(), cities)

    def write_report(name: str) -> DataFrame:
        path = warehouse.report_path(name)
        reports[name].write.mode("overwrite").parquet(path)
        return warehouse.spark.read.schema(reports[name].schema).parquet(path)

    written_reports = run_concurrently(
        warehouse.spark, *[partial(write_report, name) for name in reports]
    )
    return dict(zip(reports, written_reports, strict=True))


def write_sketches(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write sketches for each load date in ``staging`` and return the full sketch table.

    Pass complete date partitions. Other dates are unchanged, so a daily run need only scan one day.
    """
    warehouse.sketches.replace_partitions(build_reading_sketches(staging))
    return warehouse.sketches.read()
