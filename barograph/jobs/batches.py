"""Load a batch of flat readings, quarantining invalid rows instead of rejecting the whole batch."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.operators.constraints import ConstraintViolation
from barograph.plans.quality import LOADED, classify_batch_rows, find_batch_violations
from barograph.schemas import READINGS, REJECTED_READINGS
from barograph.session import cached, run_concurrently
from barograph.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Row counts by outcome, and the contents of the target and quarantine tables."""

    outcomes: dict[str, int]
    loaded: DataFrame
    refused: DataFrame


def load_checked_batch(
    batch: DataFrame, cities: DataFrame, warehouse: Warehouse, batch_name: str
) -> BatchReport:
    """Write each row unchanged to the target table, or to quarantine with a rejection reason.

    The target is written only if it passes the null, duplicate and orphan checks. Both tables are
    scoped to ``batch_name`` and fully overwritten, so the load is idempotent.
    """
    spark = warehouse.spark
    target, quarantine = (
        warehouse.batch_table(batch_name, spec)
        for spec in (READINGS, REJECTED_READINGS)
    )
    with cached(classify_batch_rows(batch, cities)) as classified_df:
        outcome_counts = dict(classified_df.groupBy("outcome").count().collect())
        is_loaded = F.col("outcome") == LOADED
        checks = [
            violation_df.count
            for violation_df in find_batch_violations(
                classified_df.filter(is_loaded), cities
            )
        ]
        violation_counts = dict(
            zip(("nulls", "repeats", "orphans"), run_concurrently(spark, *checks))
        )
        if any(violation_counts.values()):
            raise ConstraintViolation(violation_counts)
        run_concurrently(
            spark,
            lambda: quarantine.replace(classified_df.filter(~is_loaded)),
            lambda: target.replace(classified_df.filter(is_loaded)),
        )
    log.info("Rows of the batch %s by outcome: %s", batch_name, outcome_counts)
    return BatchReport(outcome_counts, target.read(), quarantine.read())
