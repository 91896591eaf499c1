"""Hourly and backfill ingestion: fetch from the service, publish to the topic and load staging."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.operators.numbering import number_rows
from barograph.plans.messages import encode_readings, encode_raw_readings
from barograph.plans.requests import DEFAULT_DAYS_BACK, HISTORY, LIVE
from barograph.plans.responses import (
    failures,
    validate_history_responses,
    validate_live_responses,
    compute_publish_metrics,
    extract_raw_readings,
)
from barograph.session import run_concurrently, materialize, choose_task_count
from barograph.sources.chunks import in_chunks
from barograph.sources.service import Service
from barograph.sources.table import Table
from barograph.sources.topic import Topic
from barograph.sources.warehouse import Warehouse
from barograph.streaming.staging import LoadReport, load_staging

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Totals, failed calls and per-city counts for one publish step."""

    responses: int
    failed: int
    published: int
    failures: DataFrame
    per_city: DataFrame

    def log(self, max_rows: int = 20) -> None:
        """Log feed totals, then city counts, up to ``max_rows``. See ``per_city`` for all rows."""
        if log.isEnabledFor(logging.INFO):
            for row in self.per_city.orderBy(
                F.desc("is_total"), "city_name", "feed"
            ).take(max_rows):
                name = "all cities" if row.is_total else row.city_name
                log.info(
                    "Published %d %s readings for %s", row.published, row.feed, name
                )


@dataclass(frozen=True)
class IngestReport:
    """Results of publishing to the topic and loading it into staging."""

    publication: PublishReport
    load: LoadReport


def land_responses(requests: DataFrame, service: Service, landing: Table) -> DataFrame:
    """Call the service, append each response body or failure to ``landing``, and return its rows.

    ``landing`` is scoped to one run. Responses are written in chunks, and a rerun skips requests
    that have already landed.
    """
    landed = landing.read()
    key_cols = ["city_name", "feed"]
    next_id = (landed.agg(F.max("request_id")).first()[0] or 0) + 1
    pending_requests = requests.join(landed, key_cols, "left_anti")
    for chunk in in_chunks(pending_requests, key_cols, service.calls_per_landing):
        responses = number_rows(service.fetch(chunk), "request_id", next_id)
        landing.append(responses)
        next_id += chunk.count()
    return landing.read()


def ingest_landed(
    landed: DataFrame, registry: DataFrame, topic: Topic, warehouse: Warehouse
) -> IngestReport:
    """Ingest the history and live responses written by :func:`land_responses`."""
    history = validate_history_responses(
        landed.filter(F.col("feed") == HISTORY), registry
    )
    live = validate_live_responses(landed.filter(F.col("feed") == LIVE), registry)
    return ingest_calls(history.unionByName(live), topic, warehouse)


def ingest_current(
    responses: DataFrame, registry: DataFrame, topic: Topic, warehouse: Warehouse
) -> IngestReport:
    """Run the hourly job: publish one reading per valid response, then drain the topic to staging."""
    return ingest_calls(validate_live_responses(responses, registry), topic, warehouse)


def backfill_history(
    responses: DataFrame,
    registry: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    days_back: int = DEFAULT_DAYS_BACK,
) -> IngestReport:
    """Run the backfill: publish past hourly readings from valid responses, then drain the topic."""
    return ingest_calls(
        validate_history_responses(responses, registry, days_back), topic, warehouse
    )


def ingest_calls(calls: DataFrame, topic: Topic, warehouse: Warehouse) -> IngestReport:
    """Publish and stage readings from successful calls, and log the outcome of every call."""
    calls = materialize(calls.drop("entries"))

    def log_calls() -> None:
        with warehouse.lease("call_log"):
            warehouse.call_log.append(
                calls.withColumn("logged_at", F.current_timestamp())
            )

    spark = warehouse.spark
    publish_report, message_stream = run_concurrently(
        spark, lambda: publish_calls(calls, topic), topic.stream
    )
    load_report, *_ = run_concurrently(
        spark,
        lambda: load_staging(message_stream, warehouse),
        log_calls,
        publish_report.log,
    )
    return IngestReport(publish_report, load_report)


def publish_calls(calls: DataFrame, topic: Topic) -> PublishReport:
    """Publish readings from successful calls. Failed calls are reported and do not block the rest.

    History is published before live, each in request order. The refresh breaks fetch-time ties by
    topic offset, so with a folder topic it keeps the same record as ``merge_feeds``. Kafka
    interleaves writes from concurrent tasks, so its tie-breaking is non-deterministic.
    """
    calls_by_reason = Counter()
    readings_by_feed = Counter()
    outcomes = calls.groupBy("feed", "reason").agg(F.count("*"), F.sum("published"))
    for feed, reason, call_count, reading_count in outcomes.collect():
        calls_by_reason[reason] += call_count
        readings_by_feed[feed] += reading_count

    feed_dfs = [
        _partition_and_sort_calls(calls, feed, readings_by_feed[feed])
        for feed in (HISTORY, LIVE)
        if readings_by_feed[feed]
    ]
    if feed_dfs:
        topic.publish(
            encode_raw_readings(
                extract_raw_readings(reduce(DataFrame.unionByName, feed_dfs))
            )
        )

    success_count = calls_by_reason.pop(None, 0)
    log.info(
        "Published %d readings from %d calls", readings_by_feed.total(), success_count
    )
    if calls_by_reason:
        log.warning(
            "%d calls failed: %s", calls_by_reason.total(), dict(calls_by_reason)
        )
    return PublishReport(
        responses=success_count + calls_by_reason.total(),
        failed=calls_by_reason.total(),
        published=readings_by_feed.total(),
        failures=failures(calls),
        per_city=compute_publish_metrics(calls),
    )


def publish_if_valid(batch: DataFrame, topic: Topic, *violations: DataFrame) -> bool:
    """Publish a batch of flat readings if it has no violations. Return whether it was published."""
    if not all(violation_df.isEmpty() for violation_df in violations):
        log.warning("The batch was held back, because a check found violations")
        return False
    topic.publish(encode_readings(batch))
    return True


def _partition_and_sort_calls(
    calls: DataFrame, feed: str, reading_count: int
) -> DataFrame:
    """Range-partition and sort a feed's calls by request id, sizing partitions by reading count."""
    num_partitions = choose_task_count(calls.sparkSession, reading_count)
    partitioned_df = calls.filter(F.col("feed") == feed).repartitionByRange(
        num_partitions, "request_id"
    )
    return partitioned_df.sortWithinPartitions("request_id")
