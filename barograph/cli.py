"""Command-line interface with one subcommand per job, for use from a scheduler or a shell."""

from __future__ import annotations

import inspect
import logging
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph import schemas
from barograph.jobs import archive, ingest, refresh, reporting, seed
from barograph.plans.arrivals import find_stale_cities
from barograph.plans.coverage import plan_backfill
from barograph.plans.quality import find_batch_violations
from barograph.plans.requests import (
    DEFAULT_DAYS_BACK,
    HISTORY,
    LIVE,
    build_request_table,
    build_requests_for_calls,
)
from barograph.plans.responses import build_retry_requests
from barograph.queries.catalog import all_queries
from barograph.session import build_session, local_mode_settings
from barograph.sources.database import Database
from barograph.sources.service import FORECAST_URL, HttpTransport, WeatherService
from barograph.sources.topic import TOPIC_NAME, FolderTopic, KafkaTopic, Topic
from barograph.sources.warehouse import DatabaseWarehouse, Warehouse
from barograph.streaming import alerts, facts, monitors
from barograph.streaming.staging import CONSUMER, load_staging

SUCCESS = 0
SOME_CALLS_FAILED = 3
BATCH_HELD_BACK = 4
SOME_FEEDS_SILENT = 5

# Writers for the tables that ``follow`` can update. Each takes the topic stream and the warehouse.
_STREAM_WRITERS: dict[str, Callable[[DataFrame, Warehouse], object]] = {
    "facts": lambda stream, warehouse: facts.follow_facts(
        stream, warehouse.cities.read(), warehouse
    ),
    "latest-conditions": lambda stream, warehouse: facts.follow_latest_conditions(
        stream, warehouse.cities.read(), warehouse
    ),
    "throughput": monitors.follow_throughput,
    "sessions": monitors.follow_feed_sessions,
    "delivery-audit": lambda stream, warehouse: monitors.follow_delivery_audit(
        stream, warehouse.staging.stream(), warehouse
    ),
    "rain-alerts": lambda _, warehouse: alerts.refresh_rain_alerts(warehouse),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barograph").setLevel(logging.INFO)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return SUCCESS
    if options.local:
        spark = build_session(
            f"local[{options.local}]", local_mode_settings(options.local)
        )
    else:
        spark = build_session()
    return options.command(spark, options) or SUCCESS


def _run_init(spark: SparkSession, options: Namespace) -> None:
    report = seed.register_cities(
        _get_warehouse(spark, options), _read_cities(spark, options.cities)
    )
    _show_if_any(report.refused, options.rows)


def _run_ingest(spark: SparkSession, options: Namespace) -> int:
    requests = build_request_table(_read_registry(spark, options), feeds=(LIVE,))
    return _fetch_and_stage(requests, options)


def _run_backfill(spark: SparkSession, options: Namespace) -> int:
    registry = _read_registry(spark, options)
    warehouse = _get_warehouse(spark, options)
    if not options.gaps_before:
        return _fetch_and_stage(
            build_request_table(registry, options.days_back, (HISTORY,)), options
        )
    hourly = warehouse.hourly.read()
    cities = warehouse.cities.read()
    plan = plan_backfill(hourly, cities, options.gaps_before, options.days_back)
    requests = build_requests_for_calls(
        plan.withColumn("feed", F.lit(HISTORY)), registry
    )
    return _fetch_and_stage(requests, options)


def _run_retry(spark: SparkSession, options: Namespace) -> int:
    calls = _get_warehouse(spark, options).call_log.read()
    requests = build_retry_requests(
        calls, _read_registry(spark, options), datetime.now(UTC).date()
    )
    return _fetch_and_stage(requests, options)


def _fetch_and_stage(requests: DataFrame, options: Namespace) -> int:
    spark = requests.sparkSession
    warehouse = _get_warehouse(spark, options)
    topic = _get_topic(spark, options)
    transport = HttpTransport(options.service)
    service = WeatherService(transport, tasks=options.tasks, attempts=options.attempts)
    run_id = options.run or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    landed = ingest.land_responses(requests, service, warehouse.landing(run_id))
    report = ingest.ingest_landed(
        landed, _read_registry(spark, options), topic, warehouse
    )
    per_city = report.publication.per_city.orderBy(
        F.desc("is_total"), "city_name", "feed"
    )
    _show_if_any(per_city, options.rows)
    _show_if_any(report.publication.failures, options.rows)
    return SOME_CALLS_FAILED if report.publication.failed else SUCCESS


def _run_publish(spark: SparkSession, options: Namespace) -> int:
    batch = spark.read.schema(schemas.READINGS.schema).parquet(options.readings)
    violations = find_batch_violations(
        batch, _get_warehouse(spark, options).cities.read()
    )
    if ingest.publish_if_valid(batch, _get_topic(spark, options), *violations):
        return SUCCESS
    for violation_df in violations:
        _show_if_any(violation_df, options.rows)
    return BATCH_HELD_BACK


def _load(spark: SparkSession, options: Namespace) -> None:
    load_staging(
        _get_topic(spark, options).stream(),
        _get_warehouse(spark, options),
        options.consumer,
    )


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    if options.incremental:
        warehouse = _get_parquet_warehouse(spark, options)
        refresh.refresh_incrementally(
            warehouse.staged(), warehouse.cities.read(), warehouse
        )
    else:
        refresh.refresh_warehouse(_get_warehouse(spark, options))


def _run_report(spark: SparkSession, options: Namespace) -> None:
    warehouse = _get_warehouse(spark, options)
    for name, report in reporting.write_reports(
        warehouse, warehouse.cities.read()
    ).items():
        print(name)
        report.show(options.rows, truncate=False)


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    archive.archive_staging(_get_parquet_warehouse(spark, options), options.before)


def _run_follow(spark: SparkSession, options: Namespace) -> None:
    message_stream = _get_topic(spark, options).stream()
    _STREAM_WRITERS[options.table](
        message_stream, _get_parquet_warehouse(spark, options)
    )


def _run_stale(spark: SparkSession, options: Namespace) -> int:
    warehouse = _get_warehouse(spark, options)
    stale = find_stale_cities(
        warehouse.staged(), warehouse.cities.read(), options.hours, options.as_of
    )
    return SOME_FEEDS_SILENT if _show_if_any(stale, options.rows) else SUCCESS


def _run_query(spark: SparkSession, options: Namespace) -> None:
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    database = Database.from_settings(spark)
    if database:
        return DatabaseWarehouse(database, options.warehouse)
    return Warehouse(spark, options.warehouse, options.catalog_prefix)


def _get_parquet_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if Database.from_settings(spark):
        raise SystemExit(
            "This job rewrites single dates, and needs a warehouse in Parquet"
        )
    return _get_warehouse(spark, options)


def _get_topic(spark: SparkSession, options: Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(spark, options.kafka, options.topic, options.batch_messages)
    return FolderTopic(spark, _get_warehouse(spark, options).topic_path(options.topic))


def _read_registry(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.registry:
        return _read_cities(spark, options.registry)
    return (
        _get_warehouse(spark, options).cities.read().select(*schemas.REGISTRY.columns)
    )


def _read_cities(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(schemas.REGISTRY.schema)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, escape='"')
    return reader.parquet(path)


def _show_if_any(rows: DataFrame, count: int) -> bool:
    if has_rows := not rows.isEmpty():
        rows.show(count, truncate=False)
    return has_rows


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "barograph", description="A weather warehouse on Apache Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine only"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, description: str, *parents: ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_parser = _build_warehouse_parser()
    topic_parser = _build_topic_parser()
    service_parser = _build_service_parser()

    init_parser = add_command(
        "init",
        _run_init,
        "create the tables and add new cities to the dimension",
        warehouse_parser,
    )
    init_parser.add_argument(
        "cities", help="CSV or Parquet with city_name, latitude and longitude"
    )

    add_command(
        "ingest",
        _run_ingest,
        "fetch, publish and stage current weather",
        warehouse_parser,
        topic_parser,
        service_parser,
    )

    backfill_parser = add_command(
        "backfill",
        _run_backfill,
        "fetch, publish and stage past weather",
        warehouse_parser,
        topic_parser,
        service_parser,
    )
    backfill_parser.add_argument("--days-back", type=int, default=DEFAULT_DAYS_BACK)
    backfill_parser.add_argument(
        "--gaps-before",
        type=date.fromisoformat,
        metavar="TODAY",
        help="ask only for the cities and days that the hourly fact lacks",
    )

    add_command(
        "retry",
        _run_retry,
        "repeat the failed calls that may pass",
        warehouse_parser,
        topic_parser,
        service_parser,
    )

    publish_parser = add_command(
        "publish",
        _run_publish,
        "check a batch of readings and publish it",
        warehouse_parser,
        topic_parser,
    )
    publish_parser.add_argument(
        "readings", help="Parquet with the ten columns of a flat reading"
    )

    load_parser = add_command(
        "load", _load, "drain the topic into staging", warehouse_parser, topic_parser
    )
    load_parser.add_argument(
        "--consumer", default=CONSUMER, help="a new name replays the topic"
    )

    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        "rebuild the hourly and the daily fact",
        warehouse_parser,
    )
    refresh_parser.add_argument(
        "--incremental", action="store_true", help="apply new rows only"
    )

    add_command(
        "report",
        _run_report,
        "store and print the five standard reports",
        warehouse_parser,
    )

    archive_parser = add_command(
        "archive",
        _run_archive,
        "move old staging rows to the archive",
        warehouse_parser,
    )
    archive_parser.add_argument(
        "before", type=date.fromisoformat, help="the first UTC load date to keep"
    )

    follow_parser = add_command(
        "follow",
        _run_follow,
        "bring a table up to date with the topic",
        warehouse_parser,
        topic_parser,
    )
    follow_parser.add_argument("table", choices=_STREAM_WRITERS)

    stale_parser = add_command(
        "stale",
        _run_stale,
        "list the cities whose feed has fallen silent",
        warehouse_parser,
    )
    stale_parser.add_argument(
        "--hours", type=int, default=2, help="how long a silence counts"
    )
    stale_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
    )

    add_command("list", None, "list the ready-made queries")

    query_parser = add_command(
        "query", _run_query, "run a ready-made query over a folder of tables"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "data", help="a warehouse, or a folder with a <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result, instead of printing it"
    )
    return parser


def _build_warehouse_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("warehouse", help="the warehouse's root folder")
    parser.add_argument(
        "--catalog-prefix", help="also register the tables for Spark SQL"
    )
    return parser


def _build_topic_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="without it, the topic is a folder"
    )
    parser.add_argument("--topic", default=TOPIC_NAME)
    parser.add_argument(
        "--batch-messages",
        type=int,
        default=KafkaTopic.messages_per_batch,
        help="from Kafka",
    )
    return parser


def _build_service_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--service", default=FORECAST_URL, metavar="URL")
    parser.add_argument(
        "--registry", help="the cities to fetch, if not those of the dimension"
    )
    parser.add_argument(
        "--tasks", type=int, default=WeatherService.tasks, help="calling at once"
    )
    parser.add_argument(
        "--attempts", type=int, default=WeatherService.attempts, help="per call"
    )
    parser.add_argument(
        "--run", help="a repeated run name makes only the calls that it lacks"
    )
    return parser
