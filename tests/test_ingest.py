"""Tests for ingestion from the weather API to the topic. All responses are synthetic."""

from __future__ import annotations

import io
import json
from datetime import date, timedelta
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barograph import schemas
from barograph.jobs import ingest
from barograph.plans import quality, requests, responses
from barograph.plans.messages import decode_readings, with_flat_reading
from barograph.session import run_concurrently
from barograph.sources import service
from barograph.sources.service import HttpTransport, WeatherService
from barograph.sources.topic import KafkaTopic, from_kafka_records
from barograph.streaming import staging
from barograph.streaming.staging import LoadReport, load_staging
from tests.builders import ABSENT, CITIES, NOON, make_df, make_measures
from tests.comparison import assert_rows, collect_rows
from tests.stand_ins import FakeWeatherService, make_hourly_arrays

READING = ("Alder", 1.0, 2.0, "as given", "2026-01-05T12:00", 5.0, 80.0, 0.0, 0, 10.0)


@pytest.fixture
def registry(spark):
    return make_df(spark, schemas.REGISTRY, [city[1:] for city in CITIES])


def make_history_responses(spark, *calls):
    rows = [
        (request_id, "Alder", days_back, NOON, 200, json.dumps({"hourly": arrays}))
        for request_id, (days_back, arrays) in enumerate(calls)
    ]
    return make_df(spark, schemas.HISTORY_RESPONSES, rows)


def hours(count: int) -> dict[str, list]:
    return make_hourly_arrays([f"hour {i}" for i in range(count)])


@pytest.mark.parametrize(
    ("answers", "status", "attempts"),
    [
        ([200], 200, 1),
        ([404], 404, 1),
        ([None, 429, 200], 200, 3),
        ([500, 503, None], None, 3),
    ],
)
def test_call_retries_only_transient_failures(monkeypatch, answers, status, attempts):
    status_codes, backoff_delays = iter(answers), []
    monkeypatch.setattr(service.time, "sleep", backoff_delays.append)

    def fake_transport(parameters, timeout):
        status_code = next(status_codes)
        if status_code is None:
            raise TimeoutError
        return status_code, "body"

    result = WeatherService(fake_transport).call({}, 15)
    assert (result["http_status"], result["attempts"]) == (status, attempts)
    assert (result["error"] is None) == (status is not None)
    assert backoff_delays == [1.0, 2.0][: attempts - 1]


def test_transport_returns_http_error_as_response(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 400, "refused", {}, io.BytesIO(f"{url} {timeout}".encode())
        )

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    response = HttpTransport("https://weather.invalid/v1")({"current": "a,b"}, 15)
    assert response == (400, "https://weather.invalid/v1?current=a%2Cb 15")


def test_responses_land_once_and_rerun_fetches_only_missing(warehouse, registry):
    landing = warehouse.landing("run")
    requests_df = requests.build_request_table(registry, days_back=2)
    flaky_service = WeatherService(
        FakeWeatherService(silent_latitude=51.0), tasks=2, backoff_seconds=0
    )
    first_run = collect_rows(
        ingest.land_responses(
            requests_df.filter("city_name <> 'Cedar'"), flaky_service, landing
        )
    )
    landed_df = ingest.land_responses(
        requests_df, WeatherService(FakeWeatherService(), tasks=2), landing
    )

    assert set(first_run) < set(collect_rows(landed_df))
    assert sorted(row.request_id for row in landed_df.collect()) == [1, 2, 3, 4, 5, 6]
    assert_rows(
        landed_df.filter("feed = 'history'").select(
            "city_name", "http_status", "attempts", "error"
        ),
        [
            ("Alder", 200, 1, None),
            ("Birch", None, 3, "TimeoutError('no answer within 30 s')"),
            ("Cedar", 200, 1, None),
        ],
    )
    bodies = dict(
        collect_rows(landed_df.filter("city_name = 'Alder'").select("feed", "body"))
    )
    location_params = {"latitude": "50.0", "longitude": "8.0", "timezone": "auto"}
    expected_measures = ",".join(schemas.MEASURES)
    assert json.loads(bodies["live"])["asked"] == {
        **location_params,
        "current": expected_measures,
    }
    assert json.loads(bodies["history"])["asked"] == {
        **location_params,
        **{"hourly": expected_measures, "past_days": "2", "forecast_days": "1"},
    }


def test_interrupted_run_retries_only_unlanded_requests(spark, warehouse):
    registry_df = make_df(
        spark, schemas.REGISTRY, [(f"Town {n}", float(n), 0.0) for n in range(30)]
    )
    landing = warehouse.landing("run")
    requests_df = requests.build_request_table(registry_df, feeds=("live",))
    chunk_sizes = []

    def fail_on_third_chunk(chunk_df):
        chunk_sizes.append(chunk_df.count())
        if len(chunk_sizes) == 3:
            raise InterruptedError
        return WeatherService(FakeWeatherService(), tasks=2).fetch(chunk_df)

    flaky_service = SimpleNamespace(calls_per_landing=10, fetch=fail_on_third_chunk)
    with pytest.raises(InterruptedError):
        ingest.land_responses(requests_df, flaky_service, landing)
    assert landing.read().count() == sum(chunk_sizes[:2]) > 0
    landed_df = ingest.land_responses(requests_df, flaky_service, landing)
    assert sum(chunk_sizes[3:]) == chunk_sizes[2]
    assert_rows(
        landed_df.select("request_id"), [[request_id] for request_id in range(1, 31)]
    )


def test_retry_requests_include_only_unresolved_transient_failures(spark):
    # History calls per city, as (day offset of the call, days back, HTTP status).
    calls = {
        "refused": [(0, 10, 400)],
        "overloaded": [(0, 10, 429)],
        "refused later": [(0, 10, 503), (0, 10, 404)],
        "barely covered": [(0, 30, None), (1, 1, 200)],
        "a day short": [(0, 30, 503), (2, 31, 200)],
        "covered": [(0, 30, 503), (2, 32, 200)],
        "covered too early": [(0, 30, 200), (1, 5, 500)],
    }
    body = json.dumps({"hourly": hours(1)})
    flat_calls = [(city, *call) for city in calls for call in calls[city]]
    rows = [
        (request_id, city, days_back, NOON + timedelta(days=day), status, body)
        for request_id, (city, day, days_back, status) in enumerate(flat_calls)
    ]
    registry_df = make_df(spark, schemas.REGISTRY, [(city, 0.0, 0.0) for city in calls])
    calls_df = responses.validate_history_responses(
        make_df(spark, schemas.HISTORY_RESPONSES, rows), registry_df
    )
    assert_rows(
        responses.build_retry_requests(calls_df, registry_df, date(2026, 1, 8)).select(
            "city_name", "past_days"
        ),
        [
            ("overloaded", 13),
            ("barely covered", 33),
            ("a day short", 33),
            ("covered too early", 7),
        ],
    )


def test_rejects_negative_days_back(registry):
    with pytest.raises(ValueError):
        requests.build_request_table(registry, days_back=-1)


def test_forecast_day_is_split_from_history_by_array_position(spark, registry):
    longer = hours(30) | {"precipitation": [0] * 31}
    shorter = hours(30) | {"precipitation": [0] * 29}
    responses_df = make_history_responses(
        spark,
        *[(None, hours(264)), (10, hours(100)), (0, hours(24))],
        *[(1, longer), (1, shorter), (-1, hours(24))],
    )
    calls_df = responses.validate_history_responses(responses_df, registry)
    assert collect_rows(
        calls_df.orderBy("request_id").select("published", "reason")
    ) == [
        *[(240, None), (100, None), (0, None)],
        *[(24, None), (0, "bad_array"), (0, "bad_days_back")],
    ]
    forecast_df = (
        responses.extract_forecasts(calls_df)
        .filter("request_id = 0")
        .select("position", "local_time")
    )
    assert_rows(forecast_df, [(hour, f"hour {240 + hour}") for hour in range(24)])


def test_hourly_job_skips_and_reports_failed_responses(
    spark, registry, topic, warehouse
):
    api_responses = [
        ("Alder", 200, make_measures(temperature=None, weather_code=3.0)),
        ("Alder", 200, make_measures(precipitation=ABSENT)),
        ("Birch", 500, make_measures()),
        ("birch", 200, make_measures()),
        ("Cedar", 200, make_measures(temperature="7")),
    ]
    rows = [
        (request_id, city, NOON, status, json.dumps({"current": current}))
        for request_id, (city, status, current) in enumerate(api_responses)
    ]
    responses_df = make_df(spark, schemas.CURRENT_RESPONSES, rows)
    report = ingest.ingest_current(responses_df, registry, topic, warehouse)

    publication = report.publication
    assert (publication.responses, publication.failed, publication.published) == (
        5,
        3,
        2,
    )
    expected_failures = [(1, "missing_field"), (2, "http_error"), (3, "unknown_city")]
    for failures_df in (
        publication.failures,
        warehouse.call_log.read().filter("reason IS NOT NULL"),
    ):
        assert_rows(failures_df.select("request_id", "reason"), expected_failures)
    assert ("live", False, "Alder", 2, 1, 1) in collect_rows(publication.per_city)
    assert report.load == LoadReport(delivered=2, inserted=2)
    [(payload,)] = collect_rows(
        warehouse.staged().filter("city_name = 'Alder'").select("raw_payload")
    )
    assert json.loads(payload) == {
        **{"city_name": "Alder", "latitude": 50.0, "longitude": 8.0},
        "fetched_at": "2026-01-05T12:00:00.000000+00:00",
        **make_measures(temperature=None, weather_code=3.0),
    }
    assert '"weather_code":3.0,' in payload and '"relative_humidity_2m":80,' in payload
    staged_df = with_flat_reading(warehouse.staged(), F.col("raw_payload"))
    cedar_row = staged_df.filter("city_name = 'Cedar'").first()
    assert (
        '"temperature_2m":"7"' in cedar_row.raw_payload
        and cedar_row.temperature_2m is None
    )
    assert load_staging(topic.stream(), warehouse) == LoadReport()


@pytest.fixture
def bytes_per_load_task(monkeypatch, setting) -> list[int]:
    """Record the message bytes parsed by each loader task, with scans limited to one partition."""
    setting("spark.barograph.loadTaskBytes", 20_000)
    setting("spark.sql.files.maxPartitionNum", 1)
    original_inspect = staging.inspect_messages
    partition_bytes = []

    def spy_inspect_messages(deliveries_df):
        sizes_df = deliveries_df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("msg_value"))
        )
        partition_bytes.extend(size for _, size in sizes_df.collect())
        return original_inspect(deliveries_df)

    monkeypatch.setattr(staging, "inspect_messages", spy_inspect_messages)
    return partition_bytes


def test_large_backfill_respects_task_size_limit(
    spark, registry, topic, warehouse, bytes_per_load_task
):
    responses_df = make_history_responses(spark, *[(10, hours(264))] * 3)
    report = ingest.backfill_history(responses_df, registry, topic, warehouse)

    assert report.load == LoadReport(delivered=720, inserted=720)
    assert_rows(
        warehouse.staged().select(*schemas.MESSAGE_KEY, "raw_payload"),
        topic.read().selectExpr(
            *schemas.MESSAGE_KEY, "string(msg_value) AS raw_payload"
        ),
    )
    assert max(bytes_per_load_task) <= 20_000


def test_concurrent_jobs_stage_each_message_once_within_task_size_limit(
    spark, registry, topic, warehouse, bytes_per_load_task
):
    body = json.dumps({"current": make_measures()})
    rows = [(request_id, "Alder", NOON, 200, body) for request_id in range(300)]
    live_df = make_df(spark, schemas.CURRENT_RESPONSES, rows)
    history_df = make_history_responses(spark, *[(10, hours(264))] * 2)
    run_concurrently(
        spark,
        lambda: ingest.ingest_current(live_df, registry, topic, warehouse),
        lambda: ingest.backfill_history(history_df, registry, topic, warehouse),
    )

    assert warehouse.staged().select("id").distinct().count() == 780
    assert_rows(
        warehouse.staged().select(*schemas.MESSAGE_KEY, "raw_payload"),
        topic.read().selectExpr(
            *schemas.MESSAGE_KEY, "string(msg_value) AS raw_payload"
        ),
    )
    assert load_staging(topic.stream(), warehouse, "replay") == LoadReport(
        delivered=780
    )
    assert max(bytes_per_load_task) <= 20_000


@pytest.mark.parametrize(
    ("consumer", "delivered"), [(staging.CONSUMER, 480), ("replay", 720)]
)
def test_incremental_load_deduplicates_within_task_size_limit(
    spark, registry, topic, warehouse, monkeypatch, setting, consumer, delivered
):
    ingest.backfill_history(
        make_history_responses(spark, (10, hours(264))), registry, topic, warehouse
    )
    new_calls_df = responses.validate_history_responses(
        make_history_responses(spark, *[(10, hours(264))] * 2), registry
    )
    ingest.publish_calls(new_calls_df, topic)
    setting("spark.barograph.loadTaskBytes", 20_000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    original_staging_rows = staging._staging_rows
    partition_bytes = []

    def spy_staging_rows(new_messages_df, *args):
        sizes_df = new_messages_df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("raw_payload"))
        )
        partition_bytes.extend(size for _, size in sizes_df.collect())
        return original_staging_rows(new_messages_df, *args)

    monkeypatch.setattr(staging, "_staging_rows", spy_staging_rows)
    assert load_staging(topic.stream(), warehouse, consumer) == LoadReport(
        delivered, inserted=480
    )
    assert_rows(
        warehouse.staged().select(*schemas.MESSAGE_KEY, "raw_payload"),
        topic.read().selectExpr(
            *schemas.MESSAGE_KEY, "string(msg_value) AS raw_payload"
        ),
    )
    assert max(partition_bytes) <= 20_000


def test_offsets_are_contiguous_across_batches_and_follow_row_order(spark, topic):
    def publish_batch(start_id: int):
        df = spark.range(start_id, start_id + 60, 1, 3)
        id_bytes = F.col("id").cast("string").cast("binary")
        key = F.when(F.col("id") % 2 == 0, F.lit(b"busy")).otherwise(id_bytes)
        topic.publish(df.select(key.alias("msg_key"), id_bytes.alias("msg_value")))

    for start_id in (0, 60, 120):
        publish_batch(start_id)
    messages = collect_rows(
        topic.read().select("kafka_partition", "kafka_offset", "msg_value")
    )
    assert len(messages) == 180
    for partition in {row[0] for row in messages}:
        sorted_messages = sorted((o, int(v)) for p, o, v in messages if p == partition)
        offsets, ids = zip(*sorted_messages, strict=True)
        assert list(offsets) == list(range(len(offsets))) and list(ids) == sorted(ids)


def test_failed_publish_raises_and_writes_nothing(spark, topic):
    value = F.when(F.col("id") < 9, F.lit(b"{}")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException):
        topic.publish(
            spark.range(10).select(F.lit(b"k"), value).toDF("msg_key", "msg_value")
        )
    assert topic.read().isEmpty()


@pytest.mark.parametrize(
    "flawed", [READING, (*READING[:5], None, *READING[6:]), ("Nowhere", *READING[1:])]
)
def test_failed_quality_check_blocks_publish(spark, registry, topic, flawed):
    cities_df = make_df(spark, schemas.CITIES, CITIES)

    def validate_and_publish(rows) -> bool:
        batch_df = make_df(spark, schemas.READINGS, rows)
        checks = [
            quality.find_missing_values(batch_df),
            quality.find_duplicate_readings(batch_df),
        ]
        checks.append(quality.find_orphan_cities(batch_df, cities_df, registry))
        return ingest.publish_if_valid(batch_df, topic, *checks)

    assert not validate_and_publish([READING, flawed]) and topic.read().isEmpty()
    assert validate_and_publish([READING])
    assert collect_rows(
        decode_readings(topic.read()).select(*schemas.READINGS.columns)
    ) == [READING]


def test_kafka_uses_durable_writes_and_reads_from_earliest_offset(spark):
    kafka = KafkaTopic(spark, "broker.invalid:9092", messages_per_batch=100)
    servers = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    assert kafka.producer_options() == {
        **servers,
        **{"topic": "weather_raw", "kafka.acks": "all", "kafka.retries": "3"},
    }
    assert kafka.consumer_options() == {
        **servers,
        "subscribe": "weather_raw",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxRecordsPerPartition": "1000000",
    }
    kafka_schema = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
    }
    kafka_schema |= {
        "offset": "bigint",
        "timestamp": "timestamp_ltz",
        "timestampType": "int",
    }
    deliveries_df = from_kafka_records(
        make_df(spark, kafka_schema, [(b"k", b"v", "t", 1, 2, NOON, 0)])
    )
    assert deliveries_df.schema == make_df(spark, schemas.TOPIC, []).schema
