"""Validate each catalog query against reference SQL or expected properties of its output."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barograph.queries.catalog import all_queries, duckdb_sql, has_sql
from barograph.schemas import MEASURES
from tests.comparison import assert_rows, collect_rows, collect_sql_rows

QUERIES = all_queries()

STAGING_COLUMNS = (
    "id, city_name, raw_payload, kafka_partition, kafka_offset, ingested_at"
)


@pytest.fixture
def run(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.fixture
def sql(data_dir):
    return lambda statement: collect_sql_rows(data_dir, statement)


def test_publish_readings(run, sql):
    published = collect_rows(run("publish_readings"))
    assert_rows([row[4:] for row in published], sql("FROM weather_readings"))
    assert len({row[:2] for row in published}) == len(published)
    partitions_by_key = defaultdict(set)
    for partition, _, key, field_count, city, *_ in published:
        assert (key, field_count) == (city or None, 10)
        partitions_by_key[key].add(partition)
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_load_staging(run, sql):
    staged = collect_rows(run("load_staging"))
    existing = [row[:-1] for row in staged if not row[-1]]
    inserted = [row for row in staged if row[-1]]
    assert_rows(existing, sql(f"SELECT {STAGING_COLUMNS} FROM weather_raw"))
    expected_sql = f"""
        SELECT city_name, payload, kafka_partition, kafka_offset
        FROM ({duckdb_sql("topic_messages")}) ANTI JOIN weather_raw
        USING (kafka_partition, kafka_offset) WHERE reason IS NULL"""
    assert_rows([row[1:5] for row in inserted], sql(expected_sql))
    assert len({row[0] for row in staged}) == len(staged)
    assert min(row[0] for row in inserted) > max(row[0] for row in existing)


def test_stream_resume_load(run, sql):
    staged = collect_rows(run("stream_resume_load"))
    expected_sql = f"""
        SELECT kafka_partition, kafka_offset, city_name, payload
        FROM ({duckdb_sql("topic_messages")}) WHERE reason IS NULL"""
    assert_rows([row[:2] + row[3:] for row in staged], sql(expected_sql))
    assert len({row[2] for row in staged}) == len(staged)


def test_approx_distinct_readings(run, sql):
    exact_rows = sql("""
        WITH loads AS (
            SELECT ingested_at::DATE AS day,
                   CASE WHEN json_type(raw_payload, '$.city_name') = 'VARCHAR'
                         AND json_type(raw_payload, '$.time') = 'VARCHAR'
                        THEN raw_payload ->> ['$.city_name', '$.time'] END AS reading
            FROM weather_raw)
        SELECT day, count(*), count(DISTINCT reading),
               (SELECT count(DISTINCT reading) FROM loads earlier WHERE earlier.day <= loads.day)
        FROM loads GROUP BY day ORDER BY day""")
    estimated_rows = sorted(collect_rows(run("approx_distinct_readings")))
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_approx_busiest_cities(run, sql):
    counts = dict(sql("SELECT city_name, count(*) FROM weather_raw GROUP BY ALL"))
    total = sum(counts.values())
    heavy_hitters = collect_rows(run("approx_busiest_cities"))
    assert {name for name, _, _ in heavy_hitters} >= {
        n for n, c in counts.items() if c > 0.01 * total
    }
    for name, estimate, total_rows in heavy_hitters:
        assert total_rows == total and counts[name] >= 0.005 * total
        assert abs(estimate - counts[name]) <= 0.005 * total


def test_forecast_temperature(run, sql):
    forecasts = collect_rows(run("forecast_temperature"))
    expected_sql = _build_cases_sql(
        "now.temperature_c, earlier.temperature_c", hours=1, period=">="
    )
    assert_rows([row[:4] for row in forecasts], sql(expected_sql))
    actual, previous, predicted = np.array([row[2:] for row in forecasts]).T
    assert np.abs(predicted - actual).mean() < np.abs(previous - actual).mean()


def test_predict_rain(run, sql):
    predictions = collect_rows(run("predict_rain"))
    label_expr = "now.precipitation_mm > 0"
    assert_rows(
        [row[:3] for row in predictions],
        sql(_build_cases_sql(label_expr, hours=3, period=">=")),
    )
    base_rate = np.mean(
        [row[2] for row in sql(_build_cases_sql(label_expr, hours=3, period="<"))]
    )
    is_wet, probability = np.array([row[2:] for row in predictions], dtype=float).T
    assert ((probability >= 0) & (probability <= 1)).all()
    assert ((probability - is_wet) ** 2).mean() < 0.9 * (
        (base_rate - is_wet) ** 2
    ).mean()


def test_impute_humidity(run, sql):
    estimates = collect_rows(run("impute_humidity"))
    training_filter = "reading_time < '2026-03-17' AND humidity_pct IS NOT NULL"
    expected_sql = f"SELECT city_id, reading_time, humidity_pct FROM hourly_facts WHERE NOT ({training_filter})"
    assert_rows([row[:3] for row in estimates], sql(expected_sql))
    assert all(0 <= row[3] <= 100 for row in estimates)
    [(training_mean,)] = sql(
        f"SELECT avg(humidity_pct) FROM hourly_facts WHERE {training_filter}"
    )
    actual, estimated = np.array([row[2:] for row in estimates if row[2] is not None]).T
    assert (
        np.abs(estimated - actual).mean() < 0.85 * np.abs(training_mean - actual).mean()
    )


def test_infer_unknown_category(run, sql):
    predictions = collect_rows(run("infer_unknown_category"))
    training_filter = "reading_time < '2026-03-17' AND weather_category <> 'Unknown'"
    columns = "city_id, reading_time, weather_category"
    assert_rows(
        [row[:3] for row in predictions],
        sql(f"SELECT {columns} FROM hourly_facts WHERE NOT ({training_filter})"),
    )
    [(majority_class, labels)] = sql(f"""
        SELECT mode(weather_category), list(DISTINCT weather_category)
        FROM hourly_facts WHERE {training_filter}""")
    assert {row[3] for row in predictions} <= set(labels)
    actual, predicted = np.array(
        [row[2:] for row in predictions if row[2] != "Unknown"]
    ).T
    assert (predicted == actual).mean() > (actual == majority_class).mean() + 0.1


def test_climate_clusters(run, sql):
    cities = collect_rows(run("climate_clusters"))
    profiles_sql = f"""
        SELECT city_id, avg(temperature_c), any_value(spread), avg((precipitation_mm > 0)::INT),
               avg(wind_speed_kmh)
        FROM hourly_facts JOIN (
            SELECT city_id, avg(high - low) AS spread FROM ({duckdb_sql("city_days")}) GROUP BY ALL
        ) USING (city_id) GROUP BY ALL"""
    assert_rows([row[:5] for row in cities], sql(profiles_sql))
    features = np.array([row[1:5] for row in cities])
    labels = np.array([r[5] for r in cities])
    assert set(labels) == set(range(5))
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.7 * (
        scaled_features**2
    ).sum()


def _build_cases_sql(columns: str, hours: int, period: str) -> str:
    return f"""
        SELECT now.city_id, now.reading_time, {columns}
        FROM hourly_facts now JOIN hourly_facts earlier ON now.city_id = earlier.city_id
         AND now.reading_time = earlier.reading_time + INTERVAL {hours} HOUR
        WHERE now.reading_time {period} '2026-03-17'"""
