"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph import schemas
from barograph.plans import cleaning
from barograph.plans.responses import validate_live_responses
from barograph.session import PARSE_TASKS_SETTING
from tests.builders import NOON, make_df, make_payload


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_skewed_city_is_spread_across_partitions_without_broadcast_or_aqe(
    spark, setting
):
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(PARSE_TASKS_SETTING, "")
    city_names = [f"Town {n % 1_000 if n % 3 else 0}" for n in range(6_000)]
    cities_df = make_df(
        spark, schemas.CITIES, [(n, f"Town {n}", 0.0, 0.0) for n in range(1_000)]
    )
    staging_rows = [
        (n, name, make_payload(name), 0, n, NOON) for n, name in enumerate(city_names)
    ]
    response_rows = [(n, name, NOON, 200, "{}") for n, name in enumerate(city_names)]
    for joined_df in (
        cleaning.build_fact_candidates(
            make_df(spark, schemas.STAGING, staging_rows), cities_df
        ),
        validate_live_responses(
            make_df(spark, schemas.CURRENT_RESPONSES, response_rows),
            cities_df.drop("city_id"),
        ),
    ):
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            sum(sizes) == len(city_names)
            and len(sizes) == 32
            and max(sizes) < 2 * median(sizes)
        )
