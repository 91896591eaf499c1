"""Tests that compare the generic operators with brute-force results on skewed synthetic data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from barograph import schemas
from barograph.operators import timeline
from barograph.operators.components import with_component
from barograph.operators.numbering import number_rows_by_group, number_rows
from barograph.operators.offsets import (
    MAX_OFFSET_RANGES,
    get_offset_ranges,
    filter_by_offset_ranges,
)
from barograph.operators.ordered import OrderedGroups
from barograph.operators.ranking import keep_latest, max_by_label, min_by_label
from barograph.operators.salting import SaltedGroups, join_dimension, salted_join
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows

SERIES_SCHEMA = {"key": "int", "clock": "bigint", "value": "int"}


@pytest.fixture
def series() -> list[tuple[int, int, int]]:
    """Return sorted rows with negative and positive clock values. Key 0 has half of the rows."""
    rng, rows = Random(3), []
    for key, length in enumerate([300, 150, 149, 1]):
        clock, value = -200, 0
        for _ in range(length):
            clock += rng.choice([1, 1, 2, 5, 5, 6, 40])
            value = rng.choice([value] * 6 + [0, 1, 2])
            rows.append((key, clock, value))
    return rows


@pytest.fixture(params=[1, 90])
def slicing(request, setting):
    """Run a test with a single shuffle partition, then with partitions of a few rows each."""
    setting("spark.sql.shuffle.partitions", request.param)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


def make_shuffled_df(spark, schema, rows):
    return make_df(spark, schema, Random(0).sample(rows, len(rows)))


def test_running_aggregates_carry_across_partitions(spark, series, setting):
    setting("spark.sql.shuffle.partitions", 9)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    value = F.col("value")
    groups = OrderedGroups.sorted_by(
        make_shuffled_df(spark, SERIES_SCHEMA, series), ["key"], ["clock"]
    )
    aggregated = (
        groups.total_before("total", value)
        .max_before("top", value)
        .previous("last", value)
    )

    expected, values_by_key = [], defaultdict(list)
    for key, clock, current in series:
        preceding = values_by_key[key]
        previous = preceding[-1] if preceding else None
        expected.append(
            (
                key,
                clock,
                current,
                sum(preceding),
                max(preceding, default=None),
                previous,
            )
        )
        preceding.append(current)
    assert_rows(
        aggregated.rows.select(*SERIES_SCHEMA, "total", "top", "last"), expected
    )
    assert max(groups.sliced.rdd.glom().map(len).collect()) < len(series) / 4


def test_salted_aggregation_spreads_skewed_key_across_partitions(
    spark, series, setting
):
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    groups = SaltedGroups(
        make_shuffled_df(spark, SERIES_SCHEMA, series), ["key"], ["clock"]
    )
    counted_df = groups.with_figures(F.count("*").alias("size"))

    group_sizes = Counter(key for key, _, _ in series)
    assert_rows(counted_df, [(*row, group_sizes[row[0]]) for row in series])
    assert max(counted_df.rdd.glom().map(len).collect()) < group_sizes[0] / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_spreads_skewed_key_across_partitions(spark, series, setting, how):
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = make_shuffled_df(spark, SERIES_SCHEMA, [*series, (None, 0, 0)])
    dim_df = make_df(
        spark, {"key": "int", "name": "string"}, [(0, "busy"), (2, None), (7, "unused")]
    )
    expected = collect_rows(fact_df.join(dim_df, "key", how))
    for joined_df in (
        join_dimension(fact_df, dim_df, "key", ["clock"], how),
        salted_join(fact_df, dim_df, ["key"], ["clock"], how),
    ):
        assert_rows(joined_df, expected)
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .filter("count > 120")
            .isEmpty()
        )


def test_rows_are_numbered_in_order_without_gaps(spark):
    uneven_df = spark.range(0, 100, 1, 7).filter("id < 20 OR id > 60")
    numbered_rows = collect_rows(number_rows(uneven_df, "number", 2**40).orderBy("id"))
    assert [number for _, number in numbered_rows] == list(range(2**40, 2**40 + 59))


def test_each_group_is_numbered_in_order_from_its_start_offset(spark):
    group_ids = Random(2).choices([0, 0, 0, 2, 3], k=100)
    df = spark.range(0, 100, 1, 7).withColumn("lane", F.lit(group_ids)[F.col("id")])
    start_offsets = [5, 0, 2**40, 0]
    expected = [
        (i, group, start_offsets[group] + group_ids[:i].count(group))
        for i, group in enumerate(group_ids)
    ]
    assert_rows(number_rows_by_group(df, "number", "lane", start_offsets), expected)


def test_adjacent_rows_are_found_across_partitions(spark, series, slicing):
    df = make_shuffled_df(spark, SERIES_SCHEMA, series)
    adjacent_df = timeline.with_adjacent_values(df, "key", "clock", ["value"], reach=5)
    pairs = [(a, b) for a, b in pairwise(series) if a[0] == b[0] and b[1] - a[1] <= 5]
    previous_values = {b: a[2] for a, b in pairs}
    next_values = {a: b[2] for a, b in pairs}
    assert_rows(
        adjacent_df.select(*SERIES_SCHEMA, "previous_value", "next_value"),
        [(*row, previous_values.get(row), next_values.get(row)) for row in series],
    )


@pytest.mark.parametrize("shortest", [0, 12])
def test_runs_are_merged_across_partition_boundaries(spark, series, slicing, shortest):
    expected_runs = []
    for row, previous_row in zip(series, [(None, 0, 0), *series], strict=False):
        is_adjacent = row[0] == previous_row[0] and row[1] - previous_row[1] <= 5
        if is_adjacent and row[2] == previous_row[2]:
            expected_runs[-1][3:5] = row[1], expected_runs[-1][4] + 1
            continue
        if is_adjacent:
            expected_runs[-1][5] = row[2]
        expected_runs.append([row[0], row[2], row[1], row[1], 1, None])
    df = make_shuffled_df(spark, SERIES_SCHEMA, series)
    runs_df = timeline.find_runs(df, "key", "clock", "value", 5, shortest)
    assert_rows(runs_df, [run for run in expected_runs if run[3] - run[2] >= shortest])


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_isolated_node(spark, edges_per_task):
    chain = Random(1).sample(range(-50, 50), 100)
    star = range(100, 200)
    pair = [2**62, 500]
    edges = [
        *pairwise(chain),
        *[(100, leaf) for leaf in star],
        pair,
        pair[::-1],
        (900, 900),
    ]
    nodes_df = make_df(
        spark, {"node": "bigint"}, [(node,) for node in [*chain, *star, *pair, 900]]
    )
    edges_df = make_df(spark, {"node": "bigint", "other": "bigint"}, edges)
    labeled_nodes = collect_rows(
        with_component(nodes_df, edges_df, edges_per_task).orderBy("component")
    )
    components = {
        frozenset(row[0] for row in rows)
        for _, rows in groupby(labeled_nodes, lambda r: r[1])
    }
    assert components == {frozenset(members) for members in (chain, star, pair, [900])}


def test_keep_latest_returns_whole_row_and_treats_null_as_oldest(spark):
    rows = [(1, None, 9), (1, 5, None), (1, 4, 7), (2, None, 3)]
    assert_rows(
        keep_latest(make_df(spark, SERIES_SCHEMA, rows), ["key"], ["clock"]),
        [rows[1], rows[3]],
    )


def test_max_and_min_by_label_skip_nulls_and_break_ties_by_smallest_label(spark):
    rows = [("a", None), ("c", 2.0), ("b", 2.0), ("e", -1.0), ("d", -1.0)]
    measure, label = F.col("measure"), F.col("label")
    extremes_df = make_df(spark, {"label": "string", "measure": "double"}, rows).agg(
        max_by_label(measure, label).alias("high"),
        min_by_label(measure, label).alias("low"),
    )
    assert collect_rows(extremes_df) == [("b", "d")]


@pytest.mark.parametrize("partitions", [0, 2, MAX_OFFSET_RANGES + 1])
def test_offset_ranges_cover_every_message_in_batch(spark, partitions):
    batch = [
        (partition, offset) for partition in range(partitions) for offset in (10, 2**40)
    ]
    stored_df = make_df(spark, schemas.MESSAGE_POSITION, [*batch, (0, 9), (1, 2**41)])
    offset_ranges = get_offset_ranges(make_df(spark, schemas.MESSAGE_POSITION, batch))
    assert len(offset_ranges) <= MAX_OFFSET_RANGES
    assert_rows(filter_by_offset_ranges(stored_df, offset_ranges), batch)
