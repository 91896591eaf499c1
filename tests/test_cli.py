"""Test the CLI end to end on a newly initialized warehouse with a fake weather service."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from barograph import cli, schemas
from barograph.queries.catalog import all_queries
from tests.builders import make_arrow_table
from tests.comparison import assert_rows
from tests.stand_ins import FakeWeatherService

CITIES_CSV = (
    'city_name,latitude,longitude\nAlder,50,8\n"Birch, Upper",51,0\nNowhere,,\n'
)
READING = ("Alder", 50.0, 8.0, None, "2026-01-06T00:00", 1.5, None, None, 3, None)


@pytest.fixture
def run(spark, warehouse, tmp_path, monkeypatch):
    """Return a CLI runner for a seeded warehouse. Requests for its ``timeout_latitude`` time out."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(
        name: str, *args: object, timeout_latitude: float | None = None
    ) -> int:
        monkeypatch.setattr(
            cli, "HttpTransport", lambda _: FakeWeatherService(timeout_latitude)
        )
        return cli.main([name, warehouse.root, *map(str, args)])

    (tmp_path / "cities.csv").write_text(CITIES_CSV)
    assert run_command("init", tmp_path / "cities.csv") == cli.SUCCESS
    return run_command


def test_backfill_can_fetch_only_missing_data(run, warehouse, capsys):
    run("backfill", "--days-back", 1, "--attempts", 1, timeout_latitude=51.0)
    output = capsys.readouterr().out.replace(" ", "")
    assert "|history|true|NULL|2|1|24|\n|history|false|Alder|1|0|24|" in output
    run("refresh", "--incremental")
    assert (
        run("backfill", "--days-back", 1, "--gaps-before", "2026-01-05") == cli.SUCCESS
    )
    run("archive", "9999-01-01")
    run("refresh", "--incremental")

    assert warehouse.staging.read().isEmpty() and warehouse.staged().count() == 48
    assert_rows(warehouse.hourly.read().groupBy("city_id").count(), [(1, 24), (2, 24)])


def test_publishes_only_valid_batches(run, warehouse, tmp_path):
    def publish(*readings: tuple) -> int:
        path = tmp_path / f"batch-of-{len(readings)}.parquet"
        pq.write_table(make_arrow_table(schemas.READINGS, readings), path)
        return run("publish", path)

    assert publish(READING, READING) == cli.BATCH_HELD_BACK
    assert publish(READING) == run("load") == cli.SUCCESS
    assert warehouse.staged().count() == 1


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == cli.SUCCESS
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
