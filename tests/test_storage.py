"""Stored day ranges, and jobs over tables without rows."""

import datetime as dt

import pytest

from clickyield.plans import  refresh
from clickyield.schemas import TABLES
from clickyield.sources import sinks

DAYS = [dt.date(2024, 5, d) for d in (1, 2, 3)]


def test_emptied_days_keep_no_rows(spark, tmp_path):
    """A day, an hour of a day and a NULL hour lose all their rows; the day before the range stays."""
    path = str(tmp_path / "table")
    table = lambda rows: spark.createDataFrame(rows, "v int, ymd date, h int")
    read = lambda: sorted((tuple(r) for r in spark.read.schema("v int, ymd date, h int").parquet(path).collect()), key=str)
    old = [(1, DAYS[0], 1), (2, DAYS[1], 1), (3, DAYS[1], 2), (4, DAYS[2], None), (5, DAYS[2], 7)]
    sinks.replace_days(table(old), path, ["ymd", "h"], DAYS[0], DAYS[2])
    assert read() == sorted(old, key=str)
    for _ in range(2):
        sinks.replace_days(table([(6, DAYS[1], 2), (7, DAYS[0], 3)]), path, ["ymd", "h"], DAYS[1], DAYS[2])
        assert read() == [(1, DAYS[0], 1), (6, DAYS[1], 2)]
    sinks.replace_days(table([]), path, ["ymd", "h"], DAYS[0], DAYS[2])
    assert read() == []


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_refresh_without_input(spark, empty_tables):
    assert refresh.warehouse_daily_refresh(spark, empty_tables).collect() == []
