"""Distinct stations per period and live outages, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dockpulse.operators import coverage
from dockpulse.schema import LIVE_SCHEMA
from dockpulse.storage import VersionedTable
from dockpulse.streaming import live

MINUTE = 60_000_000_000
START = 1764547200 * 1_000_000_000  # 2025-12-01 00:00 UTC


def day(number):
    return dt.date(2025, 12, number)


def readings(spark, rows):
    """Staged readings of (day of December, station, whether it was empty), made up for the test."""
    staged = [(dt.datetime(2025, 12, d, 12) if d else None, s, empty, False) for d, s, empty in rows]
    return spark.createDataFrame(staged, "time_bin timestamp, station_id long, is_empty boolean, is_full boolean")


def test_periods_merge_days(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "daily"), coverage.DAILY_SKETCHES)
    coverage.add_readings(table, readings(spark, [(1, 10, False), (1, 11, True), (2, 10, True), (2, None, True), (None, 99, True)]))
    late = readings(spark, [(1, 12, None), (5, 13, False), (3, 10, False)])
    coverage.add_readings(table, late)
    daily = coverage.add_readings(table, late)
    found = [tuple(r) for r in coverage.period_coverage(daily, days=2).orderBy("last_day").collect()]
    # nothing reported on the 4th, but the period that ends there has a row
    assert found == [
        (dt.date(2025, 11, 30), day(1), 3, 1, None, None),
        (day(1), day(2), 3, 2, None, None),
        (day(2), day(3), 1, 1, 0, 2),
        (day(3), day(4), 1, 0, 0, 2),
        (day(4), day(5), 1, 0, 1, 1),
    ]


def test_coverage_of_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "daily"), coverage.DAILY_SKETCHES)
    assert coverage.period_coverage(coverage.add_readings(table, readings(spark, []))).isEmpty()


def feed(spark, rows):
    """Raw live readings of (station, bin, bikes), made up for the test."""
    values = [
        (START + b * 5 * MINUTE, None if b is None else START + b * 5 * MINUTE, s, bikes, 10, bikes, 0, "OK", 48.8, 2.3, "x", 1.0, 0.0, 1.0, dt.datetime(2025, 12, 1))
        for s, b, bikes in rows
    ]
    return spark.createDataFrame(values, LIVE_SCHEMA)


@pytest.fixture()
def outages(spark, tmp_path):
    def run(*files):
        folder = tmp_path / "feed"
        for rows in files:
            feed(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))
            found = live.stream_outage_sessions(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
            yield sorted((r["station_id"], r["issue"], int((r["start_bin"].timestamp() * 10**9 - START) // (5 * MINUTE)), r["bins"], r["minutes"]) for r in found.collect())

    return run


def test_outages_are_written_once_they_have_ended(outages):
    first = [(1, 0, 0), (1, 1, 0), (1, 1, 0), (1, 2, 5), (1, 3, 0), (2, 0, 10), (2, 2, 12), (None, 1, 0), (3, 59, 0), (3, 60, 0)]
    # the second file goes on with station 3's outage, and brings a bin of station 1 far too late
    second = [(3, 61, 0), (1, 2, 0), (4, 120, 0)]
    runs = list(outages(first, second))
    ended = [(1, "empty", 0, 2, 10), (1, "empty", 3, 1, 5), (2, "full", 0, 1, 5), (2, "full", 2, 1, 5)]
    assert runs[0] == ended
    assert runs[1] == sorted(ended + [(3, "empty", 59, 3, 15)])


def test_outages_of_an_empty_feed(outages):
    assert list(outages([])) == [[]]
