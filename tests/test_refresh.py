"""The daily refresh equals a full rebuild after each run and survives stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dockpulse.operators import checks, marts, quality
from dockpulse.operators.staging import staging_snapshots
from dockpulse.plans.refresh import DailyRefresh, raise_on_failures
from dockpulse.schema import LIVE_SCHEMA, RAW_SCHEMA
from dockpulse.storage import write_parted
from tests.frames import assert_same_rows, spark_rows

MINUTE = 60 * 10**9
DAY = 24 * 60 * MINUTE
START = 1_774_828_800 * 10**9  # 2026-03-30 00:00


def reading(station, at, bikes, received=None, status="OK"):
    row = (at, at - at % (5 * MINUTE), station, bikes, 10, bikes, 0, status, 48.8, 2.3, f"S{station}", 9.0, 0.0, 1.0)
    return row if received is None else (*row, dt.datetime.fromtimestamp(received / 10**9, dt.timezone.utc).replace(tzinfo=None))


def test_bin_keys_equal_plain_distinct_counts(spark):
    at = [START, START, START + 1, START + 5 * MINUTE, START + 55 * MINUTE, START + 7 * MINUTE, -MINUTE, -MINUTE, None, None]
    stations = [1, 1, 1, 1, 2, None, 3, 3, 4, None]
    rows = [(t, t, s, *(None,) * 11) for t, s in zip(at, stations)] + [(START, START, 2, *(None,) * 11)] * 1100
    staged = staging_snapshots(spark.createDataFrame(rows, RAW_SCHEMA))
    keys = staged.groupBy("time_bin", "station_id").agg(F.count("*").alias("n"))
    expected = keys.groupBy("time_bin").agg(F.count("station_id"), F.count_if(F.col("n") > 1))
    assert_same_rows(spark_rows(marts.bin_keys(staged)), spark_rows(expected.toDF("time_bin", "observed_stations", "repeated_keys")))


def test_rows_are_parted_without_sorting_them(spark, tmp_path, monkeypatch):
    """Sorting whole rows by day spills them as soon as a task reads a large
    file; Spark leaves the sort out where a task may write several files."""
    setting, files, parquet = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (files.append(int(spark.conf.get(setting))), parquet(*a, **k)))
    rows = spark.range(0, 3000, 1, 1).withColumn("day", F.col("id") % 100)
    write_parted(rows, "day", str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    assert_same_rows(spark_rows(stored.select("id", F.col("day").cast("long"))), spark_rows(rows))
    assert len(files) == 1 and files[0] > 31
    assert spark.conf.get(setting) == before


def test_each_run_equals_a_full_rebuild(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(odd_dir, "station_snapshots.parquet"))
    feed = spark.read.parquet(os.path.join(odd_dir, "live_readings.parquet"))
    daily = DailyRefresh(spark, str(tmp_path / "state"))
    daily.load(raw)
    merged = raw
    dates = sorted(r[0] for r in feed.select(F.to_date("received_at")).distinct().collect())
    for date in dates:
        batch = feed.filter(F.to_date("received_at") == F.lit(date))
        merged = quality.upsert_live_readings(merged, batch).checkpoint()
        daily.refresh(feed.filter(F.to_date("received_at") <= F.lit(date)))
        staged = staging_snapshots(merged)
        station, hourly = marts.station_performance(staged), marts.network_hourly(staged)
        assert_same_rows(spark_rows(daily.mart("station_performance")), spark_rows(station))
        assert_same_rows(spark_rows(daily.mart("network_hourly")), spark_rows(hourly))
        assert_same_rows(spark_rows(daily.mart("checks")), spark_rows(checks.check_suite(staged, station, hourly)))
        report = daily.report().filter(F.col("run_date") == F.lit(date)).first()
        assert (report["raw_rows"], report["received_rows"]) == (merged.count(), batch.count())
    assert daily.report().count() == len(dates)


def test_counts_restatements_and_a_stop_by_hand(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame([reading(1, START, 5), reading(1, START + 5 * MINUTE, 5), reading(2, START, 3)], RAW_SCHEMA)
    late, noon = START + DAY + 60 * MINUTE, START + 12 * 60 * MINUTE
    feed = spark.createDataFrame([
        reading(1, noon, 4, noon),                      # a new hour
        reading(1, START + 5 * MINUTE, 0, late),        # corrects a published hour: the station was empty
        reading(1, START + 5 * MINUTE, 0, late),
        reading(3, START + DAY, 7, late), (None,) * 14 + (dt.datetime(2026, 3, 31, 2),),
    ], LIVE_SCHEMA)
    root = str(tmp_path / "state")
    daily = DailyRefresh(spark, root)
    daily.load(raw)

    # the second run stops just before its journal entry
    write = daily.journal.write
    monkeypatch.setattr(daily.journal, "write", lambda rows, run: (_ for _ in ()).throw(OSError("stopped")) if run == 3 else write(rows, run))
    with pytest.raises(OSError):
        daily.refresh(feed)
    assert DailyRefresh(spark, root).raw().count() == 4

    daily = DailyRefresh(spark, root)
    report = [tuple(r) for r in daily.refresh(feed).orderBy("run_date").collect()]
    first, second = dt.date(2026, 3, 30), dt.date(2026, 3, 31)
    assert report == [(first, 1, 1, 1, 4, 2, 2, 0), (second, 4, 2, 1, 5, 3, 3, 0)]
    restated = [tuple(r) for r in daily.mart("restated_hours").collect()]
    assert restated == [(second, dt.datetime(2026, 3, 30), 2, 2, 0.0, 1 / 3)]
    raise_on_failures(daily.report())

    # the latest batch again changes no table
    before = [spark_rows(t) for t in (daily.raw(), daily.mart("station_performance"), daily.mart("network_hourly"), daily.mart("restated_hours"))]
    daily.merge(second, feed.filter(F.to_date("received_at") == F.lit(second)))
    after = [spark_rows(t) for t in (daily.raw(), daily.mart("station_performance"), daily.mart("network_hourly"), daily.mart("restated_hours"))]
    for a, b in zip(after, before):
        assert_same_rows(a, b)
    assert daily.report().count() == 2

    daily.merge(dt.date(2026, 4, 1), spark.createDataFrame([reading(4, noon, 1, noon, status="broken")], LIVE_SCHEMA))
    with pytest.raises(checks.ChecksFailed):
        raise_on_failures(daily.report())
