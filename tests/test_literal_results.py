"""Profiles, checks, reports and histories against results computed by hand
on the small panel of ``tests/panel.py``."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X
from dockpulse.functions.frames import salted_join, with_rank
from dockpulse.operators import checks, marts, profiling, quality, reports
from dockpulse.operators.staging import staging_snapshots
from dockpulse.plans import jobs
from dockpulse.schema import RAW_SCHEMA
from dockpulse.storage import DatedTable
from tests.panel import B1, B3, panel_rows


def rows(df, *columns: str) -> list[tuple]:
    """Result rows in their natural order, floats cut to nine places."""
    found = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(round(v, 9) if isinstance(v, float) else str(v) if hasattr(v, "year") else v for v in r) for r in found),
        key=lambda r: [(v is None, v if v is not None else 0) for v in r],
    )


@pytest.fixture(scope="module")
def staged(panel):
    return staging_snapshots(panel)


@pytest.fixture(scope="module")
def station(staged):
    return marts.station_performance(staged).cache()


@pytest.fixture(scope="module")
def hourly(staged):
    return marts.network_hourly(staged).cache()


@pytest.fixture(scope="module")
def tripled(spark):
    """The panel with its first row three times."""
    return spark.createDataFrame(panel_rows() + panel_rows()[:1] * 2, RAW_SCHEMA)


def test_profiles(panel, tripled):
    assert rows(profiling.profile_coverage(panel)) == [(
        B1 + 49_000_000_999, B3 + 49_000_000_999, "2025-12-01 22:50:49", "2025-12-01 23:00:49", 3, 4)]
    assert rows(profiling.profile_value_counts(panel)) == [("CLOSED", 4, 2), ("OK", 8, 1)]
    assert rows(profiling.profile_missing(panel)) == [("name", 1, 1)]
    assert rows(profiling.profile_rule_counts(panel)) == [(1, 0, 1, 1)]
    assert rows(profiling.profile_duplicate_rows(panel)) == [(0,)]
    assert rows(profiling.profile_duplicate_rows(tripled)) == [(3,)]
    assert rows(profiling.surplus_duplicates(tripled)) == [(2, 1)]


def test_row_checks(staged, tripled, station):
    assert rows(checks.check_not_null(staged)) == [
        ("station_name", "2025-12-01 23:00:49", "2025-12-01 23:00:00", 1)]
    assert rows(checks.check_unique_key(staged)) == []
    assert rows(checks.check_unique_key(staging_snapshots(tripled))) == [(1, "2025-12-01 22:50:00", 3)]
    assert rows(checks.check_accepted_values(staged, station)) == []
    odd = staged.withColumn("status", F.expr("if(station_id = 3, 'MAINTENANCE', status)"))
    assert rows(checks.check_accepted_values(odd, station)) == [("staging_snapshots", "status", "MAINTENANCE", 3)]


def test_hourly_rate_check(hourly):
    assert rows(checks.check_hourly_rates(hourly)) == []
    damaged = hourly.withColumn("full_station_rate", F.expr("if(observation_hour = 0, -0.1, full_station_rate)"))
    assert rows(checks.check_hourly_rates(damaged), "hour_start_utc", "full_station_rate") == [("2025-12-01 23:00:00", -0.1)]


def test_station_reports(station):
    assert rows(reports.top_priority_stations(station), "rank", "station_id") == [(1, 1), (2, 4), (3, 2), (4, 3)]
    assert rows(reports.top_empty_stations(station), "rank", "station_id") == [(1, 1), (2, 4), (3, 2), (4, 3)]
    assert rows(reports.top_full_stations(station), "rank", "station_id") == [(1, 1), (2, 2), (3, 4), (4, 3)]
    assert rows(reports.closure_frequency(station), "rank", "station_id", "closed_rate_pct") == [(1, 3, 100.0), (2, 2, 33.33)]
    assert rows(reports.network_kpis(station)) == [(4, 2, 0, 1, 1, round(133.33 / 3, 9), 100.0)]


def test_hourly_reports(hourly):
    assert rows(reports.hour_of_day_profile(hourly)) == [(0, 1, 0.0, 33.33, 33.33), (23, 1, 40.0, 20.0, 60.0)]
    assert rows(reports.daily_trend(hourly)) == [
        ("2025-12-01", "Monday", 1, 40.0, 20.0, 60.0, 5.0, 0.5),
        ("2025-12-02", "Tuesday", 1, 0.0, 33.33, 33.33, 3.0, 0.5)]
    assert rows(reports.weekday_hour_profile(hourly)) == [
        ("Monday", 23, 1, 60.0, 1.0, 0.5), ("Tuesday", 0, 1, 33.33, 0.0, 1.0)]
    # both hours have the same precipitation, so only temperature correlates
    assert rows(reports.weather_relation(hourly)) == [(1.0, 2, None, 2)]


def test_files_with_other_columns_and_without_rows(spark, panel, tmp_path):
    table = str(tmp_path / "table")
    panel.coalesce(1).write.parquet(table)
    panel.withColumn("extra", F.lit(1)).coalesce(1).write.mode("append").parquet(table)
    panel.limit(0).coalesce(1).write.mode("append").parquet(table)
    assert rows(profiling.profile_files(spark, table), "row_count", "column_count") == [(0, 14), (12, 14), (12, 15)]


def test_files_of_any_name(spark, panel, tmp_path):
    panel.coalesce(1).write.parquet(str(tmp_path / "written"))
    part = next((tmp_path / "written").glob("*.parquet"))
    folder = tmp_path / "table" / "day=1 2%"
    folder.mkdir(parents=True)
    (folder / "snapshots.v1").write_bytes(part.read_bytes())
    assert rows(profiling.profile_files(spark, str(tmp_path / "table")), "row_count", "column_count") == [(12, 14)]


def test_ranks_over_many_partitions(spark):
    table = spark.range(5000).selectExpr("id", "id % 7 as k", "if(id % 3 = 0, null, id % 5) as v").repartition(9)
    ranked = with_rank(table, [F.desc_nulls_last("v"), F.asc("id")]).collect()
    order = sorted(range(5000), key=lambda i: (i % 3 == 0, -(i % 5) if i % 3 else 0, i))
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["rank"])] == order
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    assert with_rank(table.limit(0), [F.asc("id")]).collect() == []


def test_calendar_around_midnight(spark):
    """One nanosecond before midnight is still Sunday in UTC, and Monday in Paris."""
    midnight = 1_774_828_800 * 10**9  # Monday, 2026-03-30 00:00 UTC
    times = [(midnight - 1,), (midnight,)]
    found = spark.createDataFrame(times, "nanos long").select(X.nanos_to_timestamp("nanos").alias("at")).select(
        X.utc_date("at"), X.utc_hour("at"), X.weekday_name("at"), X.hour_bucket("at"), F.hour(X.local_wall_clock("at")))
    assert rows(found) == [
        ("2026-03-29", 23, "Sunday", "2026-03-29 23:00:00", 1), ("2026-03-30", 0, "Monday", "2026-03-30 00:00:00", 2)]


def test_staging_is_published_as_a_view(spark, small_dir):
    returned = jobs.staging_snapshots(spark, small_dir)
    assert [t.tableType for t in spark.catalog.listTables() if t.name == "staging_snapshots"] == ["TEMPORARY"]
    view = spark.table("staging_snapshots")
    assert view.columns == returned.columns
    assert view.count() == jobs.raw(spark, small_dir).count() > 0
    assert view.exceptAll(returned).count() == 0


def test_a_hot_key_is_spread_over_tasks(spark, tmp_path):
    spark.range(40_000).selectExpr("id", "if(id % 2 = 0, -1, id) as k").write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = salted_join(stored, stored.groupBy("k").agg(F.count(F.lit(1)).alias("n")), ["k"], "left")
        per_task = joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)), F.sum("n")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r[1] for r in per_task) == 40_000
    assert sum(r[2] for r in per_task) == 20_000 * 20_000 + 20_000
    assert max(r[1] for r in per_task) < 16_000


def test_hours_by_weather_and_without_gaps(spark):
    hours = [("2026-03-29 00:00", 0.0, 10.0, 5.0), ("2026-03-29 02:00", 0.5, 30.0, 3.0), ("2026-03-29 03:00", 0.0, 20.0, 8.0), (None, None, 40.0, None)]
    mart = spark.createDataFrame(
        hours, "hour_start_utc string, avg_precipitation_mm double, availability_issue_rate_pct double, avg_temperature_c double"
    ).withColumns({
        "hour_start_utc": F.to_timestamp("hour_start_utc"), "time_bins_observed": F.lit(12),
        "availability_issue_rate": F.col("availability_issue_rate_pct") / 100, "avg_network_available_bikes": F.lit(7.0),
    })
    assert rows(reports.dry_vs_wet_hours(mart)) == [("dry", 2, 15.0, 6.5), ("unknown", 1, 40.0, None), ("wet", 1, 30.0, 3.0)]
    assert rows(reports.network_hourly_filled(mart)) == [
        ("2026-03-29 00:00:00", "2026-03-29 01:00:00", True, 12, 0.1, 7.0),
        ("2026-03-29 01:00:00", "2026-03-29 03:00:00", False, 0, None, None),
        ("2026-03-29 02:00:00", "2026-03-29 04:00:00", True, 12, 0.3, 7.0),
        ("2026-03-29 03:00:00", "2026-03-29 05:00:00", True, 12, 0.2, 7.0),
    ]


@pytest.fixture()
def two_days(spark, panel, tmp_path):
    """The panel and a copy of it a day earlier, as a stored table."""
    table = DatedTable(spark, str(tmp_path / "raw"), RAW_SCHEMA)
    old = [(r[0] - 86_400_000_000_000, r[1] - 86_400_000_000_000, *r[2:]) for r in panel_rows()]
    table.update(panel.unionByName(spark.createDataFrame(old, RAW_SCHEMA)), lambda _, new: new)
    return table


def test_merge_leaves_other_dates_alone(two_days, panel, tmp_path):
    old_day = tmp_path / "raw" / "rows" / "version=0" / "bin_date=2025-11-30"
    untouched = sorted(old_day.iterdir())
    live = panel.filter("station_id = 2").withColumns({"bikes": F.lit(9).cast("long"), "received_at": F.current_timestamp()})
    for _ in range(4):
        merged = quality.merge_into_table(two_days, live)
        assert merged.count() == 24
        assert merged.filter("bikes = 9").count() == 3
    assert sorted(old_day.iterdir()) == untouched
    # of the other day, only the newest two versions are kept
    assert sorted(p.parent.name for p in (tmp_path / "raw" / "rows").glob("version=*/bin_date=2025-12-01")) == ["version=3", "version=4"]


def test_a_stopped_merge_loses_nothing(spark, two_days, panel, monkeypatch):
    before = rows(two_days.read())
    live = panel.filter("station_id = 2").withColumn("bikes", F.lit(9).cast("long"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(two_days.index, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            two_days.update(live, quality.replace_readings, 1)
    assert rows(two_days.read()) == before
    for _ in range(2):
        two_days.update(live, lambda kept, new: kept.unionByName(new), 1)
        # a repeated batch starts from the version before its own
        assert two_days.read().count() == 27
