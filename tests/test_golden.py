"""A hand-computed twelve-row panel: four stations over three bins on a
Monday evening (UTC), crossing midnight in Paris."""

from __future__ import annotations

import pytest

from dockpulse.operators import checks, marts, profiling
from dockpulse.operators.staging import staging_snapshots
from dockpulse.schema import RAW_SCHEMA

def test_station_mart(panel):
    got = {r["station_id"]: r for r in marts.station_performance(staging_snapshots(panel)).collect()}
    expected = {
        1: ("New", 3, 0, 1, 2, 1, 5.0, 5.0, 10.0, 0.0, 100.0, "HIGH"),
        2: ("Two", 2, 1, 0, 0, 1, 6.5, 13.5, 20.0, 33.33, 0.0, "LOW"),
        3: ("Three", 0, 3, 0, 0, 0, None, None, None, 100.0, None, "NO_OPERATIONAL_DATA"),
        4: ("Four", 3, 0, 1, 0, 1, 2.0, 3.0, 5.0, 0.0, 33.33, "HIGH"),
    }
    for sid, exp in expected.items():
        r = got[sid]
        assert (
            r["station_name"], r["operational_observations"], r["closed_observations"],
            r["empty_observations"], r["full_observations"], r["quality_issue_observations"],
            r["avg_available_bikes"], r["avg_available_docks"], r["avg_capacity"],
            r["closed_rate_pct"], r["rebalancing_priority_score"], r["rebalancing_priority_level"],
        ) == exp
        assert r["total_observations"] == 3
        assert str(r["first_observation_at"]) == "2025-12-01 22:50:49"
        assert str(r["last_observation_at"]) == "2025-12-01 23:00:49"


def test_bin_metrics(panel):
    got = sorted(
        (r["observed_stations"], r["operational_stations"], r["closed_stations"], r["empty_stations"],
         r["full_stations"], r["network_available_bikes"], r["network_available_docks"])
        for r in marts.bin_metrics(staging_snapshots(panel)).orderBy("time_bin").collect()
    )
    assert got == sorted([(4, 3, 1, 2, 0, 5, 25), (4, 2, 2, 0, 1, 10, 0), (4, 3, 1, 0, 1, 12, 18)])


def test_hourly_mart(panel):
    rows = marts.network_hourly(staging_snapshots(panel)).orderBy("hour_start_utc").collect()
    assert [(str(r["hour_start_local"]), r["weekday_name"], r["time_bins_observed"]) for r in rows] == [
        ("2025-12-01 23:00:00", "Monday", 2), ("2025-12-02 00:00:00", "Tuesday", 1)]
    first, second = rows
    assert (first["avg_operational_stations"], first["avg_network_available_bikes"],
            first["avg_network_available_docks"]) == (2.5, 7.5, 12.5)
    assert (first["empty_station_rate_pct"], first["full_station_rate_pct"],
            first["availability_issue_rate_pct"]) == (40.0, 20.0, 60.0)
    assert (first["avg_temperature_c"], first["avg_precipitation_mm"], first["avg_wind_speed_mps"]) == (5.0, 0.5, 3.0)
    assert (second["full_station_rate_pct"], second["availability_issue_rate_pct"]) == (33.33, 33.33)


def test_scorecard(panel):
    r = profiling.raw_quality_scorecard(panel).first().asDict()
    assert r == dict(
        total_rows=12, unique_stations=4, unique_time_bins=3, missing_key_values=0,
        rows_with_missing_values=1, rows_with_negative_counts=1, bikes_exceeding_capacity=1,
        inconsistent_bike_totals=1, closed_station_observations=4, unexpected_status_values=0,
        duplicate_rows=0,
    )


def test_check_suite_only_name_fails(panel):
    stg = staging_snapshots(panel)
    report = checks.check_suite(stg, marts.station_performance(stg), marts.network_hourly(stg)).collect()
    assert len(report) == 29
    failing = {(r["model"], r["check"]): r["failures"] for r in report if r["failures"]}
    assert failing == {("staging_snapshots", "not_null:station_name"): 1}


@pytest.mark.parametrize("issues, operational, score, level", [
    (1, 10, 10.0, "HIGH"), (200, 2001, 10.0, "HIGH"), (99, 1000, 9.9, "MEDIUM"),
    (1, 20, 5.0, "MEDIUM"), (100, 2001, 5.0, "MEDIUM"), (1, 21, 4.76, "LOW"),
])
def test_score_is_rounded_before_levels(spark, issues, operational, score, level):
    from dockpulse.functions import expressions as X
    df = spark.createDataFrame([(issues, operational)], "i long, o long")
    r = df.select(
        X.percent_round(X.safe_ratio("i", "o")).alias("s"),
        X.priority_level("o", X.percent_round(X.safe_ratio("i", "o"))).alias("l"),
    ).first()
    assert (r["s"], r["l"]) == (score, level)


def test_dst_autumn_two_utc_hours_share_local_hour(spark):
    # 2025-10-26 00:10 and 01:10 UTC are both 02:10 in Paris.
    bins = [1761437400000000000, 1761441000000000000]
    rows = [(b + 1, b, 1, 5, 10, 5, 0, "OK", 48.0, 2.0, "S", 1.0, 0.0, 1.0) for b in bins]
    hourly = marts.network_hourly(staging_snapshots(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    assert len(hourly) == 2
    assert {str(r["hour_start_local"]) for r in hourly} == {"2025-10-26 02:00:00"}
    assert {r["observation_hour"] for r in hourly} == {2}


def test_nanoseconds_truncate_exactly(spark):
    rows = [(1764633649123456999, 1764633600000000000, 1, 1, 2, 1, 0, "OK", 1.0, 1.0, "S", 1.0, 0.0, 1.0)]
    r = staging_snapshots(spark.createDataFrame(rows, RAW_SCHEMA)).first()
    assert r["observed_at"].isoformat() == "2025-12-02T00:00:49.123456"


def test_reconciliation_empty_mart_passes_unless_strict(panel):
    stg = staging_snapshots(panel)
    station = marts.station_performance(stg)
    hourly = marts.network_hourly(stg)
    assert checks.reconcile_rows(stg, station).count() == 0
    assert checks.reconcile_rows(stg, station.limit(0)).count() == 0
    assert checks.reconcile_rows(stg, station.limit(0), strict=True).count() == 1
    assert checks.reconcile_rows(stg, station.filter("station_id != 1")).first()["mart_rows"] == 9
    assert checks.reconcile_bins(stg, hourly.limit(0), strict=True).count() == 1
    assert checks.reconcile_bins(stg, hourly.filter("time_bins_observed = 2")).count() == 1


def test_checks_report_damaged_marts(panel):
    from pyspark.sql import functions as F
    stg = staging_snapshots(panel)
    station = marts.station_performance(stg)
    damaged = station.withColumn("empty_rate", F.when(F.col("station_id") == 1, 1.2).otherwise(F.col("empty_rate")))
    assert [r["station_id"] for r in checks.check_station_rates(damaged).collect()] == [1]
    doubled = station.unionByName(station.filter("station_id = 2"))
    assert [(r["value"], r["n"]) for r in checks.check_unique(doubled, marts.network_hourly(stg)).collect()] == [("2", 2)]
    report = {(r["model"], r["check"]): r["failures"]
              for r in checks.check_suite(stg, doubled, marts.network_hourly(stg)).collect()}
    assert report[("station_performance", "unique:station_id")] == 1
    assert report[("station_performance", "reconcile:total_observations")] == 1


def test_supply_balance_on_panel(panel):
    from dockpulse.operators import reports
    from dockpulse.operators.quality import clean_snapshots
    rows = reports.network_supply_balance(staging_snapshots(clean_snapshots(panel))).orderBy("hour_start_utc").collect()
    # Trusted readings of stations with docks: b1 has stations 1 (0 of 10)
    # and 2 (5 of 20); b2 station 1 (10 of 10); b3 stations 2 (8 of 20) and
    # 4 (4 of 10).  Station 4 at b1 has no docks, at b2 a negative count.
    first, second = rows
    assert first["bins"] == 2 and second["bins"] == 1
    # b1: station 1 needs 2 bikes to reach a fifth of 10; b2: station 1 holds
    # 2 bikes above four fifths of 10.
    assert (first["avg_bikes_needed"], first["avg_docks_needed"]) == (1.0, 1.0)
    assert (first["max_bikes_needed"], first["max_docks_needed"]) == (2, 2)
    assert (second["avg_bikes_needed"], second["avg_docks_needed"]) == (0.0, 0.0)
    assert second["avg_stations"] == 2.0
