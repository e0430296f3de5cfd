"""Physical-plan properties: no Python evaluation, no shuffle in staging,
one scan per mart, pruned scans, and hash aggregation over raw rows."""

from __future__ import annotations

import re

import pytest

from dockpulse.operators import quality
from dockpulse.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str) -> list[list[str]]:
    """Sorted column names read by each Parquet scan of a plan."""
    return [
        sorted(re.sub(r"#\d+L?", "", c).strip() for c in cols.split(","))
        for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    ]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", [
    "staging_snapshots", "station_mart", "hourly_mart", "bin_metrics",
    "raw_quality_scorecard", "check_not_null", "clean_snapshots", "station_capacity_changes",
    "missing_bin_runs", "empty_full_episodes", "top_priority_stations", "weather_relation",
])
def test_no_python_evaluation(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_staging_is_one_scan_without_shuffle(spark, small_dir):
    plan = plan_of(jobs.staging_snapshots(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("FileScan parquet") == 1


def test_station_mart_scans_once(spark, small_dir):
    assert plan_of(jobs.station_mart(spark, small_dir)).count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["hourly_mart", "raw_quality_scorecard"])
def test_distinct_counts_shuffle_only_keys(spark, small_dir, name):
    # One scan feeds the map-side-combined measures; a second reads only the
    # two key columns, which are all that is shuffled for exact distincts.
    scans = scanned_columns(plan_of(getattr(jobs, name)(spark, small_dir)))
    assert len(scans) == 2
    assert ["station_id", "tbin_utc"] in scans


def test_station_mart_hashes_raw_rows(spark, small_dir):
    plan = plan_of(jobs.station_mart(spark, small_dir))
    # The sort-based aggregate only runs above the first shuffle, over the
    # (station, attributes) partials; raw rows meet a hash aggregate.
    scan_side = plan[plan.rfind("Exchange"):]
    assert "HashAggregate" in scan_side and "SortAggregate" not in scan_side


def test_scans_read_only_needed_columns(spark, small_dir):
    assert scanned_columns(plan_of(jobs.missing_bin_runs(spark, small_dir))) == [["station_id", "tbin_utc"]]


@pytest.mark.parametrize("name", [
    "empty_full_episodes", "station_rebalancing_windows", "station_demand_profile", "network_supply_balance", "feed_agreement",
])
def test_state_jobs_leave_names_places_and_weather_unread(spark, small_dir, name):
    for columns in scanned_columns(plan_of(getattr(jobs, name)(spark, small_dir))):
        assert set(columns) <= {"station_id", "tbin_utc", "ts_utc", "bikes", "capacity", "mechanical", "ebike", "status"}


def test_keys_of_the_feed_are_never_broadcast(spark, small_dir):
    # they grow with the feed, and a broadcast passes through the driver
    raw = jobs.raw(spark, small_dir)
    for merged in (quality.upsert_live_readings(raw, jobs.live_rows(spark, small_dir)), quality.with_issues(raw)):
        assert "BroadcastExchange" not in plan_of(merged)


def test_completeness_shuffles_no_single_bins(spark, small_dir):
    plan = plan_of(jobs.station_completeness(spark, small_dir))
    assert not re.search(r"hashpartitioning\([^)]*tbin_utc#", plan), plan
