"""Runnable jobs: each takes a session and the folder holding the source
tables (``station_snapshots.parquet``, ``live_readings.parquet``,
``delivered_files.parquet``, ``landing_manifest.parquet``) and returns a
DataFrame.

They wire sources to operators; the operators themselves take and return
DataFrames and can be reused on any table with the same columns.  Jobs that
store tables (landing, loading, full runs, streams) write them into a new
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.operators import approx, checks, coverage, flows, forecast, history, marts, nearby, planning, profiling, quality, reports, riders, timelines, transfers
from dockpulse.operators.staging import staging_snapshots as _staging
from dockpulse.plans import landing, pipeline, refresh
from dockpulse.schema import LIVE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from dockpulse.session import run_dir, shared_dir, table_path, use_utc
from dockpulse.storage import DatedTable, VersionedTable, path_exists, write_parted
from dockpulse.sources import deliveries as _deliveries
from dockpulse.sources.snapshots import read_raw_snapshots as _read_raw
from dockpulse.sources.snapshots import read_snapshots
from dockpulse.streaming import live


def snapshots_path(tables_dir: str) -> str:
    return table_path(tables_dir, "station_snapshots")


def live_path(tables_dir: str) -> str:
    return table_path(tables_dir, "live_readings")


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw snapshot table, name-checked, without the emptiness probe."""
    use_utc(spark)
    return read_snapshots(spark, snapshots_path(tables_dir))


def live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(live_path(tables_dir))


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(raw(spark, tables_dir))


def station_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_performance(staging(spark, tables_dir))


def hourly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.network_hourly(staging(spark, tables_dir))


def deliveries_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "delivered_files"))


def manifest_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "landing_manifest"))


# --- sources, staging and marts ---------------------------------------------

def read_raw_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return _read_raw(spark, snapshots_path(tables_dir))


def staging_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view, also published as the temporary view
    ``staging_snapshots`` (a view: nothing is computed or stored)."""
    df = staging(spark, tables_dir)
    df.createOrReplaceTempView("staging_snapshots")
    return df


def _stored_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Replace the stored mart under the shared folder; returns what was stored."""
    return VersionedTable(spark, f"{shared_dir(spark)}/marts/{name}", None).replace(mart)


def station_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station mart, rebuilt in full and stored."""
    return _stored_mart(spark, "station_performance", station_mart(spark, tables_dir))


def latest_station_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.latest_station_attributes(staging(spark, tables_dir))


def bin_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.bin_metrics(staging(spark, tables_dir))


def network_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly mart, rebuilt in full and stored."""
    return _stored_mart(spark, "network_hourly", hourly_mart(spark, tables_dir))


# --- checks -----------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(staging(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staging(spark, tables_dir)
    return checks.check_unique(marts.station_performance(stg), marts.network_hourly(stg))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staging(spark, tables_dir)
    return checks.check_accepted_values(stg, marts.station_performance(stg))


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_unique_key(staging(spark, tables_dir))


def check_station_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_station_rates(station_mart(spark, tables_dir))


def check_hourly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_hourly_rates(hourly_mart(spark, tables_dir))


def reconcile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staging(spark, tables_dir)
    return checks.reconcile_rows(stg, marts.station_performance(stg))


def reconcile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staging(spark, tables_dir)
    return checks.reconcile_bins(stg, marts.network_hourly(stg))


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 29 checks over staging and both marts, marts written first.

    The report is returned rather than raised on;
    :func:`dockpulse.plans.pipeline.full_run` fails the run when a check
    fails (and :func:`dockpulse.operators.checks.assert_checks_pass` raises
    on any report).
    """
    stg = staging(spark, tables_dir)
    root = run_dir(spark, "check-suite")
    marts.station_performance(stg).write.mode("overwrite").parquet(f"{root}/station_performance")
    marts.network_hourly(stg).write.mode("overwrite").parquet(f"{root}/network_hourly")
    return checks.check_suite(
        stg,
        spark.read.parquet(f"{root}/station_performance"),
        spark.read.parquet(f"{root}/network_hourly"),
    )


# --- raw quality and cleaning -----------------------------------------------

def clean_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_snapshots(raw(spark, tables_dir))


def upsert_live_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the live feed into a copy of the raw table stored under the
    shared folder, and return the merged table."""
    table = DatedTable(spark, run_dir(spark, "upsert"), RAW_SCHEMA)
    table.update(raw(spark, tables_dir), lambda _, rows: rows)
    return quality.merge_into_table(table, live_rows(spark, tables_dir))


def row_issue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows; clean and quarantine tables are written too."""
    root = run_dir(spark, "issues")
    _, quarantine = quality.write_clean_and_quarantine(raw(spark, tables_dir), f"{root}/rows")
    if not path_exists(spark, quarantine):
        return spark.createDataFrame([], quality.ISSUE_SCHEMA)
    return spark.read.schema(quality.ISSUE_SCHEMA).parquet(quarantine)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(raw(spark, tables_dir))


def incremental_station_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station mart built from the snapshots, then kept current as the live
    feed is appended in increments (one per arrival day)."""
    mart = pipeline.IncrementalStationMart(spark, run_dir(spark, "incremental"))
    result = mart.append(raw(spark, tables_dir))
    feed = _feed_by_arrival(spark, tables_dir, mart.root)
    for day in [r[0] for r in feed.select("arrival_date").distinct().orderBy("arrival_date").collect()]:
        result = mart.append(feed.filter(F.col("arrival_date") == F.lit(day)).select(*RAW_COLUMNS))
    return result


def _feed_by_arrival(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The live feed stored by arrival day, so that a day's run reads its own."""
    arrival = F.to_date("received_at").alias("arrival_date")
    write_parted(live_rows(spark, tables_dir).select("*", arrival), "arrival_date", f"{root}/feed")
    # a feed without rows leaves no file to take the columns from
    return spark.read.schema(T.StructType([*LIVE_SCHEMA.fields, T.StructField("arrival_date", T.DateType())])).parquet(f"{root}/feed")


def _refreshed(spark: SparkSession, tables_dir: str) -> refresh.DailyRefresh:
    """The raw table with every arrival day of the live feed merged, one run a
    day."""
    root = run_dir(spark, "refresh")
    daily = refresh.DailyRefresh(spark, root)
    daily.load(raw(spark, tables_dir))
    daily.refresh(_feed_by_arrival(spark, tables_dir, root), "arrival_date")
    return daily


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each day's newly received readings into the raw table, refresh both
    marts and run the checks; one row per day.  (A scheduler keeps one
    :class:`refresh.DailyRefresh` and calls it with each day's feed.)"""
    return _refreshed(spark, tables_dir).report()


def restated_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published hours whose availability-issue rate a later day has changed."""
    return _refreshed(spark, tables_dir).mart("restated_hours")


# --- profiling ----------------------------------------------------------------

def profile_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_files(spark, snapshots_path(tables_dir))


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_schema(spark, raw(spark, tables_dir))


def profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_coverage(raw(spark, tables_dir))


def profile_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_value_counts(raw(spark, tables_dir))


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_missing(raw(spark, tables_dir))


def profile_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_duplicate_rows(raw(spark, tables_dir))


def profile_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_rule_counts(raw(spark, tables_dir))


def surplus_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.surplus_duplicates(raw(spark, tables_dir))


def raw_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.raw_quality_scorecard(raw(spark, tables_dir))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_report(spark, snapshots_path(tables_dir), raw(spark, tables_dir))


# --- station histories --------------------------------------------------------

def station_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.station_completeness(raw(spark, tables_dir))


def missing_bin_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.missing_bin_runs(raw(spark, tables_dir))


def empty_full_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.empty_full_episodes(_staging(quality.clean_states(raw(spark, tables_dir))))


def station_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.station_name_history(staging(spark, tables_dir))


def station_capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.station_capacity_changes(staging(spark, tables_dir))


def station_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.station_relocations(staging(spark, tables_dir))


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.station_daily_summary(staging(spark, tables_dir))


def rolling_station_issue_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rolling_station_issue_rate(history.station_daily_summary(staging(spark, tables_dir)))


def station_rebalancing_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    episodes = history.empty_full_episodes(_staging(quality.clean_states(raw(spark, tables_dir))))
    return history.station_rebalancing_windows(episodes)


def station_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.station_demand_profile(_staging(quality.clean_states(raw(spark, tables_dir))))


def feed_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_agreement(raw(spark, tables_dir), live_rows(spark, tables_dir))


def station_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.station_hour_profile(staging(spark, tables_dir))


def station_bike_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.station_bike_types(staging(spark, tables_dir))


def lost_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.lost_trips(staging(spark, tables_dir))


def area_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.area_outages(staging(spark, tables_dir))


def issue_rate_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riders.issue_rate_cube(staging(spark, tables_dir))


def nearest_alternative(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    stg = staging(spark, tables_dir)
    return nearby.nearest_alternative(empty_full_episodes(spark, tables_dir), stg, marts.latest_station_attributes(stg))


def state_at_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.state_at_instant(raw(spark, tables_dir))


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.demand_shifts(staging(spark, tables_dir))


def trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.trip_flows(staging(spark, tables_dir))


def priority_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return planning.priority_backtest(staging(spark, tables_dir))


def morning_bike_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.morning_bike_targets(_staging(raw(spark, tables_dir), "ts_utc"))


def latest_live_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each station of the live feed stands."""
    return marts.latest_station_attributes(_staging(live_rows(spark, tables_dir)))


def truck_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bikes to move from which station to which, as the live feed
    stands now."""
    shared_dir(spark)
    return transfers.truck_transfers(
        transfers.current_readings(live_rows(spark, tables_dir)), latest_live_positions(spark, tables_dir)
    )


# --- reports ------------------------------------------------------------------

def top_priority_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_priority_stations(station_mart(spark, tables_dir))


def top_empty_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_empty_stations(station_mart(spark, tables_dir))


def top_full_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_full_stations(station_mart(spark, tables_dir))


def closure_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return reports.closure_frequency(station_mart(spark, tables_dir))


def network_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.network_kpis(station_mart(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_of_day_profile(hourly_mart(spark, tables_dir))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trend(hourly_mart(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(hourly_mart(spark, tables_dir))


def weather_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_relation(hourly_mart(spark, tables_dir))


def dry_vs_wet_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dry_vs_wet_hours(hourly_mart(spark, tables_dir))


def network_supply_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.network_supply_balance(_staging(quality.clean_states(raw(spark, tables_dir))))


def network_hourly_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.network_hourly_filled(hourly_mart(spark, tables_dir))


# --- approximate aggregates and forecasts ---------------------------------------

def approx_bin_observed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_bin_observed_stations(raw(spark, tables_dir))


def approx_station_bikes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_station_bikes_quantiles(staging(spark, tables_dir))


def approx_profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_profile_coverage(raw(spark, tables_dir))


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly station coverage: the snapshots' daily sketches, then the live
    feed's merged into them."""
    table = VersionedTable(spark, f"{run_dir(spark, 'coverage')}/daily", coverage.DAILY_SKETCHES)
    coverage.add_readings(table, staging(spark, tables_dir))
    return coverage.period_coverage(coverage.add_readings(table, _staging(live_rows(spark, tables_dir))))


def forecast_empty_next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_empty_next_hour(staging(spark, tables_dir))


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.station_demand_forecast(staging(spark, tables_dir))


def forecast_hourly_issue_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_hourly_issue_rate(hourly_mart(spark, tables_dir))


def station_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.station_usage_clusters(staging(spark, tables_dir))


# --- ingestion -------------------------------------------------------------------

def source_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _deliveries.source_contract(deliveries_df(spark, tables_dir))


def file_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _deliveries.file_fingerprint(deliveries_df(spark, tables_dir))


def idempotent_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the deliveries to the manifest, storing landed bytes and the new
    manifest under the shared folder; returns the per-delivery actions."""
    return landing.land_deliveries(
        spark, deliveries_df(spark, tables_dir), manifest_df(spark, tables_dir),
        run_dir(spark, "landing"),
    )


def landing_manifest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_dir(spark, "landing")
    landing.land_deliveries(spark, deliveries_df(spark, tables_dir), manifest_df(spark, tables_dir), root)
    return spark.read.parquet(f"{root}/manifest")


def _layout(spark: SparkSession, label: str) -> pipeline.RunLayout:
    root = run_dir(spark, label)
    name = "raw_snapshots_" + root.rsplit("-", 1)[-1]
    return pipeline.RunLayout(root=root, raw_table=name)


def load_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the snapshots into a new raw table (action loaded); loading the
    same table again is skipped."""
    layout = _layout(spark, "load")
    return landing.load_once(spark, raw(spark, tables_dir), layout.raw_table, f"{layout.root}/raw")


def full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run on the snapshot source; the report is returned even
    when checks fail (the report's failed_checks row says so)."""
    result = pipeline.full_run(spark, snapshots_path(tables_dir), _layout(spark, "run"),
                               raise_on_failure=False)
    return result.report


def rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.rerun_after_stop(spark, snapshots_path(tables_dir), _layout(spark, "rerun"))


# --- streams ---------------------------------------------------------------------

def _live_source(tables_dir: str) -> str:
    # A glob makes the single feed file readable as a file stream source.
    return live_path(tables_dir).replace("live_readings.parquet", "live_readings*.parquet")


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = run_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def stream_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-staging")
    return live.stream_staging(spark, _live_source(tables_dir), out, ckpt)


def stream_dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-dedup")
    return live.stream_dedup_readings(spark, _live_source(tables_dir), out, ckpt)


def stream_station_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-station")
    return live.stream_station_performance(spark, _live_source(tables_dir), out, ckpt)


def stream_network_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-hourly")
    return live.stream_network_hourly(spark, _live_source(tables_dir), out, ckpt)


def stream_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-changes")
    return live.stream_state_changes(spark, _live_source(tables_dir), out, ckpt)


def stream_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-late")
    return live.stream_late_readings(spark, _live_source(tables_dir), out, ckpt)


def stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-latest")
    return live.stream_latest_state(spark, _live_source(tables_dir), out, ckpt)


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-silence")
    return live.stream_silent_stations(spark, _live_source(tables_dir), out, ckpt)


def live_outage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-outages")
    return live.stream_outage_sessions(spark, _live_source(tables_dir), out, ckpt)


def stream_raw_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-scorecard")
    return live.stream_raw_scorecard(spark, _live_source(tables_dir), out, ckpt)


def stream_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-landing")
    source = table_path(tables_dir, "delivered_files").replace(
        "delivered_files.parquet", "delivered_files*.parquet")
    return live.stream_landing(spark, source, manifest_df(spark, tables_dir), out, ckpt)

