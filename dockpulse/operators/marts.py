"""The per-station mart, the per-bin metrics and the hourly network mart.

Plan shape, chosen for very large inputs with a hot station:

* Every aggregate is algebraic (counts, sums, min, max), so Spark combines
  map-side before each shuffle; a station or bin holding a third of all
  rows costs one partial row per task, not a hot reducer.
* The "latest non-NULL attribute" needs an ordered aggregate, which Spark
  only plans as a sort-based aggregate.  The station mart therefore first
  hash-aggregates by (station, name, latitude, longitude) -- a small set,
  since attributes rarely change -- and resolves the latest values on that
  reduced table.
* Per-bin measures are sums, combined map-side into one row per bin and
  task; only the bare (bin, station) keys are shuffled for the exact
  distinct station count.  Hours are then built from the per-bin rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X

STATION_MART_COLUMNS = [
    "station_id", "station_name", "latitude", "longitude",
    "first_observation_at", "last_observation_at", "total_observations",
    "operational_observations", "closed_observations", "empty_observations",
    "full_observations", "avg_available_bikes", "avg_available_docks",
    "avg_capacity", "quality_issue_observations", "empty_rate", "full_rate",
    "closed_rate", "availability_issue_rate", "quality_issue_rate",
    "empty_rate_pct", "full_rate_pct", "closed_rate_pct",
    "availability_issue_rate_pct", "quality_issue_rate_pct",
    "rebalancing_priority_score", "rebalancing_priority_level",
]

BIN_METRIC_COLUMNS = [
    "time_bin", "observed_stations", "operational_stations", "closed_stations",
    "empty_stations", "full_stations", "network_available_bikes",
    "network_available_docks", "temperature_c", "precipitation_mm",
    "wind_speed_mps",
]

HOURLY_MART_COLUMNS = [
    "hour_start_utc", "hour_start_local", "observation_date",
    "observation_hour", "weekday_name", "time_bins_observed",
    "avg_observed_stations", "avg_operational_stations",
    "avg_closed_stations", "avg_empty_stations", "avg_full_stations",
    "avg_network_available_bikes", "avg_network_available_docks",
    "empty_station_rate", "full_station_rate", "availability_issue_rate",
    "avg_temperature_c", "avg_precipitation_mm", "avg_wind_speed_mps",
    "empty_station_rate_pct", "full_station_rate_pct",
    "availability_issue_rate_pct",
]

ATTRIBUTES = ["station_name", "latitude", "longitude"]
FIVE_MINUTES = 300_000_000  # microseconds


def _quality_issue() -> Column:
    return (
        F.col("has_inconsistent_bike_total")
        | F.col("has_bikes_over_capacity")
        | F.col("has_negative_count")
    )


def station_partials(staging: DataFrame, *by: str) -> DataFrame:
    """Mergeable per-(station, attributes) partial aggregates of staging, kept
    apart by the columns ``by``.

    Sums and counts merge by addition and instants by min/max, so partials
    of disjoint row sets (e.g. appended increments) combine into the partials
    of their union.
    """
    trusted = X.trusted()
    capacity_guard = X.is_ok() & ~F.col("has_negative_count")
    return staging.groupBy(*by, "station_id", *ATTRIBUTES).agg(
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.count(F.lit(1)).alias("total"),
        X.count_if(X.is_ok()).alias("operational"),
        X.count_if(F.col("is_closed")).alias("closed"),
        X.count_if(F.col("is_empty")).alias("empty"),
        X.count_if(F.col("is_full")).alias("full"),
        X.count_if(_quality_issue()).alias("quality"),
        F.sum(F.when(trusted, F.col("available_bikes"))).alias("bikes_sum"),
        F.count(F.when(trusted, F.col("available_bikes"))).alias("bikes_n"),
        F.sum(F.when(trusted, F.col("available_docks"))).alias("docks_sum"),
        F.count(F.when(trusted, F.col("available_docks"))).alias("docks_n"),
        F.sum(F.when(capacity_guard, F.col("capacity"))).alias("capacity_sum"),
        F.count(F.when(capacity_guard, F.col("capacity"))).alias("capacity_n"),
    )


PARTIAL_SUMS = [
    "total", "operational", "closed", "empty", "full", "quality",
    "bikes_sum", "bikes_n", "docks_sum", "docks_n", "capacity_sum", "capacity_n",
]


def merge_station_partials(partials: DataFrame) -> DataFrame:
    """Re-aggregate partials to the same grain (for incremental merges)."""
    return partials.groupBy("station_id", *ATTRIBUTES).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *[F.sum(c).alias(c) for c in PARTIAL_SUMS],
    )


def _latest(attribute: str) -> Column:
    """Value from the latest instant among partials where it is present;
    ties go to the larger value, NULL instants rank below any instant."""
    return F.max(
        F.when(F.col(attribute).isNotNull(), F.struct(F.col("last_at").alias("at"), F.col(attribute).alias("v")))
    )


def station_mart_from_partials(partials: DataFrame) -> DataFrame:
    """Finish the station mart from (station, attributes) partials."""
    per_station = partials.groupBy("station_id").agg(
        _latest("station_name").alias("_name"),
        _latest("latitude").alias("_lat"),
        _latest("longitude").alias("_lon"),
        F.min("first_at").alias("first_observation_at"),
        F.max("last_at").alias("last_observation_at"),
        *[F.sum(c).alias(c) for c in PARTIAL_SUMS],
    )
    empty_full = F.col("empty_observations") + F.col("full_observations")
    return (
        per_station.select(
            "station_id",
            F.col("_name.v").alias("station_name"),
            F.col("_lat.v").alias("latitude"),
            F.col("_lon.v").alias("longitude"),
            "first_observation_at",
            "last_observation_at",
            F.col("total").alias("total_observations"),
            F.col("operational").alias("operational_observations"),
            F.col("closed").alias("closed_observations"),
            F.col("empty").alias("empty_observations"),
            F.col("full").alias("full_observations"),
            X.safe_ratio("bikes_sum", "bikes_n").alias("avg_available_bikes"),
            X.safe_ratio("docks_sum", "docks_n").alias("avg_available_docks"),
            X.safe_ratio("capacity_sum", "capacity_n").alias("avg_capacity"),
            F.col("quality").alias("quality_issue_observations"),
        )
        .withColumns({
            "empty_rate": X.safe_ratio("empty_observations", "operational_observations"),
            "full_rate": X.safe_ratio("full_observations", "operational_observations"),
            "closed_rate": X.safe_ratio("closed_observations", "total_observations"),
            "availability_issue_rate": X.safe_ratio(empty_full, "operational_observations"),
            "quality_issue_rate": X.safe_ratio("quality_issue_observations", "total_observations"),
        })
        .withColumns({
            "empty_rate_pct": X.percent_round("empty_rate"),
            "full_rate_pct": X.percent_round("full_rate"),
            "closed_rate_pct": X.percent_round("closed_rate"),
            "availability_issue_rate_pct": X.percent_round("availability_issue_rate"),
            "quality_issue_rate_pct": X.percent_round("quality_issue_rate"),
        })
        .withColumn("rebalancing_priority_score", F.col("availability_issue_rate_pct"))
        .withColumn(
            "rebalancing_priority_level",
            X.priority_level("operational_observations", "rebalancing_priority_score"),
        )
        .select(*STATION_MART_COLUMNS)
    )


def station_performance(staging: DataFrame) -> DataFrame:
    """The per-station mart: counts, trusted averages, rates, score, level."""
    return station_mart_from_partials(station_partials(staging))


def latest_station_attributes(staging: DataFrame) -> DataFrame:
    """Newest known name, latitude and longitude per station, each chosen
    independently; ``name_observed_at`` is when the name was seen."""
    partials = staging.groupBy("station_id", *ATTRIBUTES).agg(
        F.max("observed_at").alias("last_at")
    )
    latest = partials.groupBy("station_id").agg(
        _latest("station_name").alias("_name"),
        _latest("latitude").alias("_lat"),
        _latest("longitude").alias("_lon"),
    )
    return latest.select(
        "station_id",
        F.col("_name.v").alias("station_name"),
        F.col("_lat.v").alias("latitude"),
        F.col("_lon.v").alias("longitude"),
        F.col("_name.at").alias("name_observed_at"),
    )


def bin_measures(staging: DataFrame) -> DataFrame:
    """Per-bin row counts by state, trusted supply and weather sums.

    Every measure is a sum, so each task ships one partial row per bin to
    the shuffle however many stations and repeats the bin holds.
    """
    trusted = X.trusted()
    aggs = [
        X.count_if(X.is_ok()).alias("operational_stations"),
        X.count_if(F.col("is_closed")).alias("closed_stations"),
        X.count_if(F.col("is_empty")).alias("empty_stations"),
        X.count_if(F.col("is_full")).alias("full_stations"),
        X.sum_when(trusted, "available_bikes").alias("network_available_bikes"),
        X.sum_when(trusted, "available_docks").alias("network_available_docks"),
    ]
    for c in ("temperature_c", "precipitation_mm", "wind_speed_mps"):
        aggs += [F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n")]
    return staging.groupBy("time_bin").agg(*aggs)


def bin_observed_stations(staging: DataFrame) -> DataFrame:
    """Exact distinct stations per bin.  Only the (bin, station) keys are
    shuffled, de-duplicated map-side first."""
    return (
        staging.select("time_bin", "station_id").filter(F.col("station_id").isNotNull())
        .distinct()
        .groupBy("time_bin").agg(F.count(F.lit(1)).alias("observed_stations"))
    )


def bin_keys(staging: DataFrame) -> DataFrame:
    """Per bin: its exact distinct stations (``observed_stations``) and its
    (station, bin) keys with more than one row (``repeated_keys``).

    A station's rows are counted per hour, with one counter for each five
    minutes, so that an hour is one row in memory and in the shuffle.  Bins off
    the five-minute grid are exact, too: they make hours of their own.
    """
    at, step = F.unix_micros("time_bin"), F.col("_step").cast("bigint") * FIVE_MINUTES
    steps = F.coalesce(F.floor(F.pmod(at, F.lit(12 * FIVE_MINUTES)) / FIVE_MINUTES), F.lit(0))
    hours = (
        staging.select("station_id", at.alias("_at"), steps.alias("_step"))
        .groupBy("station_id", (F.col("_at") - step).alias("_start"))
        .agg(*[X.count_if(F.col("_step") == i).alias(f"_{i}") for i in range(12)])
    )
    keys = hours.select("station_id", "_start", F.posexplode(F.array(*[f"_{i}" for i in range(12)])).alias("_step", "_rows"))
    return (
        keys.filter("_rows > 0")
        .groupBy(F.timestamp_micros(F.col("_start") + step).alias("time_bin"))
        .agg(F.count("station_id").alias("observed_stations"), X.count_if(F.col("_rows") > 1).alias("repeated_keys"))
    )


def bins_from_parts(measures: DataFrame, observed: DataFrame) -> DataFrame:
    """Bin metrics from per-bin measures and distinct station counts (a bin
    whose rows all lack a station observes 0 stations)."""
    joined = measures.alias("m").join(
        observed.alias("o"), F.col("m.time_bin").eqNullSafe(F.col("o.time_bin")), "left"
    )
    return joined.select(
        F.col("m.time_bin").alias("time_bin"),
        F.coalesce(F.col("o.observed_stations"), F.lit(0)).cast("long").alias("observed_stations"),
        *[F.col(f"m.{c}").cast("long").alias(c) for c in (
            "operational_stations", "closed_stations", "empty_stations", "full_stations",
            "network_available_bikes", "network_available_docks")],
        *[F.try_divide(F.col(f"m.{c}_sum"), F.col(f"m.{c}_n").cast("double")).alias(c)
          for c in ("temperature_c", "precipitation_mm", "wind_speed_mps")],
    )


def bin_metrics(staging: DataFrame) -> DataFrame:
    """Per five-minute bin: stations observed (exact distinct), row counts
    by state, trusted bike and dock supply, mean weather."""
    return bins_from_parts(bin_measures(staging), bin_observed_stations(staging)).select(*BIN_METRIC_COLUMNS)


def network_hourly_from_bins(bins: DataFrame) -> DataFrame:
    """Hourly mart from bin metrics: unweighted means over bins,
    ratio-of-sums rates, mean of bin weather means, Paris-local calendar."""
    hourly = bins.groupBy(X.hour_bucket("time_bin").alias("hour_start_utc")).agg(
        F.count(F.lit(1)).alias("time_bins_observed"),
        F.avg("observed_stations").alias("avg_observed_stations"),
        F.avg("operational_stations").alias("avg_operational_stations"),
        F.avg("closed_stations").alias("avg_closed_stations"),
        F.avg("empty_stations").alias("avg_empty_stations"),
        F.avg("full_stations").alias("avg_full_stations"),
        F.avg("network_available_bikes").alias("avg_network_available_bikes"),
        F.avg("network_available_docks").alias("avg_network_available_docks"),
        F.sum("operational_stations").alias("_operational"),
        F.sum("empty_stations").alias("_empty"),
        F.sum("full_stations").alias("_full"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("precipitation_mm").alias("avg_precipitation_mm"),
        F.avg("wind_speed_mps").alias("avg_wind_speed_mps"),
    )
    local = X.local_wall_clock("hour_start_utc")
    return (
        hourly.withColumn("hour_start_local", local)
        .withColumns({
            "observation_date": F.to_date("hour_start_local"),
            "observation_hour": F.hour("hour_start_local").cast("long"),
            "weekday_name": F.date_format("hour_start_local", "EEEE"),
            "empty_station_rate": X.safe_ratio("_empty", "_operational"),
            "full_station_rate": X.safe_ratio("_full", "_operational"),
            "availability_issue_rate": X.safe_ratio(F.col("_empty") + F.col("_full"), "_operational"),
        })
        .withColumns({
            "empty_station_rate_pct": X.percent_round("empty_station_rate"),
            "full_station_rate_pct": X.percent_round("full_station_rate"),
            "availability_issue_rate_pct": X.percent_round("availability_issue_rate"),
        })
        .select(*HOURLY_MART_COLUMNS)
    )


def network_hourly(staging: DataFrame) -> DataFrame:
    """The hourly network mart over staging rows."""
    return network_hourly_from_bins(bin_metrics(staging))
