"""Ranked and summarised reports.

Most reports read the marts, which hold one row per station or per hour, so
their inputs stay small however large the raw data grows.  Top-k reports
plan as a take-ordered (a bounded heap per task), and ranking windows run
over those few rows only; where all rows are ranked, partitions rank their own.  The supply balance reads the clean panel and
sums per bin, which combines map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X
from dockpulse.functions.frames import with_rank


def _ranked(df: DataFrame, order: list[Column], columns: list[str], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long")) \
        .select("rank", *columns)


def top_priority_stations(station_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k stations with the highest rebalancing priority score."""
    return _ranked(
        station_mart,
        [F.desc_nulls_last("rebalancing_priority_score"), F.asc_nulls_last("station_id")],
        ["station_id", "station_name", "rebalancing_priority_score",
         "rebalancing_priority_level", "availability_issue_rate"],
        k,
    )


def top_empty_stations(station_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k stations most often empty while operational."""
    return _ranked(
        station_mart,
        [F.desc_nulls_last("empty_rate"), F.asc_nulls_last("station_id")],
        ["station_id", "station_name", "empty_rate", "empty_rate_pct", "operational_observations"],
        k,
    )


def top_full_stations(station_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k stations most often full while operational."""
    return _ranked(
        station_mart,
        [F.desc_nulls_last("full_rate"), F.asc_nulls_last("station_id")],
        ["station_id", "station_name", "full_rate", "full_rate_pct", "operational_observations"],
        k,
    )


def closure_frequency(station_mart: DataFrame) -> DataFrame:
    """Every station ever closed, ranked by how often it was closed."""
    closed = station_mart.filter(F.col("closed_observations") > 0).select(
        "station_id", "station_name", "closed_observations", "total_observations", "closed_rate", "closed_rate_pct"
    )
    return with_rank(closed, [F.desc_nulls_last("closed_rate"), F.asc_nulls_last("station_id")])


def network_kpis(station_mart: DataFrame) -> DataFrame:
    """Station count, stations per priority level, mean and highest issue rate."""
    level = F.col("rebalancing_priority_level")
    return station_mart.agg(
        F.count(F.lit(1)).alias("stations"),
        X.count_if(level == "HIGH").alias("high_priority"),
        X.count_if(level == "MEDIUM").alias("medium_priority"),
        X.count_if(level == "LOW").alias("low_priority"),
        X.count_if(level == "NO_OPERATIONAL_DATA").alias("no_operational_data"),
        F.avg("availability_issue_rate_pct").alias("mean_issue_rate_pct"),
        F.max("availability_issue_rate_pct").alias("max_issue_rate_pct"),
    )


def _pct_means() -> list[Column]:
    return [
        F.avg("empty_station_rate_pct").alias("avg_empty_station_rate_pct"),
        F.avg("full_station_rate_pct").alias("avg_full_station_rate_pct"),
        F.avg("availability_issue_rate_pct").alias("avg_availability_issue_rate_pct"),
    ]


def hour_of_day_profile(hourly_mart: DataFrame) -> DataFrame:
    """Mean empty, full and issue percentages by Paris-local hour of day."""
    return hourly_mart.groupBy("observation_hour").agg(
        F.count(F.lit(1)).alias("hours"), *_pct_means()
    )


def daily_trend(hourly_mart: DataFrame) -> DataFrame:
    """Mean percentages and weather per Paris-local day with its weekday."""
    return hourly_mart.groupBy("observation_date", "weekday_name").agg(
        F.count(F.lit(1)).alias("hours"), *_pct_means(),
        F.avg("avg_temperature_c").alias("avg_temperature_c"),
        F.avg("avg_precipitation_mm").alias("avg_precipitation_mm"),
    )


def weekday_hour_profile(hourly_mart: DataFrame) -> DataFrame:
    """Issue percentage by Paris-local weekday and hour (a heat map)."""
    return hourly_mart.groupBy("weekday_name", "observation_hour").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("availability_issue_rate_pct").alias("avg_availability_issue_rate_pct"),
        F.avg("avg_empty_stations").alias("avg_empty_stations"),
        F.avg("avg_full_stations").alias("avg_full_stations"),
    )


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _pearson(x: str, y: str) -> tuple[Column, Column]:
    """Population Pearson correlation over rows where both are set and not
    NaN; NULL with fewer than two pairs or a side without variance."""
    both = _valid(x) & _valid(y)
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    n = F.count(xs)
    corr = F.when(
        n >= 2,
        F.try_divide(F.covar_pop(xs, ys), F.sqrt(F.var_pop(xs) * F.var_pop(ys))),
    )
    return corr, n


def weather_relation(hourly_mart: DataFrame) -> DataFrame:
    """Correlation of the hourly issue rate with temperature and with
    precipitation, and the number of pairs behind each."""
    ct, nt = _pearson("availability_issue_rate", "avg_temperature_c")
    cp, npr = _pearson("availability_issue_rate", "avg_precipitation_mm")
    return hourly_mart.agg(
        ct.alias("corr_temperature"), nt.alias("pairs_temperature"),
        cp.alias("corr_precipitation"), npr.alias("pairs_precipitation"),
    )


def dry_vs_wet_hours(hourly_mart: DataFrame) -> DataFrame:
    """Availability problems in dry hours against hours with precipitation."""
    p = F.col("avg_precipitation_mm")
    weather = (
        F.when(p.isNull() | F.isnan(p), F.lit("unknown"))
        .when(p == 0, F.lit("dry"))
        .when(p > 0, F.lit("wet"))
        .otherwise(F.lit("unknown"))
    )
    return hourly_mart.groupBy(weather.alias("weather")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("availability_issue_rate_pct").alias("mean_issue_rate_pct"),
        F.avg("avg_temperature_c").alias("mean_temperature_c"),
    )


def network_hourly_filled(hourly_mart: DataFrame) -> DataFrame:
    """Every UTC hour from the first to the last of the mart, with hours
    without bins marked by ``has_data`` false rather than missing.

    The hour grid is generated from the mart's bounds; its size is the
    time span in hours, independent of the data volume.
    """
    present = hourly_mart.filter(F.col("hour_start_utc").isNotNull())
    grid = present.agg(
        F.min("hour_start_utc").alias("lo"), F.max("hour_start_utc").alias("hi")
    ).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start_utc")
    )
    joined = grid.join(
        present.select(
            "hour_start_utc", F.lit(True).alias("has_data"), "time_bins_observed",
            "availability_issue_rate", "avg_network_available_bikes",
        ),
        "hour_start_utc", "left",
    )
    return joined.select(
        "hour_start_utc",
        X.local_wall_clock("hour_start_utc").alias("hour_start_local"),
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
        F.coalesce("time_bins_observed", F.lit(0)).cast("long").alias("time_bins_observed"),
        "availability_issue_rate",
        "avg_network_available_bikes",
    )


# Target fill band used to size rebalancing work: below the low share of
# docks a station needs bikes, above the high share it needs free docks.
LOW_FILL = 0.2
HIGH_FILL = 0.8


def network_supply_balance(clean_staging: DataFrame, low: float = LOW_FILL, high: float = HIGH_FILL) -> DataFrame:
    """Rebalancing workload per UTC hour, over one reading per station and
    bin: bikes needed to lift every station below ``low`` of its capacity to
    that share (rounded up), and docks needed to bring every station above
    ``high`` back to it (rounded down), from trusted readings of stations
    with docks.  Per bin totals, then hourly means over the bins present."""
    usable = X.trusted() & (F.col("capacity") > 0)
    floor_bikes = F.ceil(F.col("capacity") * F.lit(low))
    ceiling_bikes = F.floor(F.col("capacity") * F.lit(high))
    short = F.greatest(floor_bikes - F.col("available_bikes"), F.lit(0))
    excess = F.greatest(F.col("available_bikes") - ceiling_bikes, F.lit(0))
    bins = clean_staging.filter(usable & F.col("time_bin").isNotNull()).groupBy("time_bin").agg(
        F.count(F.lit(1)).alias("stations"),
        X.count_if(short > 0).alias("stations_short"),
        X.count_if(excess > 0).alias("stations_over"),
        F.sum(short).cast("long").alias("bikes_needed"),
        F.sum(excess).cast("long").alias("docks_needed"),
    )
    return bins.groupBy(X.hour_bucket("time_bin").alias("hour_start_utc")).agg(
        F.count(F.lit(1)).alias("bins"),
        F.avg("stations").alias("avg_stations"),
        F.avg("stations_short").alias("avg_stations_short"),
        F.avg("stations_over").alias("avg_stations_over"),
        F.avg("bikes_needed").alias("avg_bikes_needed"),
        F.avg("docks_needed").alias("avg_docks_needed"),
        F.max("bikes_needed").cast("long").alias("max_bikes_needed"),
        F.max("docks_needed").cast("long").alias("max_docks_needed"),
    )
