"""Approximate aggregates for fast monitoring at scale.

Distinct counts use HyperLogLog++ sketches and quantiles use mergeable
quantile summaries; both combine map-side, so a hot station or bin costs a
small sketch per task rather than an exact distinct set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X

# Relative standard deviation of the distinct-count sketches.
BIN_DISTINCT_RSD = 0.01
TABLE_DISTINCT_RSD = 0.004
# Quantile accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_bin_observed_stations(raw: DataFrame) -> DataFrame:
    """Estimated distinct stations per five-minute bin."""
    return raw.groupBy("tbin_utc").agg(
        F.approx_count_distinct("station_id", BIN_DISTINCT_RSD).cast("double")
        .alias("approx_observed_stations")
    ).select(
        F.expr("timestamp_micros(tbin_utc div 1000)").alias("time_bin"),
        "approx_observed_stations",
    )


def approx_station_bikes_quantiles(staging: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of trusted bikes per station."""
    trusted = staging.filter(X.trusted() & F.col("available_bikes").isNotNull())
    q = F.percentile_approx("available_bikes", [0.5, 0.9], QUANTILE_ACCURACY)
    return trusted.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("trusted_rows"), q.alias("_q")
    ).select(
        "station_id", "trusted_rows",
        F.col("_q")[0].cast("double").alias("median_bikes"),
        F.col("_q")[1].cast("double").alias("p90_bikes"),
    )


def approx_profile_coverage(raw: DataFrame) -> DataFrame:
    """Exact time bounds and row count with estimated distinct stations and bins."""
    return raw.agg(
        F.min("ts_utc").alias("earliest_ts_utc"),
        F.max("ts_utc").alias("latest_ts_utc"),
        F.approx_count_distinct("station_id", TABLE_DISTINCT_RSD).cast("double").alias("approx_unique_stations"),
        F.approx_count_distinct("tbin_utc", TABLE_DISTINCT_RSD).cast("double").alias("approx_unique_time_bins"),
        F.count(F.lit(1)).alias("total_rows"),
    )
