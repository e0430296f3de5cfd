"""The flagged staging view over raw snapshots.

Staging never drops or repairs a row: it renames, derives instants and the
UTC calendar of the bin, computes free docks and flags state and quality
issues.  It is a single projection, so Spark fuses it into the scan's
code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X

STAGING_COLUMNS = [
    "observed_at", "time_bin", "observation_date", "observation_hour",
    "weekday_name", "station_id", "station_name", "latitude", "longitude",
    "status", "available_bikes", "capacity", "available_mechanical_bikes",
    "available_ebikes", "available_docks", "temperature_c", "precipitation_mm",
    "wind_speed_mps", "is_closed", "is_empty", "is_full",
    "has_inconsistent_bike_total", "has_bikes_over_capacity",
    "has_negative_count",
]


def staging_snapshots(raw: DataFrame, *extra: str) -> DataFrame:
    """Standardize raw rows into the 24 staging columns (plus ``extra``
    raw columns carried unchanged at the end)."""
    time_bin = X.nanos_to_timestamp("tbin_utc")
    return raw.select(
        X.nanos_to_timestamp("ts_utc").alias("observed_at"),
        time_bin.alias("time_bin"),
        X.utc_date(time_bin).alias("observation_date"),
        X.utc_hour(time_bin).alias("observation_hour"),
        X.weekday_name(time_bin).alias("weekday_name"),
        F.col("station_id"),
        F.col("name").alias("station_name"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("status"),
        F.col("bikes").alias("available_bikes"),
        F.col("capacity"),
        F.col("mechanical").alias("available_mechanical_bikes"),
        F.col("ebike").alias("available_ebikes"),
        (F.col("capacity") - F.col("bikes")).alias("available_docks"),
        F.col("temp_C").alias("temperature_c"),
        F.col("precip_mm").alias("precipitation_mm"),
        F.col("wind_mps").alias("wind_speed_mps"),
        X.is_closed().alias("is_closed"),
        X.is_empty().alias("is_empty"),
        X.is_full().alias("is_full"),
        X.inconsistent_total().alias("has_inconsistent_bike_total"),
        X.over_capacity().alias("has_bikes_over_capacity"),
        X.negative_count().alias("has_negative_count"),
        *[F.col(c) for c in extra],
    )
