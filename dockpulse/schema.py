"""Column names and types of the snapshot data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen source columns of a snapshot file, in source order.
RAW_COLUMNS = [
    "ts_utc", "tbin_utc", "station_id", "bikes", "capacity", "mechanical",
    "ebike", "status", "lat", "lon", "name", "temp_C", "precip_mm", "wind_mps",
]

RAW_SCHEMA = T.StructType([
    T.StructField("ts_utc", T.LongType()),
    T.StructField("tbin_utc", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("bikes", T.LongType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("mechanical", T.LongType()),
    T.StructField("ebike", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("temp_C", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("wind_mps", T.DoubleType()),
])

LIVE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())]
)

KEY_COLUMNS = ["station_id", "tbin_utc"]
FLOAT_COLUMNS = ["lat", "lon", "temp_C", "precip_mm", "wind_mps"]

# Valid raw status values and the priority levels of the station mart.
STATUS_OK = "OK"
STATUS_CLOSED = "CLOSED"
ACCEPTED_STATUSES = ["OK", "CLOSED"]
PRIORITY_LEVELS = ["HIGH", "MEDIUM", "LOW", "NO_OPERATIONAL_DATA"]

# Score thresholds of the priority levels, in percent of operational rows.
HIGH_PRIORITY_SCORE = 10.0
MEDIUM_PRIORITY_SCORE = 5.0

LOCAL_TIME_ZONE = "Europe/Paris"
BIN_NANOS = 300_000_000_000
