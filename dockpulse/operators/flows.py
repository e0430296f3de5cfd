"""How many bikes ride from which area to which.

Snapshots show bikes leaving and reaching stations, not their ways.  The
likeliest ways are those of a gravity model: trips thin out with distance, and
every area sends and receives as many bikes as were seen there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X
from dockpulse.operators import marts
from dockpulse.operators.riders import CELLS_PER_LATITUDE, CELLS_PER_LONGITUDE, bin_steps
from dockpulse.operators.transfers import EARTH_RADIUS_M, is_position

#: Distance over which trips thin out by a factor of e.
REACH_M = 2000.0
FLOW_SCHEMA = "local_hour long, from_lat_cell long, from_lon_cell long, to_lat_cell long, to_lon_cell long, trips double"


def area_traffic(staging: DataFrame) -> DataFrame:
    """Per local hour of day and area of about 550 m square: bikes that left and
    reached its stations between readings five minutes apart."""
    hour = F.hour(X.local_wall_clock("time_bin")).cast("long")
    moved = bin_steps(staging).groupBy("station_id", hour.alias("local_hour")).agg(
        F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("rentals"), F.sum(F.greatest("change", F.lit(0.0))).alias("returns")
    )
    areas = marts.latest_station_attributes(staging).filter(is_position()).select(
        "station_id",
        F.floor(F.col("latitude") * CELLS_PER_LATITUDE).alias("lat_cell"),
        F.floor(F.col("longitude") * CELLS_PER_LONGITUDE).alias("lon_cell"),
    )
    return moved.join(areas, "station_id").groupBy("local_hour", "lat_cell", "lon_cell").agg(
        F.sum("rentals").alias("rentals"), F.sum("returns").alias("returns")
    )


def balanced(sent: np.ndarray, received: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The matrix ``exp(u[i] + v[j] - cost[i, j])`` with the given row and column
    sums, whose totals are equal.

    ``v`` follows from ``u``, which Newton steps improve; where one does not, ``u``
    is scaled to the row sums instead, which always does.  Costs begin flattened
    and are sharpened by halves, so that areas far from all others balance, too."""
    def matrix(u: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, float]:
        logs = u[:, None] - cost
        top = logs.max(0)
        v = np.log(received) - top - np.log(np.exp(logs - top).sum(0))
        return np.exp(logs + v), sent @ u + received @ v

    flatter = 2.0 ** max(0, np.ceil(np.log2(max(cost.max(), 1.0) / 8)))
    u = np.zeros(len(sent))
    while True:
        sharp = cost / flatter
        trips, value = matrix(u, sharp)
        for _ in range(1000):
            rows = trips.sum(1)
            if np.abs(rows / sent - 1).max() < 1e-9:
                break
            slope = np.diag(rows) - (trips / received) @ trips.T
            # adding a constant to u changes nothing, which leaves the slope singular
            step = np.linalg.solve(slope + np.diag(rows * 1e-9) + rows.mean() / len(rows), sent - rows)
            moved = u + np.clip(step, -5, 5)
            tried, gained = matrix(moved, sharp)
            if not gained > value:
                moved = u + np.log(sent) - np.log(np.maximum(rows, 1e-300))
                tried, gained = matrix(moved, sharp)
            u, trips, value = moved, tried, gained
        if flatter == 1:
            return trips
        flatter /= 2
        u = u * 2


def hour_flows(areas: pd.DataFrame) -> pd.DataFrame:
    """Trips between all areas of one hour of day."""
    origins, targets = areas[areas["rentals"] > 0], areas[areas["returns"] > 0]
    if origins.empty or targets.empty:
        return pd.DataFrame(columns=["local_hour", "from_lat_cell", "from_lon_cell", "to_lat_cell", "to_lon_cell", "trips"])
    lat_a, lat_b = (np.radians((t["lat_cell"].to_numpy() + 0.5) / CELLS_PER_LATITUDE) for t in (origins, targets))
    lon_a, lon_b = (np.radians((t["lon_cell"].to_numpy() + 0.5) / CELLS_PER_LONGITUDE) for t in (origins, targets))
    half = np.sin((lat_a[:, None] - lat_b) / 2) ** 2 + np.cos(lat_a)[:, None] * np.cos(lat_b) * np.sin((lon_a[:, None] - lon_b) / 2) ** 2
    metres = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1)))
    sent, received = origins["rentals"].to_numpy(), targets["returns"].to_numpy()
    trips = balanced(sent, received * (sent.sum() / received.sum()), metres / REACH_M)
    repeat, tile = np.repeat(np.arange(len(origins)), len(targets)), np.tile(np.arange(len(targets)), len(origins))
    return pd.DataFrame({
        "local_hour": areas["local_hour"].iloc[0],
        "from_lat_cell": origins["lat_cell"].to_numpy()[repeat], "from_lon_cell": origins["lon_cell"].to_numpy()[repeat],
        "to_lat_cell": targets["lat_cell"].to_numpy()[tile], "to_lon_cell": targets["lon_cell"].to_numpy()[tile],
        "trips": trips.ravel(),
    })


def trip_flows(staging: DataFrame) -> DataFrame:
    """Likely trips per local hour of day from each area to each.

    All readings are summed up by Spark; an hour is then balanced in one task,
    which holds a matrix of the city's areas (1,000 areas: 8 MB), however many
    days it covers.  Returns are scaled to add up to the hour's rentals.  An hour
    without either has no rows."""
    return area_traffic(staging).groupBy("local_hour").applyInPandas(hour_flows, FLOW_SCHEMA)
