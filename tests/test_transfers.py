"""The truck plan keeps every station's limit and is never dearer than chance."""

from __future__ import annotations

import math
import os
import random

import pytest

from dockpulse.operators.transfers import current_readings, truck_transfers
from dockpulse.plans import jobs


def metres(a, b):
    (p, q), (r, s) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    return 6_371_000 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))


def check_plan(plan, stations):
    """stations: id -> (bikes, capacity, position)"""
    surplus = {i: b - 4 * c // 5 for i, (b, c, _) in stations.items() if 5 * b > 4 * c}
    need = {i: -(-c // 5) - b for i, (b, c, _) in stations.items() if 5 * b < c}
    moved = sum(p["bikes"] for p in plan)
    assert moved == min(sum(surplus.values()), sum(need.values()))
    assert len({(p["from_station_id"], p["to_station_id"]) for p in plan}) == len(plan) and all(p["bikes"] > 0 for p in plan)
    for limits, side in ((surplus, "from_station_id"), (need, "to_station_id")):
        for station in {p[side] for p in plan}:
            assert sum(p["bikes"] for p in plan if p[side] == station) <= limits[station]
    if moved:
        at = lambda i: stations[i][2]
        cost = sum(p["bikes"] * metres(at(p["from_station_id"]), at(p["to_station_id"])) for p in plan)
        chance = sum(s * n * metres(at(i), at(j)) for i, s in surplus.items() for j, n in need.items())
        assert cost <= chance * moved / sum(surplus.values()) / sum(need.values()) * (1 + 1e-9)
    return moved


@pytest.mark.parametrize("seed, givers, takers", [(1, 6, 6), (2, 9, 2), (3, 2, 9), (4, 1, 1), (5, 3, 0)])
def test_made_up_networks(spark, seed, givers, takers):
    rng = random.Random(seed)
    stations = {}
    for i in range(givers + takers + 3):
        capacity = rng.randrange(11, 40)
        bikes = capacity - rng.randrange(2) if i < givers else rng.randrange(2) if i < givers + takers else capacity // 2
        stations[i] = bikes, capacity, (48.8 + rng.random() / 10, 2.2 + rng.random() / 5)
    readings = spark.createDataFrame([(i, b, c, "OK") for i, (b, c, _) in stations.items()], "station_id long, bikes long, capacity long, status string")
    places = spark.createDataFrame([(i, *p) for i, (_, _, p) in stations.items()], "station_id long, latitude double, longitude double")
    assert (check_plan(truck_transfers(readings, places).collect(), stations) > 0) == bool(takers)


def test_work_does_not_grow_with_bikes(spark):
    # made-up stations with billions of docks
    many = 10**10
    stations = {1: (many, many, (48.8, 2.2)), 2: (0, many, (48.9, 2.3)), 3: (many, many, (48.9, 2.31)), 4: (0, many, (48.8, 2.21))}
    readings = spark.createDataFrame([(i, b, c, "OK") for i, (b, c, _) in stations.items()], "station_id long, bikes long, capacity long, status string")
    places = spark.createDataFrame([(i, *p) for i, (_, _, p) in stations.items()], "station_id long, latitude double, longitude double")
    plan = truck_transfers(readings, places).collect()
    check_plan(plan, stations)
    assert {(p["from_station_id"], p["to_station_id"]) for p in plan} == {(1, 4), (3, 2)}


def test_the_live_feed(spark, odd_dir):
    plan = jobs.truck_transfers(spark, odd_dir).collect()
    live = spark.read.parquet(os.path.join(odd_dir, "live_readings.parquet"))
    places = {r["station_id"]: (r["latitude"], r["longitude"]) for r in jobs.latest_live_positions(spark, odd_dir).collect()}
    stations = {
        r["station_id"]: (r["bikes"], r["capacity"], places[r["station_id"]])
        for r in current_readings(live).collect()
        if r["status"] == "OK" and 0 <= r["bikes"] <= r["capacity"] and all(x is not None and math.isfinite(x) for x in places[r["station_id"]])
    }
    check_plan(plan, stations)
