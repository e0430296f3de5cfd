"""Plans from past days and trips between areas, by hand and by plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from dockpulse.operators import flows, planning
from dockpulse.operators.staging import staging_snapshots
from dockpulse.schema import RAW_SCHEMA
from tests.test_timelines_and_alternatives import BIN, paris, raw, rows, trusted  # fixtures, too
from tests.test_transfers import metres

NOON = 1_774_872_000 * 10**9  # 2026-03-30 12:00 UTC, 14:00 in Paris
DAY = 288 * BIN


def readings(spark, *found):
    """Raw rows of (bin, station, bikes, capacity, status), made up for the test."""
    return spark.createDataFrame(
        [(at, at, s, bikes, cap, bikes, 0, status, 48.85, 2.35, "S", 9.0, 0.0, 1.0) for at, s, bikes, cap, status in found], RAW_SCHEMA)


def test_levels_come_from_earlier_days_only(spark):
    table = readings(
        spark,
        (NOON, 1, 0, 9, "OK"), (NOON, 2, 5, 9, "OK"), (NOON, 3, 0, 9, "CLOSED"),
        # station 1 is in trouble again, station 2 only from now on; station 4 is new
        (NOON + DAY, 1, 9, 9, "OK"), (NOON + DAY, 1, 4, 9, "OK"), (NOON + DAY, 2, 0, 9, "OK"), (NOON + DAY, 4, 0, 9, "OK"),
        (NOON + 2 * DAY, 3, 2, 9, "OK"),
        (None, 2, 0, 9, "OK"), (NOON + 3 * DAY, None, 0, 9, "OK"),
    )
    found = planning.priority_backtest(staging_snapshots(table)).orderBy("observation_date", "rebalancing_priority_level").collect()
    first, second = dt.date(2026, 3, 31), dt.date(2026, 4, 1)
    assert [tuple(r) for r in found] == [
        (first, "HIGH", 1, 2, 1, 0.5, 0.5), (first, "LOW", 1, 1, 1, 1.0, 0.5), (first, "NO_OPERATIONAL_DATA", 1, 0, 0, None, 0.0),
        (second, "HIGH", 3, 0, 0, None, None), (second, "NO_OPERATIONAL_DATA", 1, 1, 0, 0.0, None),
    ]


def test_morning_targets(spark):
    table = readings(
        spark,
        # station 1 loses three bikes, then gains one: four or five of six at the start never run out
        (NOON, 1, 3, 6, "OK"), (NOON + BIN, 1, 0, 6, "OK"), (NOON + 2 * BIN, 1, 1, 6, "OK"),
        # before six in Paris, not trusted, or without a bin
        (NOON - 9 * 12 * BIN, 1, 6, 6, "OK"), (NOON + 3 * BIN, 1, 7, 6, "OK"), (NOON + 3 * BIN, 1, 0, 60, "CLOSED"), (None, 1, 0, 6, "OK"),
        # a station with one dock is always empty or full
        (NOON, 2, 1, 1, "OK"), (NOON + DAY, 2, 0, 1, "OK"),
    )
    found = planning.morning_bike_targets(staging_snapshots(table, "ts_utc")).orderBy("station_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 4, 0, 1), (2, 2, 2, 0, 2, 2)]


@pytest.mark.parametrize("job", [planning.priority_backtest, planning.morning_bike_targets, flows.trip_flows])
def test_plans_without_rows(spark, job):
    assert job(staging_snapshots(spark.createDataFrame([], RAW_SCHEMA), "ts_utc")).collect() == []


def test_trip_flows(raw, rows):
    """Against scaling rows and columns in turn."""
    bins, cells = defaultdict(list), {}
    for r in rows:
        if r[2] is not None and r[8] is not None:
            cells[r[2]] = math.floor(r[8] * 200), math.floor(r[9] * 133)
        if r[1] is not None and r[2] is not None and trusted(r):
            bins[r[2], r[1]].append(r[3])
    bikes = {k: sum(v) / len(v) for k, v in bins.items()}
    sums = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for (station, at), now in bikes.items():
        later = bikes.get((station, at + BIN))
        if later is not None and station in cells:
            sums[paris(at).hour][cells[station]][later > now] += abs(later - now)
    middle = lambda cell: ((cell[0] + 0.5) / 200, (cell[1] + 0.5) / 133)
    expected = {}
    for hour, areas in sums.items():
        origins, targets = ([a for a in areas if areas[a][i] > 0] for i in (0, 1))
        near = np.array([[math.exp(-metres(middle(a), middle(b)) / 2000) for b in targets] for a in origins])
        sent, received = np.array([areas[a][0] for a in origins]), np.array([areas[a][1] for a in targets])
        received *= sent.sum() / received.sum()
        b = np.ones(len(targets))
        for _ in range(20_000):
            a = sent / (near @ b)
            b = received / (near.T @ a)
        expected |= {(hour, *o, *t): a[i] * near[i, j] * b[j] for i, o in enumerate(origins) for j, t in enumerate(targets)}
    found = {tuple(r)[:5]: r["trips"] for r in flows.trip_flows(staging_snapshots(raw)).collect()}
    assert found.keys() == expected.keys() and len(found) == 94
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-5) for k in expected)


def test_many_areas_balance():
    rng = np.random.default_rng(5)
    places = rng.random((2, 60, 2)) * 8
    cost = np.linalg.norm(places[0][:, None] - places[1], axis=2)
    sent, received = rng.random(60) ** 4 + 1e-3, rng.random(60) ** 4 + 1e-3
    received *= sent.sum() / received.sum()
    near, b = np.exp(-cost), np.ones(60)
    for _ in range(50_000):
        a = sent / (near @ b)
        b = received / (near.T @ a)
    assert np.allclose(flows.balanced(sent, received, cost), a[:, None] * near * b, rtol=1e-5, atol=0)


def test_areas_far_apart_balance():
    """Two bikes must leave a town 4,000 km away."""
    place = np.array([0.0, 0.5, 1.0, 2000.0])
    sent, received = np.array([4.0, 3.0, 2.0, 5.0]), np.array([5.0, 3.0, 3.0, 3.0])
    trips = flows.balanced(sent, received, np.abs(place[:, None] - place))
    assert np.allclose(trips.sum(1), sent) and np.allclose(trips.sum(0), received)
    assert math.isclose(trips[3, 3], 3) and math.isclose(trips[3, :3].sum(), 2)
