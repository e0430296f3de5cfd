"""Jobs over a made-up network against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import shutil
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from dockpulse.operators import marts, nearby
from dockpulse.operators.staging import staging_snapshots
from dockpulse.schema import LIVE_SCHEMA, RAW_SCHEMA
from dockpulse.streaming import live
from tests.test_transfers import metres

BIN = 300 * 10**9
START = 1_774_742_400 * 10**9  # 2026-03-29 00:00, when clocks change in Paris


def instant(nanos):
    return dt.datetime.fromtimestamp(nanos // 1000 / 1e6, dt.timezone.utc)


def paris(nanos):
    return instant(nanos).astimezone(ZoneInfo("Europe/Paris"))


@pytest.fixture(scope="module")
def rows():
    """Eight days of five stations, some near each other, with gaps, repeats,
    closed and impossible readings, and one station without a position."""
    rng = random.Random(8)
    places = [(48.85, 2.35), (48.852, 2.351), (48.9, 2.2), (48.8501, 2.3499), (None, 2.3)]
    out = []
    for station, (lat, lon) in enumerate(places):
        bikes = 2
        for i in range(0, 8 * 288, 3):
            for b in range(i, i + 2):
                bikes = min(4, max(0, bikes + rng.randrange(-1, 2) * (2 if i > 1200 else 1)))
                if rng.random() < 0.1:
                    continue
                at = START + b * BIN
                status = rng.choice(["OK"] * 12 + ["CLOSED", "ok", None])
                row = (at + rng.randrange(BIN), at, station, bikes + 9 * (rng.random() < 0.02), 4, bikes, 0, status, lat, lon, f"S{station}", 9.0, 0.0, 1.0)
                out += [row] * (1 + (rng.random() < 0.05))
    out += [(None, START, 1, 2, 4, 2, 0, "OK", None, None, None, None, None, None), (START, None, None, 0, 4, 0, 0, "OK", 48.8, 2.3, "x", None, None, None)]
    return out


@pytest.fixture(scope="module")
def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(4).cache()


def trusted(r):
    return r[7] == "OK" and 0 <= r[3] <= r[4]


def test_silent_stations(spark, tmp_path):
    """Readings that arrive in three files; the alert is out before the station
    speaks again, and late readings don't count."""
    minute = lambda m: dt.datetime(2026, 3, 30, 12) + dt.timedelta(minutes=m)
    nanos = lambda m: int((minute(m) - dt.datetime(1970, 1, 1)).total_seconds()) * 10**9
    row = lambda station, taken, received: (None if taken is None else nanos(taken), None, station, *[None] * 11, minute(received))
    files = [
        [row(1, 0, 1), row(1, 0, 2), row(1, 20, 20), row(2, 0, 5), row(3, 0, 30)],  # the last arrives too late
        [row(None, 60, 60), row(1, 10, 61), row(2, None, 61)],
        [row(1, 69, 70), row(1, 69, 70), row(2, 30, 59), row(1, 90, 90)],
    ]
    source, found = tmp_path / "in", []
    source.mkdir()
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, LIVE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"file-{i}"))
        part = next(f for f in os.listdir(tmp_path / f"file-{i}") if f.endswith(".parquet"))
        shutil.copy(tmp_path / f"file-{i}" / part, source / f"{i}.parquet")
        alerts = live.stream_silent_stations(spark, str(source), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        found.append(sorted((a["station_id"], a["silent_since"], a["last_observed_at"], a["resumed_at"]) for a in alerts.collect()))
    assert found == [
        [],
        [(1, minute(50), minute(20), None), (2, minute(30), minute(0), None)],
        [(1, minute(50), minute(20), minute(70)), (2, minute(30), minute(0), minute(59)), (2, minute(60), minute(30), None)],
    ]


@pytest.mark.parametrize("stream", [live.stream_dedup_readings, live.stream_latest_state, live.stream_silent_stations])
def test_streams_without_rows(spark, tmp_path, stream):
    spark.createDataFrame([], LIVE_SCHEMA).write.parquet(str(tmp_path / "in"))
    assert stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect() == []


def test_neighbours_in_a_crowded_cell(spark):
    """Made-up stations, most of them within one grid cell and some apart."""
    rng = random.Random(5)
    places = {i: (48.8 + rng.random() / (100 if i < 400 else 20), 2.2 + rng.random() / (100 if i < 400 else 20)) for i in range(430)}
    table = spark.createDataFrame([(i, *p) for i, p in places.items()], "station_id long, latitude double, longitude double")
    found = defaultdict(list)
    for r in nearby.neighbours(table).orderBy("station_id", "rank").collect():
        found[r["station_id"]].append(r["other"])
    for i, others in found.items():
        ranked = sorted((metres(places[i], places[o]), o) for o in places if o != i)
        assert others == [o for _, o in ranked[:len(others)]]
    assert sum(len(others) == nearby.LISTED for others in found.values()) > 390
