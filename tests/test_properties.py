"""Properties over generated dirty panels: results do not depend on row
order or partitioning, totals are conserved, rates stay in [0, 1], and a
row is never both empty and full."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockpulse.operators import marts, profiling
from dockpulse.operators.staging import staging_snapshots
from dockpulse.schema import RAW_SCHEMA
from tests.frames import assert_same_rows, spark_rows

BIN = 300_000_000_000
T0 = 1774224000 * 1_000_000_000

# Made-up readings: few stations and bins so keys repeat; NULLs, stray
# statuses, negative and over-capacity counts all occur.
maybe = st.one_of
row = st.tuples(
    maybe(st.none(), st.integers(0, 40)),                         # bin index
    maybe(st.none(), st.integers(0, 59)),                         # seconds into the bin
    maybe(st.none(), st.sampled_from([1, 2, 3, 1000000007])),     # station
    maybe(st.none(), st.integers(-2, 25)),                        # bikes
    maybe(st.none(), st.sampled_from([0, 10, 20])),               # capacity
    maybe(st.none(), st.integers(-1, 15)),                        # mechanical
    maybe(st.none(), st.integers(0, 10)),                         # ebike
    maybe(st.none(), st.sampled_from(["OK", "CLOSED", "ok", "OK ", "", "MAINTENANCE"])),
    maybe(st.none(), st.sampled_from(["A", "B", "Gare  de l'Est"])),
    maybe(st.none(), st.sampled_from([0.0, 1.5, float("nan")])),
)


def to_raw(spark, rows):
    out = []
    for b, sec, sid, bikes, cap, mech, eb, status, name, w in rows:
        tbin = None if b is None else T0 + b * BIN
        ts = None if tbin is None or sec is None else tbin + sec * 1_000_000_000 + 123
        out.append((ts, tbin, sid, bikes, cap, mech, eb, status, 48.8, 2.3, name, 5.0, 0.0, w))
    return spark.createDataFrame(out, RAW_SCHEMA)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=60), seed=st.integers(0, 1000))
def test_marts_ignore_order_and_partitioning(spark, rows, seed):
    raw = to_raw(spark, rows)
    shuffled = raw.repartition(5, F.rand(seed)).sortWithinPartitions(F.rand(seed + 1))
    for build in (marts.station_performance, marts.network_hourly, marts.latest_station_attributes):
        assert_same_rows(spark_rows(build(staging_snapshots(shuffled))), spark_rows(build(staging_snapshots(raw))))
    assert_same_rows(spark_rows(profiling.raw_quality_scorecard(shuffled)),
                     spark_rows(profiling.raw_quality_scorecard(raw)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=60))
def test_conservation_and_ranges(spark, rows):
    stg = staging_snapshots(to_raw(spark, rows))
    assert stg.filter(F.col("is_empty") & F.col("is_full")).count() == 0
    station = marts.station_performance(stg)
    assert station.agg(F.sum("total_observations")).first()[0] == len(rows)
    for c in ("empty_rate", "full_rate", "closed_rate", "availability_issue_rate", "quality_issue_rate"):
        assert station.filter((F.col(c) < 0) | (F.col(c) > 1)).count() == 0
    hourly = marts.network_hourly(stg)
    bins = stg.select("time_bin").distinct().count()
    assert hourly.agg(F.sum("time_bins_observed")).first()[0] == bins
    for c in ("empty_station_rate", "full_station_rate", "availability_issue_rate"):
        assert hourly.filter((F.col(c) < 0) | (F.col(c) > 1)).count() == 0
