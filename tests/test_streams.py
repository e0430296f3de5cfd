"""Streams over a feed delivered in several files, stopped and restarted
part-way, end equal to the batch jobs over all rows."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockpulse import sql
from dockpulse.operators import marts, profiling
from dockpulse.operators.staging import staging_snapshots
from dockpulse.plans import jobs, landing
from dockpulse.storage import VersionedTable
from dockpulse.streaming import live
from tests.conftest import duck
from tests.frames import assert_same_rows, duck_rows, spark_rows

PARTS = 5


@pytest.fixture(scope="module")
def feed_parts(tmp_path_factory, odd_dir):
    """The odd live feed cut into files in arrival order; the first two are
    in the stream folder, the rest are added after the first run stops."""
    table = pq.read_table(os.path.join(odd_dir, "live_readings.parquet"))
    n = table.num_rows
    folder = tmp_path_factory.mktemp("parts")
    paths = []
    for i in range(PARTS):
        part = table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS)
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(part, path)
        paths.append(str(path))
    return paths


def run_in_two_goes(tmp_path, feed_parts, run):
    src = tmp_path / "incoming"
    src.mkdir()
    for p in feed_parts[:2]:
        shutil.copy(p, src)
    run(str(src))
    for p in feed_parts[2:]:
        shutil.copy(p, src)
    return run(str(src))


def _dirs(tmp_path):
    return str(tmp_path / "out"), str(tmp_path / "ckpt")


def _batch(spark, odd_dir, query):
    return spark_rows(query(spark.read.parquet(os.path.join(odd_dir, "live_readings.parquet"))))


def test_stream_state_changes(spark, odd_dir, feed_parts, tmp_path):
    out, ck = _dirs(tmp_path)
    got = run_in_two_goes(tmp_path, feed_parts, lambda s: live.stream_state_changes(spark, s, out, ck, 1))
    assert_same_rows(spark_rows(got), duck_rows(duck(odd_dir), sql.statement("stream_state_changes")))


def test_stream_late_readings(spark, odd_dir, feed_parts, tmp_path):
    out, ck = _dirs(tmp_path)
    got = run_in_two_goes(tmp_path, feed_parts, lambda s: live.stream_late_readings(spark, s, out, ck, 1))
    assert_same_rows(spark_rows(got), duck_rows(duck(odd_dir), sql.statement("stream_late_readings")))


def test_stream_raw_scorecard(spark, odd_dir, feed_parts, tmp_path):
    out, ck = _dirs(tmp_path)
    got = run_in_two_goes(tmp_path, feed_parts, lambda s: live.stream_raw_scorecard(spark, s, out, ck, 1))
    assert_same_rows(spark_rows(got), _batch(spark, odd_dir, lambda df: profiling.raw_quality_scorecard(
        df.select(*profiling.RAW_COLUMNS))))


def test_stream_dedup_keeps_first_arrival(spark, odd_dir, feed_parts, tmp_path):
    out, ck = _dirs(tmp_path)
    got = run_in_two_goes(tmp_path, feed_parts, lambda s: live.stream_dedup_readings(spark, s, out, ck, 1))
    feed = spark.read.parquet(os.path.join(odd_dir, "live_readings.parquet"))
    ident = ["station_id", "tbin_utc", "ts_utc"]
    rows = feed.dropna(subset=ident)
    first = rows.groupBy(*ident).agg(F.min("received_at").alias("received_at"))
    assert got.count() == first.count()
    assert got.groupBy(*ident).count().filter("count > 1").count() == 0
    joined = got.join(first.withColumnRenamed("received_at", "first_at"), ident)
    assert joined.filter(F.col("received_at") != F.col("first_at")).count() == 0


def test_stream_latest_state(spark, odd_dir, feed_parts, tmp_path):
    out, ck = _dirs(tmp_path)
    got = run_in_two_goes(tmp_path, feed_parts, lambda s: live.stream_latest_state(spark, s, out, ck, 1))
    feed = staging_snapshots(spark.read.parquet(os.path.join(odd_dir, "live_readings.parquet")), "received_at")
    pdf = feed.filter(F.col("station_id").isNotNull()).toPandas()
    pdf["_has"] = pdf["observed_at"].notna()
    best = pdf.sort_values(["_has", "observed_at", "received_at"]).groupby("station_id").tail(1)
    expected = {int(r.station_id): (r.observed_at, r.received_at) for r in best.itertuples()}
    actual = {r["station_id"]: (r["observed_at"], r["received_at"]) for r in got.collect()}
    assert set(actual) == set(expected)
    for k, (obs, rec) in expected.items():
        assert str(actual[k][0])[:19] == str(obs)[:19]


def test_stream_landing_equals_batch(spark, odd_dir, tmp_path):
    src = tmp_path / "deliveries"
    src.mkdir()
    table = pq.read_table(os.path.join(odd_dir, "delivered_files.parquet"))
    table = table.sort_by([("delivered_at", "ascending"), ("delivery_id", "ascending")])
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), src / "a.parquet")
    out, ck = _dirs(tmp_path)
    manifest = jobs.manifest_df(spark, odd_dir)
    live.stream_landing(spark, str(src), manifest, out, ck, 1)
    pq.write_table(table.slice(half), src / "b.parquet")
    got = live.stream_landing(spark, str(src), manifest, out, ck, 1)
    expected = landing.idempotent_landing(jobs.deliveries_df(spark, odd_dir), manifest)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_station_mart_over_stream_equals_marts(spark, odd_dir):
    got = jobs.stream_station_performance(spark, odd_dir)
    expected = marts.station_performance(staging_snapshots(jobs.live_rows(spark, odd_dir).select(*profiling.RAW_COLUMNS)))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_versioned_table_keeps_recent_versions_it_wrote(spark, tmp_path):
    from dockpulse.storage import VersionedTable

    root = str(tmp_path / "versions")
    first = VersionedTable(spark, root, "x long")
    first.write(spark.createDataFrame([(0,)], "x long"), 0)
    later = VersionedTable(spark, root, "x long")
    for v in range(1, 5):
        later.write(spark.createDataFrame([(v,)], "x long"), v)
    # Version 0 came from another instance and stays; of its own, the later
    # instance keeps the newest two.
    assert later.versions() == [0, 3, 4]
    assert later.read().first()["x"] == 4
    assert later.read(before=4).first()["x"] == 3


@pytest.mark.parametrize("query", ["stream_network_hourly", "stream_state_changes", "stream_raw_scorecard"])
def test_generous_lateness_bound_changes_nothing(spark, odd_dir, feed_parts, tmp_path, query):
    # A bound longer than the whole feed keeps every reading, so the result
    # equals the unbounded stream's.
    out, ck = _dirs(tmp_path)
    bounded = run_in_two_goes(
        tmp_path, feed_parts, lambda s: getattr(live, query)(spark, s, out, ck, 1, "3650 days"))
    out2, ck2 = str(tmp_path / "out2"), str(tmp_path / "ck2")
    exact = getattr(live, query)(spark, str(tmp_path / "incoming"), out2, ck2)
    assert_same_rows(spark_rows(bounded), spark_rows(exact))


def test_lateness_bound_evicts_finished_bins(spark, feed_parts, tmp_path):
    src = tmp_path / "all"
    src.mkdir()
    for p in feed_parts:
        shutil.copy(p, src)

    def state_rows(lateness, label):
        staged = live.with_lateness(
            staging_snapshots(live.read_live(spark, str(src), 1).select(*profiling.RAW_COLUMNS)), lateness)
        keys = staged.select("time_bin", "station_id").dropDuplicates(["time_bin", "station_id"])
        query = (
            keys.writeStream.format("noop").option("checkpointLocation", str(tmp_path / label))
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])

    assert state_rows("10 minutes", "bounded") < state_rows(None, "unbounded")


def test_hourly_mart_survives_a_stop_between_its_streams(spark, feed_parts, tmp_path, monkeypatch):
    out, ck = _dirs(tmp_path)
    src = tmp_path / "incoming"
    src.mkdir()
    shutil.copy(feed_parts[0], src)
    first = spark_rows(live.stream_network_hourly(spark, str(src), out, ck))
    shutil.copy(feed_parts[1], src)
    catch_up = live.run_until_caught_up

    def stop_at_the_second(writer, checkpoint):
        if checkpoint.endswith("observed"):
            raise KeyboardInterrupt
        catch_up(writer, checkpoint)

    monkeypatch.setattr(live, "run_until_caught_up", stop_at_the_second)
    with pytest.raises(KeyboardInterrupt):
        live.stream_network_hourly(spark, str(src), out, ck)
    assert_same_rows(spark_rows(VersionedTable(spark, f"{out}/hourly_mart", None).read()), first)
