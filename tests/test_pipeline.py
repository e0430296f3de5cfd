"""The end-to-end run, its restart after a stop, and the incremental mart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dockpulse.operators import checks, marts
from dockpulse.operators.staging import staging_snapshots
from dockpulse.__main__ import main
from dockpulse.plans import jobs, landing, pipeline
from dockpulse.plans.pipeline import RunLayout
from dockpulse.session import run_dir, shared_dir
from dockpulse.sources.snapshots import SourceContractError
from dockpulse.storage import VersionedTable
from tests.frames import assert_same_rows, spark_rows


def _layout(spark, label):
    root = run_dir(spark, label)
    return RunLayout(root=root, raw_table="raw_" + root.rsplit("-", 1)[-1])


def test_full_run_report_and_failure(spark, small_dir):
    source = jobs.snapshots_path(small_dir)
    layout = _layout(spark, "run-test")
    with pytest.raises(checks.ChecksFailed):
        pipeline.full_run(spark, source, layout)
    report = {r["layer"]: r["row_count"] for r in spark.read.parquet(f"{layout.root}/run_report").collect()}
    n = jobs.raw(spark, small_dir).count()
    assert report["source"] == report["raw"] == report["staging"] == n
    assert report["station_performance"] == jobs.station_performance(spark, small_dir).count()
    assert report["network_hourly"] == jobs.network_hourly(spark, small_dir).count()
    assert report["failed_checks"] > 0


@pytest.mark.parametrize("stop_after", ["land", "load", "build", None])
def test_rerun_after_stop_reaches_same_tables(spark, small_dir, stop_after):
    source = jobs.snapshots_path(small_dir)
    layout = _layout(spark, "rerun-test")
    out = {r["layer"]: r["row_count"] for r in pipeline.rerun_after_stop(spark, source, layout, stop_after).collect()}
    # A run stopped before loading leaves the load to the second run.
    assert out["loaded_again"] == (1 if stop_after == "land" else 0)
    assert out["landed_again"] == 0
    assert out["raw"] == out["source"]
    stored = spark.read.parquet(layout.mart_path("station_performance"))
    assert_same_rows(spark_rows(stored), spark_rows(jobs.station_performance(spark, small_dir)))


def test_validation_error_stops_before_landing(spark, tmp_path):
    bad = spark.range(3).withColumnRenamed("id", "ts_utc")
    path = str(tmp_path / "bad.parquet")
    bad.write.parquet(path)
    layout = _layout(spark, "bad-run")
    with pytest.raises(SourceContractError, match="bikes, capacity"):
        pipeline.full_run(spark, path, layout)
    assert not os.path.exists(layout.manifest)


def test_incremental_mart_equals_full_rebuild(spark, odd_dir):
    raw = jobs.raw(spark, odd_dir)
    feed = jobs.live_rows(spark, odd_dir).select(*raw.columns)
    full = marts.station_performance(staging_snapshots(raw.unionByName(feed)))
    inc = jobs.incremental_station_performance(spark, odd_dir)
    assert_same_rows(spark_rows(inc), spark_rows(full))
    # Increments in another order and split differently give the same mart.
    mart = pipeline.IncrementalStationMart(spark, run_dir(spark, "inc-order"))
    halves = feed.randomSplit([0.5, 0.5], seed=3)
    mart.append(halves[1])
    mart.append(raw)
    result = mart.append(halves[0])
    assert_same_rows(spark_rows(result), spark_rows(full))
    assert spark.read.parquet(mart.raw_path()).count() == raw.count() + feed.count()
    assert result.filter(F.col("station_id").isNull()).count() <= 1


def test_incremental_mart_resumes_after_restart(spark, odd_dir):
    raw = jobs.raw(spark, odd_dir)
    feed = jobs.live_rows(spark, odd_dir).select(*raw.columns)
    root = run_dir(spark, "inc-restart")
    pipeline.IncrementalStationMart(spark, root).append(raw)
    # A new instance, as after a restart, continues from the stored version.
    resumed = pipeline.IncrementalStationMart(spark, root)
    assert resumed.version == 1
    result = resumed.append(feed)
    full = marts.station_performance(staging_snapshots(raw.unionByName(feed)))
    assert_same_rows(spark_rows(result), spark_rows(full))
    assert spark.read.parquet(resumed.raw_path()).count() == raw.count() + feed.count()


def test_empty_source_is_refused(spark, small_dir, tmp_path):
    path = str(tmp_path / "empty.parquet")
    jobs.raw(spark, small_dir).limit(0).write.parquet(path)
    with pytest.raises(SourceContractError):
        pipeline.full_run(spark, path, _layout(spark, "empty-run"))


def test_missing_source_is_refused(spark, tmp_path):
    with pytest.raises(Exception):
        pipeline.full_run(spark, str(tmp_path / "absent.parquet"), _layout(spark, "absent-run"))


def test_load_survives_a_lost_catalog_and_an_interrupted_write(spark, small_dir):
    raw = jobs.raw(spark, small_dir)
    layout = _layout(spark, "load-test")
    location = f"{layout.root}/raw"
    # what a load leaves that stopped while writing: a folder that isn't complete
    os.makedirs(f"{location}/v=1")
    first = landing.load_once(spark, raw, layout.raw_table, location).first()
    assert (first["action"], first["table_rows"]) == ("loaded", raw.count())
    spark.sql(f"DROP TABLE {layout.raw_table}")
    again = landing.load_once(spark, raw.limit(1), layout.raw_table, location).first()
    assert (again["action"], again["table_rows"]) == ("loaded", raw.count())
    assert landing.load_once(spark, raw, layout.raw_table, location).first()["action"] == "skipped"


def test_run_accepts_empty_parts_and_half_written_manifests(spark, small_dir, tmp_path):
    raw, path = jobs.raw(spark, small_dir), str(tmp_path / "parts")
    raw.limit(0).write.parquet(path)
    raw.write.mode("append").parquet(path)
    layout = _layout(spark, "parts-run")
    os.makedirs(f"{layout.manifest}/v=1")
    result = pipeline.full_run(spark, path, layout, raise_on_failure=False)
    report = {r["layer"]: r["row_count"] for r in result.report.collect()}
    assert report["source"] == report["raw"] == report["staging"] == raw.count()
    # the same rows in other files are the same source
    assert pipeline.source_digest(raw.repartition(5)) == pipeline.source_digest(raw)


def test_marts_are_replaced_and_failing_checks_set_the_exit_code(spark, small_dir, tmp_path):
    for job in (jobs.station_performance, jobs.network_hourly):
        assert_same_rows(spark_rows(job(spark, small_dir)), spark_rows(job(spark, small_dir)))
    root = f"{shared_dir(spark)}/marts/station_performance"
    assert len(VersionedTable(spark, root, None).versions()) >= 2
    report = str(tmp_path / "report")
    assert main(["check_suite", small_dir, report]) == 1
    assert spark.read.parquet(report).count() == 29
    assert main(["network_kpis", small_dir]) == 0
