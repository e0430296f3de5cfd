"""Laws of the queries whose output is not fixed row by row: idempotence,
conservation, error bounds and forecast quality bars."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockpulse.operators import approx, marts, profiling, quality
from dockpulse.plans import jobs
from dockpulse.schema import KEY_COLUMNS, RAW_COLUMNS


def test_clean_snapshots_one_earliest_row_per_key(spark, odd_dir):
    raw = jobs.raw(spark, odd_dir)
    clean = quality.clean_snapshots(raw)
    keys = raw.dropna(subset=KEY_COLUMNS).select(*KEY_COLUMNS).distinct().count()
    assert clean.count() == keys
    assert clean.groupBy(*KEY_COLUMNS).count().filter("count > 1").count() == 0
    earliest = raw.dropna(subset=KEY_COLUMNS).groupBy(*KEY_COLUMNS).agg(F.min("ts_utc").alias("m"))
    bad = clean.join(earliest, KEY_COLUMNS).filter(~F.col("ts_utc").eqNullSafe(F.col("m")))
    assert bad.count() == 0
    # Every kept row is an input row, unchanged.
    assert clean.exceptAll(raw).count() == 0
    again = quality.clean_snapshots(clean)
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_upsert_replaces_keys_and_is_idempotent(spark, odd_dir):
    raw = jobs.raw(spark, odd_dir)
    feed = jobs.live_rows(spark, odd_dir)
    once = quality.upsert_live_readings(raw, feed)
    twice = quality.upsert_live_readings(once, feed)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    live_keys = feed.dropna(subset=KEY_COLUMNS).select(*KEY_COLUMNS).distinct()
    merged_live = once.join(live_keys, KEY_COLUMNS, "left_semi")
    assert merged_live.count() == live_keys.count()
    untouched = raw.join(live_keys, KEY_COLUMNS, "left_anti")
    assert once.join(live_keys, KEY_COLUMNS, "left_anti").exceptAll(untouched).count() == 0


def test_issue_split_conserves_rows(spark, odd_dir, tmp_path):
    raw = jobs.raw(spark, odd_dir)
    clean, quarantine = quality.split_by_issues(raw)
    assert clean.count() + quarantine.count() == raw.count()
    assert clean.unionByName(quarantine.select(*RAW_COLUMNS)).exceptAll(raw).count() == 0
    clean_path, quarantine_path = quality.write_clean_and_quarantine(raw, str(tmp_path / "rows"))
    stored_clean = quality.read_clean(spark, clean_path)
    stored_q = spark.read.parquet(quarantine_path)
    assert stored_clean.count() == clean.count() and stored_q.count() == quarantine.count()
    assert stored_clean.unionByName(stored_q.select(*RAW_COLUMNS)).exceptAll(raw).count() == 0


def test_profile_files_and_schema(spark, odd_dir):
    files = jobs.profile_files(spark, odd_dir).collect()
    assert sum(r["row_count"] for r in files) == jobs.raw(spark, odd_dir).count()
    assert all(r["column_count"] == 14 for r in files)
    schema = jobs.profile_schema(spark, odd_dir).orderBy("position").collect()
    assert [r["column_name"] for r in schema] == RAW_COLUMNS
    assert schema[11]["data_type"] == "double" and schema[0]["data_type"] == "bigint"


def test_profile_report_covers_sections(spark, odd_dir):
    sections = {r["section"] for r in jobs.profile_report(spark, odd_dir).collect()}
    assert sections == {"files", "schema", "coverage", "status_counts", "missing_values",
                        "duplicate_keys", "rule_counts"}


def test_approximations_within_bounds(spark, odd_dir):
    raw = jobs.raw(spark, odd_dir)
    stg = jobs.staging(spark, odd_dir)
    exact = {r["time_bin"]: r["observed_stations"] for r in marts.bin_metrics(stg).collect()}
    est = {r["time_bin"]: r["approx_observed_stations"] for r in approx.approx_bin_observed_stations(raw).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    cov = profiling.profile_coverage(raw).first()
    a = approx.approx_profile_coverage(raw).first()
    assert abs(a["approx_unique_stations"] - cov["unique_stations"]) <= 0.02 * cov["unique_stations"]
    assert abs(a["approx_unique_time_bins"] - cov["unique_time_bins"]) <= 0.02 * cov["unique_time_bins"]
    assert (a["earliest_ts_utc"], a["latest_ts_utc"]) == (cov["earliest_ts_utc"], cov["latest_ts_utc"])


def test_quantiles_within_rank_error(spark, odd_dir):
    stg = jobs.staging(spark, odd_dir)
    trusted = stg.filter(
        (F.col("status") == "OK") & ~F.col("has_negative_count") & ~F.col("has_bikes_over_capacity")
        & F.col("available_bikes").isNotNull())
    values = {}
    for r in trusted.select("station_id", "available_bikes").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_station_bikes_quantiles(stg).collect():
        vs = sorted(values[r["station_id"]])
        n = len(vs)
        assert r["trusted_rows"] == n
        for q, v in ((0.5, r["median_bikes"]), (0.9, r["p90_bikes"])):
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_clusters_cover_every_station(spark, odd_dir):
    out = jobs.station_usage_clusters(spark, odd_dir)
    stations = jobs.staging(spark, odd_dir).filter(F.col("station_id").isNotNull()).select("station_id").distinct()
    assert out.count() == stations.count()
    assert out.filter((F.col("cluster") < 0) | (F.col("cluster") >= 4)).count() == 0


def test_profile_files_match_the_file_system(spark, odd_dir):
    import os
    from urllib.parse import urlparse

    path = os.path.join(odd_dir, "station_snapshots.parquet")
    rows = jobs.profile_files(spark, odd_dir).collect()
    assert len(rows) == 1
    reported = urlparse(rows[0]["file_path"]).path
    assert os.path.samefile(reported, path)
    assert rows[0]["size_mib"] == round(os.stat(path).st_size / 1048576, 2)


def test_feed_agreement_pairs_each_shared_key_once(spark, odd_dir):
    raw = jobs.raw(spark, odd_dir)
    feed = jobs.live_rows(spark, odd_dir)
    shared = (
        raw.dropna(subset=KEY_COLUMNS).select(*KEY_COLUMNS).distinct()
        .join(feed.dropna(subset=KEY_COLUMNS).select(*KEY_COLUMNS).distinct(), KEY_COLUMNS)
        .count()
    )
    report = quality.feed_agreement(raw, feed)
    assert report.agg(F.sum("pairs")).first()[0] == shared
    assert report.filter((F.col("agreement_rate") < 0) | (F.col("agreement_rate") > 1)).count() == 0
