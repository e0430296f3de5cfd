"""The rerunnable end-to-end job and the incremental station mart.

``full_run`` validates a snapshot source, lands it idempotently with a
manifest, loads the raw table once, publishes the staging view, overwrites
both marts and runs the check suite on the written marts.  Every step that
writes first checks whether its work is already done, so a run restarted
after any stop reaches the same tables without landing or loading twice.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import checks, marts
from dockpulse.operators.staging import staging_snapshots
from dockpulse.plans.landing import load_once
from dockpulse.storage import VersionedTable
from dockpulse.schema import RAW_COLUMNS
from dockpulse.session import use_utc
from dockpulse.sources.snapshots import read_snapshots, validate_source

REPORT_SCHEMA = "layer string, row_count bigint"
MANIFEST_SCHEMA = "object_name string, source_sha256 string, row_count bigint, source string, landed_at timestamp"


class LandingRefused(RuntimeError):
    """The landed object differs from the source and overwrite is off."""


@dataclass
class RunLayout:
    """Where a run keeps its tables.  ``root`` should be on shared storage."""

    root: str
    raw_table: str
    source_label: str = "city-feed"
    overwrite: bool = False

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def manifest(self) -> str:
        return f"{self.landing}/manifest"

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"


@dataclass
class RunResult:
    report: DataFrame
    landed: bool
    loaded: bool
    failed_checks: int


def source_digest(df: DataFrame) -> str:
    """Identity of a source: a digest of its row count and of the sums of two
    differently seeded hashes of its rows.  It depends neither on the order of
    the rows nor on how they are spread over files, and is one aggregate."""
    total = lambda *seed: F.sum(F.xxhash64(*seed, *df.columns).cast("decimal(38,0)")).cast("string")
    parts = df.agg(F.count("*").cast("string").alias("n"), total().alias("a"), total(F.lit(1)).alias("b"))
    return parts.select(F.sha2(F.concat_ws(",", "n", "a", "b"), 256)).first()[0]


def land_source(spark: SparkSession, source: str, df: DataFrame, rows: int,
                layout: RunLayout) -> bool:
    """Land the validated source rows under ``landing/data/source=<label>/``
    unless the manifest already holds the same digest.  Returns whether
    anything was written.  The manifest is written after the data."""
    object_name = posixpath.basename(source.rstrip("/"))
    digest = source_digest(df)
    stored_manifest = VersionedTable(spark, layout.manifest, MANIFEST_SCHEMA)
    manifest = stored_manifest.read()
    current = manifest.filter(F.col("object_name") == object_name).select("source_sha256").collect()
    if current and current[0]["source_sha256"] == digest:
        return False
    if current and not layout.overwrite:
        raise LandingRefused(f"{object_name} differs from the landed object")
    target = f"{layout.landing}/data/source={layout.source_label}/object={object_name}"
    df.write.mode("overwrite").parquet(target)
    entry = spark.createDataFrame(
        [(object_name, digest, rows, layout.source_label)],
        "object_name string, source_sha256 string, row_count bigint, source string",
    ).withColumn("landed_at", F.current_timestamp())
    stored_manifest.replace(manifest.filter(F.col("object_name") != object_name).unionByName(entry))
    return True


def landed_rows(spark: SparkSession, source: str, layout: RunLayout) -> DataFrame:
    object_name = posixpath.basename(source.rstrip("/"))
    path = f"{layout.landing}/data/source={layout.source_label}/object={object_name}"
    return read_snapshots(spark, path)


def write_mart(df: DataFrame, path: str) -> None:
    """Fully rebuild a mart (overwrite)."""
    df.write.mode("overwrite").parquet(path)


def full_run(spark: SparkSession, source: str, layout: RunLayout, stop_after: str | None = None,
             raise_on_failure: bool = True) -> RunResult:
    """Validate, land, load once, build staging and both marts, check.

    ``stop_after`` ("land", "load" or "build") ends the run early, as an
    interrupted run would.  A validation error raises before landing.
    When checks fail, marts and report are written first, then
    :class:`checks.ChecksFailed` is raised unless ``raise_on_failure`` is off.
    """
    use_utc(spark)
    source_rows = validate_source(spark, source)["rows"]
    source_df = read_snapshots(spark, source)
    landed = land_source(spark, source, source_df, source_rows, layout)
    if stop_after == "land":
        return RunResult(spark.createDataFrame([], REPORT_SCHEMA), landed, False, 0)

    load = load_once(spark, landed_rows(spark, source, layout), layout.raw_table, f"{layout.root}/raw").first()
    loaded = load["action"] == "loaded"
    raw_rows = load["table_rows"]
    if stop_after == "load":
        return RunResult(spark.createDataFrame([], REPORT_SCHEMA), landed, loaded, 0)

    raw = spark.table(layout.raw_table).select(*RAW_COLUMNS)
    staging = staging_snapshots(raw)
    staging.createOrReplaceTempView("staging_snapshots")
    write_mart(marts.station_performance(staging), layout.mart_path("station_performance"))
    write_mart(marts.network_hourly(staging), layout.mart_path("network_hourly"))
    if stop_after == "build":
        return RunResult(spark.createDataFrame([], REPORT_SCHEMA), landed, loaded, 0)

    station = spark.read.parquet(layout.mart_path("station_performance"))
    hourly = spark.read.parquet(layout.mart_path("network_hourly"))
    suite = checks.check_suite(staging, station, hourly)
    suite.write.mode("overwrite").parquet(f"{layout.root}/checks")
    stored_suite = spark.read.parquet(f"{layout.root}/checks")
    failed = stored_suite.filter(F.col("failures") > 0).count()
    report_rows = [
        ("source", source_rows),
        ("raw", raw_rows),
        ("staging", staging.count()),
        ("station_performance", station.count()),
        ("network_hourly", hourly.count()),
        ("failed_checks", failed),
    ]
    report = spark.createDataFrame(report_rows, REPORT_SCHEMA)
    report.write.mode("overwrite").parquet(f"{layout.root}/run_report")
    result = RunResult(spark.read.parquet(f"{layout.root}/run_report"), landed, loaded, failed)
    if failed and raise_on_failure:
        checks.assert_checks_pass(stored_suite)
    return result


def rerun_after_stop(spark: SparkSession, source: str, layout: RunLayout,
                     stop_after: str | None = "load") -> DataFrame:
    """Run once, stopping after ``stop_after`` (None: complete), then run
    again; the second run's report plus landed_again and loaded_again."""
    full_run(spark, source, layout, stop_after=stop_after, raise_on_failure=False)
    second = full_run(spark, source, layout, raise_on_failure=False)
    extra = spark.createDataFrame(
        [("landed_again", int(second.landed)), ("loaded_again", int(second.loaded))], REPORT_SCHEMA
    )
    return second.report.unionByName(extra)


class IncrementalStationMart:
    """The station mart kept current as rows are appended to the raw table.

    It stores mergeable (station, attributes) partials; each increment adds
    its own partials and re-merges, so the mart equals a full rebuild over
    all rows whatever the increments and their order.

    Increment ``n`` writes its raw rows to ``raw/increment=n`` (overwrite),
    then partials version ``n``, then mart version ``n``.  A new instance
    resumes after the latest complete partials version, so an increment
    that failed part-way is redone under the same number without doubling
    raw rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.partials = VersionedTable(spark, f"{root}/partials", None)
        self.marts = VersionedTable(spark, f"{root}/mart", None)
        versions = self.partials.versions()
        self.version = versions[-1] if versions else 0

    def mart_path(self) -> str:
        return f"{self.root}/mart/v={self.version}"

    def raw_path(self) -> str:
        return f"{self.root}/raw"

    def append(self, rows: DataFrame) -> DataFrame:
        """Append raw rows, update the partials and the stored mart."""
        number = self.version + 1
        rows = rows.select(*RAW_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{self.raw_path()}/increment={number}")
        added = self.spark.read.parquet(f"{self.raw_path()}/increment={number}")
        new = marts.station_partials(staging_snapshots(added))
        if self.version:
            new = self.spark.read.parquet(f"{self.root}/partials/v={self.version}").unionByName(new)
        self.partials.write(marts.merge_station_partials(new), number)
        stored = self.spark.read.parquet(f"{self.root}/partials/v={number}")
        self.marts.write(marts.station_mart_from_partials(stored), number)
        self.version = number
        return self.spark.read.parquet(self.mart_path())
