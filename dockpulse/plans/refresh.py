"""The recurring daily run: merge new readings, refresh both marts, check.

Everything is kept per day of the readings' bins: the raw rows, and what both
marts and the checks need of them.  Merged readings replace older ones, so a run
cannot add to sums; it writes the days that its batch touches anew and leaves the
others alone.  The marts follow from the small per-day tables.

A run writes into folders of its own number.  The last thing it writes is its
journal entry, which says in which run's folder each day now lies.  A run that
stops earlier has changed nothing: the next one starts from the same journal and
does the same batch again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.functions import expressions as X
from dockpulse.operators import checks, marts, quality
from dockpulse.operators.staging import staging_snapshots
from dockpulse.schema import KEY_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from dockpulse.session import use_utc
from dockpulse.storage import VersionedTable, delete_folder, write_parted

REPORT = (
    "run_date date, received_rows bigint, merged_keys bigint, new_keys bigint, "
    "raw_rows bigint, station_rows bigint, hourly_rows bigint, failed_checks bigint"
)
#: In which run's folder each day lies.
DAYS = "array<struct<day: string, run: int>>"
JOURNAL = f"run int, {REPORT}, days {DAYS}"
RESTATED = (
    "run_date date, hour_start_utc timestamp, old_time_bins_observed bigint, new_time_bins_observed bigint, "
    "old_availability_issue_rate double, new_availability_issue_rate double"
)
#: Tables kept per day.
TABLES = ["raw", "stations", "bins", "figures", "statuses"]


def day_of(nanos: str = "tbin_utc") -> F.Column:
    """UTC date of a bin as text; rows without a bin have a day of their own."""
    return F.coalesce(F.to_date(X.nanos_to_timestamp(nanos)).cast("string"), F.lit("none"))


def per_day(staged: DataFrame, keys: DataFrame) -> dict[str, DataFrame]:
    """What the marts and checks need of staging rows with a ``day``, each with
    that day.  ``keys`` are the rows' :func:`marts.bin_keys`, read twice."""
    bin_day = F.coalesce(F.to_date("time_bin").cast("string"), F.lit("none"))
    figures, statuses = checks.staging_summary_by(staged, keys.withColumn("day", bin_day), "day")
    bins = marts.bins_from_parts(marts.bin_measures(staged), keys)
    return {
        "stations": marts.station_partials(staged, "day"),
        "bins": bins.select(*marts.BIN_METRIC_COLUMNS).withColumn("day", bin_day),
        "figures": figures,
        "statuses": statuses,
    }


def restated(old: DataFrame, new: DataFrame) -> DataFrame:
    """Hours of the old hourly mart whose availability-issue rate differs in the
    new one."""
    values = ["time_bins_observed", "availability_issue_rate"]
    a = old.select("hour_start_utc", *[F.col(c).alias(f"old_{c}") for c in values])
    b = new.select("hour_start_utc", *[F.col(c).alias(f"new_{c}") for c in values])
    changed = a.join(b, a["hour_start_utc"].eqNullSafe(b["hour_start_utc"])).drop(b["hour_start_utc"])
    return changed.filter(~F.col("old_availability_issue_rate").eqNullSafe(F.col("new_availability_issue_rate")))


class DailyRefresh:
    """A raw table, its marts, its checks and its journal under ``root``.

    A new instance takes up where the journal ends.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root
        self.journal = VersionedTable(spark, f"{root}/journal", JOURNAL)
        self.run = max(self.journal.versions(), default=0)
        self.days: dict[str, int] = {}
        if self.run:
            last = self.journal.read().filter(F.col("run") == self.run).select("days").first()
            self.days = {d["day"]: d["run"] for d in last["days"]}
        raw = T.StructType([*RAW_SCHEMA.fields, T.StructField("day", T.StringType())])
        staged = staging_snapshots(spark.createDataFrame([], raw), "day")
        parts = per_day(staged, marts.bin_keys(staged))
        self.schemas = {"raw": raw, **{name: rows.schema for name, rows in parts.items()}}
        self.own: set[int] = set()
        self.outdated: list[tuple[str, int]] = []

    def stored(self, name: str, days: dict[str, int] | None = None) -> DataFrame:
        """One of ``TABLES`` as it stands, or only these days of it."""
        days = self.days if days is None else days
        # on partition columns alone, so Spark reads no other folder
        return self._read(name).filter(F.concat_ws("/", "day", "run").isin([f"{d}/{r}" for d, r in days.items()]))

    def _read(self, name: str) -> DataFrame:
        schema = T.StructType([*self.schemas[name].fields, T.StructField("run", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def raw(self) -> DataFrame:
        return self.stored("raw").select(*RAW_COLUMNS)

    def mart(self, name: str) -> DataFrame:
        """``station_performance``, ``network_hourly``, ``checks`` or
        ``restated_hours`` as of the last complete run."""
        return self.spark.read.parquet(f"{self.root}/{name}/v={self.run}")

    def report(self) -> DataFrame:
        """One row per batch merged so far."""
        return self.journal.read().filter(F.col("run_date").isNotNull()).drop("run", "days")

    def load(self, raw: DataFrame) -> None:
        """Begin with these raw rows, unless there is a table already."""
        if not self.run:
            self._replace_days(raw, None, (0, 0, 0))

    def merge(self, run_date: dt.date, batch: DataFrame) -> None:
        """One run: merge a batch of live readings into the raw table and bring
        the marts and checks up to date."""
        keyed = batch.filter(F.col("station_id").isNotNull() & F.col("tbin_utc").isNotNull())
        touched = [r[0] for r in keyed.select(day_of()).distinct().collect()]
        before = self.stored("raw", {day: self.days[day] for day in touched if day in self.days}).select(*RAW_COLUMNS)
        known = before.select(*KEY_COLUMNS).distinct().withColumn("known", F.lit(True))
        keys = keyed.select(*KEY_COLUMNS).distinct().join(known, KEY_COLUMNS, "left")
        counts = keys.agg(F.count("*"), F.count_if(F.col("known").isNull())).first()
        self._replace_days(quality.upsert_live_readings(before, batch), run_date, (batch.count(), *counts))

    def refresh(self, feed: DataFrame, arrival_date: str | None = None) -> DataFrame:
        """Merge every arrival date of the feed that comes after the last merged
        one, in order; returns :meth:`report`.  ``arrival_date`` names a column
        that the feed is partitioned by, if there is one.  Failed checks stop
        nothing: see ``failed_checks``, or call :func:`raise_on_failures`."""
        last = self.journal.read().agg(F.max("run_date")).first()[0]
        arrival = F.to_date("received_at") if arrival_date is None else F.col(arrival_date)
        dates = sorted(r[0] for r in feed.select(arrival).distinct().collect())
        for date in dates:
            if last is None or date > last:
                self.merge(date, feed.filter(arrival == F.lit(date)))
        return self.report()

    def _write(self, name: str, run: int, rows: DataFrame) -> None:
        write_parted(rows, "day", f"{self.root}/{name}/run={run}")

    def _replace_days(self, rows: DataFrame, run_date: dt.date | None, counts: tuple[int, int, int]) -> None:
        run = self.run + 1
        self.own.add(run)
        self._write("raw", run, rows.select(*RAW_COLUMNS, day_of().alias("day")))
        raw = self._read("raw").filter(F.col("run") == run)
        days = self.days | {r["day"]: run for r in raw.select("day").distinct().collect()}
        staged = staging_snapshots(raw, "day")
        for name, part in per_day(staged, marts.bin_keys(staged).checkpoint()).items():
            self._write(name, run, part)

        def put(name: str, result: DataFrame) -> DataFrame:
            path = f"{self.root}/{name}/v={run}"
            result.write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)

        station = put("station_performance", marts.station_mart_from_partials(self.stored("stations", days)))
        hourly = put("network_hourly", marts.network_hourly_from_bins(self.stored("bins", days)))
        summary = checks.summed_up(self.stored("figures", days), self.stored("statuses", days))
        suite = put("checks", checks.check_suite_on(summary, station, hourly))
        changes = self.spark.createDataFrame([], RESTATED)
        if run_date is not None:
            changed = restated(self.mart("network_hourly"), hourly).withColumn("run_date", F.lit(run_date))
            changes = self.mart("restated_hours").unionByName(changed)
        put("restated_hours", changes)

        totals = self.stored("figures", days).agg(F.sum("staging_rows")).first()[0] or 0
        failed = suite.filter("failures > 0").count()
        places = [{"day": day, "run": r} for day, r in days.items()]
        entry = (run, run_date, *counts, totals, station.count(), hourly.count(), failed, places)
        earlier = self.journal.read().filter(~F.col("run_date").eqNullSafe(F.lit(run_date))).withColumn("days", F.lit(None).cast(DAYS))
        self.journal.write(earlier.unionByName(self.spark.createDataFrame([entry], JOURNAL)), run)
        self._drop_outdated(days)
        self.run, self.days = run, days

    def _drop_outdated(self, days: dict[str, int]) -> None:
        """Delete what this instance wrote and the run before last replaced."""
        for day, run in self.outdated:
            for name in TABLES:
                delete_folder(self.spark, f"{self.root}/{name}/run={run}/day={day}")
        self.outdated = [(day, run) for day, run in self.days.items() if days[day] != run and run in self.own]


def raise_on_failures(report: DataFrame) -> None:
    """Raise :class:`checks.ChecksFailed` if the last run's checks failed."""
    last = report.orderBy(F.desc("run_date")).first()
    if last is not None and last["failed_checks"]:
        raise checks.ChecksFailed(f"{last['failed_checks']} data checks failed on {last['run_date']}")
