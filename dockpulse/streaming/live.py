"""Structured Streaming jobs over the live feed and over file deliveries.

Each job reads its source with ``readStream``, keeps running state in
Spark's checkpointed state store where the result is an aggregate, and
writes through ``foreachBatch`` into stored tables.  Stored tables are
written per batch id (a new version folder, or a batch partition), so a
batch replayed after a stop rewrites the same folder and nothing is lost
or doubled.  The checkpoint folder decides where a restart resumes.

Final results equal the batch jobs over all rows received, whatever the
batch boundaries: stored partials hold running totals per key and merges
replace keys instead of adding to them.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X
from dockpulse.functions.frames import with_row
from dockpulse.operators import marts, profiling
from dockpulse.operators.quality import null_last
from dockpulse.operators.staging import STAGING_COLUMNS, staging_snapshots
from dockpulse.plans.landing import landing_actions, manifest_after
from dockpulse.schema import LIVE_SCHEMA, RAW_COLUMNS
from dockpulse.session import use_utc
from dockpulse.storage import DatedTable, VersionedTable


def read_live(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The live feed as a stream of files (a folder or a glob of Parquet files)."""
    use_utc(spark)
    reader = spark.readStream.schema(LIVE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def with_lateness(staged: DataFrame, lateness: str | None) -> DataFrame:
    """Declare how late a reading may arrive, by its bin, when the caller
    accepts such a bound; None keeps every reading (unbounded state)."""
    return staged.withWatermark("time_bin", lateness) if lateness else staged


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _null_safe_key(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])


def replace_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key has no update, plus the updates.
    Keys compare NULL-safely; replacing is idempotent."""
    kept = current.alias("l").join(updates.select(*keys).alias("r"), _null_safe_key(keys), "left_anti")
    return kept.select(*current.columns).unionByName(updates.select(*current.columns))


def stream_staging(spark: SparkSession, source: str, output: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Append flagged staging rows (plus received_at) for every live
    reading; the file sink's commit log makes each row appear once."""
    live = read_live(spark, source, files_per_batch)
    staged = staging_snapshots(live, "received_at")
    run_until_caught_up(staged.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.schema(staged.schema).parquet(output).select(*STAGING_COLUMNS, "received_at")


IDENTITY = ["station_id", "tbin_utc", "ts_utc"]


def stream_dedup_readings(spark: SparkSession, source: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep each reading (station, bin, ts) once, at its first arrival.

    The kept readings are stored per bin date.  Per batch, the
    earliest-received copy of each reading is chosen (an aggregate that
    combines map-side) and merged with the kept copies of the same bin dates
    only.  With arrivals in order a kept reading never changes; a copy that
    arrives out of order with an earlier arrival time replaces it.  Merging by
    minimum makes a replayed batch harmless.
    """
    live = read_live(spark, source, files_per_batch)
    others = [c for c in RAW_COLUMNS if c not in IDENTITY]
    table = DatedTable(spark, output, LIVE_SCHEMA)

    def earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(*IDENTITY).agg(
            F.min(F.struct("received_at", *null_last(others))).alias("_r")
        ).select(*IDENTITY, *[F.col(f"_r.{c}") for c in others + ["received_at"]])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in IDENTITY]))
        table.update(earliest(rows).checkpoint(), lambda kept, first: earliest(kept.unionByName(first)), batch_id)

    run_until_caught_up(live.writeStream.foreachBatch(per_batch), checkpoint)
    return table.read().select(*RAW_COLUMNS, "received_at")


def _merge_stream(table: VersionedTable, keys: list[str],
                  finish: Callable[[DataFrame, int], None] | None = None) -> Callable:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # the merge reads the batch twice; stored, its aggregate runs once
        batch = batch.checkpoint()
        table.write(replace_by_key(table.read(before=batch_id), batch, keys), batch_id)
        if finish is not None:
            finish(table.read(), batch_id)
    return per_batch


def stream_station_performance(spark: SparkSession, source: str, root: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Keep the station mart current over the live feed, late rows included.

    The state store holds running (station, attributes) partials; each batch
    merges the updated partials into the stored ones and rewrites the mart.
    """
    live = read_live(spark, source, files_per_batch).select(*RAW_COLUMNS)
    partials = marts.station_partials(staging_snapshots(live))
    keys = ["station_id", *marts.ATTRIBUTES]
    table = VersionedTable(spark, f"{root}/partials", partials.schema)
    mart = VersionedTable(spark, f"{root}/mart", None)

    def finish(stored: DataFrame, batch_id: int) -> None:
        mart.write(marts.station_mart_from_partials(stored), batch_id)

    writer = partials.writeStream.outputMode("update").foreachBatch(_merge_stream(table, keys, finish))
    run_until_caught_up(writer, checkpoint)
    return marts.station_mart_from_partials(table.read())


def stream_network_hourly(spark: SparkSession, source: str, root: str, checkpoint: str,
                          files_per_batch: int | None = None, lateness: str | None = None) -> DataFrame:
    """Keep the hourly mart current over the live feed, revising hours when
    late readings arrive.

    Two streaming queries share the source: per-bin row measures (a keyed
    aggregate) and exact distinct stations per bin (deduplication of
    (bin, station), then a count).  Both keep their state in the state
    store and merge updated bins into stored per-bin tables, whose size grows
    with the time span only.  The hourly mart under ``<root>/hourly_mart`` is
    rebuilt from them once both queries have caught up; until then, and after
    a stop between the two, it stays as it was.

    By default every reading counts however late, so the (bin, station)
    deduplication state grows with the data.  ``lateness`` (for example
    "2 days") bounds it: bins older than the newest bin minus ``lateness``
    leave the state store, and readings arriving later than that are not
    counted.
    """
    live = read_live(spark, source, files_per_batch).select(*RAW_COLUMNS)
    staged = with_lateness(staging_snapshots(live), lateness)
    measures = marts.bin_measures(staged)
    observed = (
        staged.select("time_bin", "station_id").filter(F.col("station_id").isNotNull())
        .dropDuplicates(["time_bin", "station_id"])
        .groupBy("time_bin").agg(F.count(F.lit(1)).alias("observed_stations"))
    )
    m_table = VersionedTable(spark, f"{root}/bin_measures", measures.schema)
    o_table = VersionedTable(spark, f"{root}/bin_observed", observed.schema)

    run_until_caught_up(
        measures.writeStream.outputMode("update")
        .foreachBatch(_merge_stream(m_table, ["time_bin"])),
        f"{checkpoint}/measures",
    )
    run_until_caught_up(
        observed.writeStream.outputMode("update")
        .foreachBatch(_merge_stream(o_table, ["time_bin"])),
        f"{checkpoint}/observed",
    )
    hourly = marts.network_hourly_from_bins(marts.bins_from_parts(m_table.read(), o_table.read()))
    return VersionedTable(spark, f"{root}/hourly_mart", None).replace(hourly)


def _state_of(closed: Column, empty: Column, full: Column, status: Column) -> Column:
    return (
        F.when(closed, F.lit("closed"))
        .when(empty, F.lit("empty"))
        .when(full, F.lit("full"))
        .when(status == "OK", F.lit("open"))
        .otherwise(F.lit("other"))
    )


def state_changes(bin_states: DataFrame) -> DataFrame:
    """Rows whose state differs from the station's previous observed bin."""
    w = Window.partitionBy("station_id").orderBy("tbin_utc")
    return (
        bin_states.withColumn("previous_state", F.lag("state").over(w))
        .filter(F.col("previous_state").isNotNull() & (F.col("previous_state") != F.col("state")))
        .select("station_id", F.expr("timestamp_micros(tbin_utc div 1000)").alias("time_bin"),
                "previous_state", "state")
    )


def stream_state_changes(spark: SparkSession, source: str, root: str, checkpoint: str,
                         files_per_batch: int | None = None, lateness: str | None = None) -> DataFrame:
    """Alert feed of station state changes in event-time order.

    The state store keeps the earliest reading per (station, bin); each
    batch merges the updated bins into a bin-state table kept per bin date,
    of which it writes only the dates it touches anew (late readings touch an
    older date).  Changes are read off that table with a window per station over
    one row per bin, so late readings land where they belong.  ``lateness``
    bounds the per-(station, bin) state as in :func:`stream_network_hourly`.
    """
    live = read_live(spark, source, files_per_batch).select(*RAW_COLUMNS)
    keyed = live.filter(F.col("station_id").isNotNull() & F.col("tbin_utc").isNotNull()) \
        .withColumn("time_bin", F.expr("timestamp_micros(tbin_utc div 1000)"))
    firsts = (
        with_lateness(keyed, lateness)
        .groupBy("station_id", "tbin_utc", "time_bin")
        .agg(F.min(F.struct(
            F.col("ts_utc").isNull().alias("_null"), "ts_utc",
            F.col("status").isNull().alias("_status_null"), "status",
            F.col("bikes").isNull().alias("_bikes_null"), "bikes",
            F.col("capacity").isNull().alias("_capacity_null"), "capacity",
        )).alias("_r"))
    )
    states = firsts.select(
        "station_id", "tbin_utc",
        _state_of(X.is_closed("_r.status"), X.is_empty("_r.status", "_r.bikes"),
                  X.is_full("_r.status", "_r.bikes", "_r.capacity"), F.col("_r.status")).alias("state"),
    )
    table = DatedTable(spark, f"{root}/bin_states", states.schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.update(batch.checkpoint(), lambda kept, new: replace_by_key(kept, new, ["station_id", "tbin_utc"]), batch_id)

    run_until_caught_up(states.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return state_changes(table.read())


def stream_late_readings(spark: SparkSession, source: str, root: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per UTC hour of arrival: readings, readings over five minutes and two
    hours late, and the largest lag.  The state holds one small row per
    arrival hour, so files delivered out of arrival order still count."""
    live = read_live(spark, source, files_per_batch)
    lag_us = F.unix_micros("received_at") - F.expr("ts_utc div 1000")
    counts = (
        live.withColumn("_lag_us", lag_us)
        .groupBy(F.date_trunc("hour", "received_at").alias("received_hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            X.count_if(F.col("_lag_us") > 5 * 60 * 1_000_000).alias("late_5min"),
            X.count_if(F.col("_lag_us") > 2 * 3600 * 1_000_000).alias("late_2h"),
            (F.max("_lag_us") / F.lit(1_000_000.0)).alias("max_lag_seconds"),
        )
    )
    table = VersionedTable(spark, f"{root}/late", counts.schema)
    run_until_caught_up(
        counts.writeStream.outputMode("update").foreachBatch(_merge_stream(table, ["received_hour"])),
        checkpoint,
    )
    return table.read()


LATEST_COLUMNS = [
    "observed_at", "time_bin", "status", "available_bikes", "capacity",
    "available_docks", "is_empty", "is_full", "received_at",
]


def stream_latest_state(spark: SparkSession, source: str, root: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Current state of every station: its newest reading by observation
    time (then arrival), kept in the state store and in a stored table; an
    older reading arriving late never replaces a newer one."""
    live = read_live(spark, source, files_per_batch)
    staged = staging_snapshots(live, "received_at").filter(F.col("station_id").isNotNull())
    latest = staged.groupBy("station_id").agg(
        F.max(F.struct(
            F.col("observed_at").isNotNull().alias("_has"), "observed_at", "received_at",
            *[c for c in LATEST_COLUMNS if c not in ("observed_at", "received_at")],
        )).alias("_r")
    ).select("station_id", *[F.col(f"_r.{c}").alias(c) for c in LATEST_COLUMNS])
    table = VersionedTable(spark, f"{root}/current", latest.schema)
    run_until_caught_up(
        latest.writeStream.outputMode("update").foreachBatch(_merge_stream(table, ["station_id"])),
        checkpoint,
    )
    return table.read()


#: A station is silent once its newest reading is this old.
SILENCE = "interval 30 minutes"


def joined_intervals(rows: DataFrame) -> DataFrame:
    """``station_id, since, until`` with intervals that overlap or touch as one."""
    order = Window.partitionBy("station_id").orderBy("since", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = rows.withColumn("begins", F.coalesce(F.col("since") > reached, F.lit(True)).cast("int"))
    numbered = begins.withColumn("part", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("station_id", "part").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("part")


def silences(heard: DataFrame) -> DataFrame:
    """The gaps between the times in which stations were heard, up to now, which
    is the ``until`` of the row without a station."""
    now = heard.filter("station_id is null").agg(F.max("until").alias("now"))
    resumed = F.lead("since").over(Window.partitionBy("station_id").orderBy("since"))
    gaps = with_row(heard.filter("station_id is not null").withColumn("resumed_at", resumed), now).filter("until < now")
    return gaps.select(
        "station_id", F.col("until").alias("silent_since"), (F.col("until") - F.expr(SILENCE)).alias("last_observed_at"), "resumed_at"
    )


def stream_silent_stations(spark: SparkSession, source: str, root: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Alert when nothing current has arrived from a station for 30 minutes.

    A reading that arrives less than 30 minutes after it was taken vouches for
    its station until it is that old.  Each batch adds its readings' intervals to
    the stored ones, of which there is one per unbroken spell, and rewrites
    ``<root>/alerts``: a silence is there from the first batch after it began,
    and gets its ``resumed_at`` later.  The time of arrival is the clock, so the
    order and bounds of batches don't matter.
    """
    live = read_live(spark, source, files_per_batch).select("station_id", "ts_utc", "received_at")
    intervals = "station_id bigint, since timestamp, until timestamp"
    heard = VersionedTable(spark, f"{root}/heard", intervals)
    alerts = VersionedTable(spark, f"{root}/alerts", silences(spark.createDataFrame([], intervals)).schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        until = X.nanos_to_timestamp("ts_utc") + F.expr(SILENCE)
        arrived = F.col("received_at")
        fresh = batch.filter(F.col("station_id").isNotNull() & (arrived < until) & (arrived >= X.nanos_to_timestamp("ts_utc")))
        fresh = fresh.groupBy("station_id", arrived.alias("since")).agg(F.max(until).alias("until"))
        clock = batch.agg(F.max("received_at").alias("until")).select(
            F.lit(None).cast("bigint").alias("station_id"), F.lit(0).cast("timestamp").alias("since"), "until"
        ).filter("until is not null")
        heard.write(joined_intervals(heard.read(before=batch_id).unionByName(fresh).unionByName(clock)), batch_id)
        alerts.write(silences(heard.read()), batch_id)

    run_until_caught_up(live.writeStream.foreachBatch(per_batch), checkpoint)
    return alerts.read()


#: Bins are five minutes apart, so a session ends with the first bin that is missing from it.
NEXT_BIN = "5 minutes 1 second"


def stream_outage_sessions(spark: SparkSession, source: str, output: str, checkpoint: str,
                           files_per_batch: int | None = None, lateness: str = "2 hours") -> DataFrame:
    """Append every outage once it has ended: the unbroken run of bins in which a
    station reported to be empty, or full.

    An outage is written when the feed is ``lateness`` past its end, and never
    changes afterwards, so it can be passed on at once.  Readings that arrive later
    than that are left out here; ``empty_full_episodes`` counts them.  Repeated
    readings of a bin are dropped before sessions are built, so a station that
    many terminals report costs one row per bin.  State is kept only for bins and
    outages that can still change.
    """
    staged = staging_snapshots(read_live(spark, source, files_per_batch).select(*RAW_COLUMNS))
    issue = F.when(F.col("is_empty"), "empty").when(F.col("is_full"), "full")
    bins = (
        staged.select("station_id", issue.alias("issue"), "time_bin")
        .filter("station_id is not null and issue is not null and time_bin is not null")
        .withWatermark("time_bin", lateness)
        .dropDuplicates(["station_id", "issue", "time_bin"])
    )
    sessions = bins.groupBy("station_id", "issue", F.session_window("time_bin", NEXT_BIN)).agg(
        F.min("time_bin").alias("start_bin"), F.max("time_bin").alias("end_bin"), F.count("*").alias("bins")
    ).select("station_id", "issue", "start_bin", "end_bin", "bins", (F.col("bins") * 5).alias("minutes"))
    run_until_caught_up(sessions.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.schema(sessions.schema).parquet(output)


def stream_raw_scorecard(spark: SparkSession, source: str, root: str, checkpoint: str,
                         files_per_batch: int | None = None, lateness: str | None = None) -> DataFrame:
    """Running raw quality scorecard over the live feed.

    Rule counters are a global streaming sum.  Distinct stations, bins and
    (station, bin) keys come from one deduplicating stream over tagged
    keys; surplus duplicate rows are total rows minus distinct keys.
    ``lateness`` bounds the (station, bin) key state as in
    :func:`stream_network_hourly`: a repeat arriving later than that counts
    as a new key.
    """
    live = read_live(spark, source, files_per_batch).select(*RAW_COLUMNS)
    missing_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("station_id", "ts_utc", "tbin_utc")])
    missing_value = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in profiling.NON_KEY_COLUMNS])
    counters = live.agg(
        F.count(F.lit(1)).alias("total_rows"),
        X.count_if(missing_key).alias("missing_key_values"),
        X.count_if(missing_value).alias("rows_with_missing_values"),
        X.count_if(X.negative_count()).alias("rows_with_negative_counts"),
        X.count_if(X.over_capacity()).alias("bikes_exceeding_capacity"),
        X.count_if(X.inconsistent_total()).alias("inconsistent_bike_totals"),
        X.count_if(X.is_closed()).alias("closed_station_observations"),
        X.count_if(F.col("status").isNotNull() & ~F.col("status").isin("OK", "CLOSED"))
        .alias("unexpected_status_values"),
    )
    tagged = (
        live.filter(F.col("station_id").isNotNull())
        .select(F.lit("station").alias("kind"), F.col("station_id").alias("a"), F.lit(None).cast("long").alias("b"))
        .unionByName(live.filter(F.col("tbin_utc").isNotNull())
                     .select(F.lit("bin").alias("kind"), F.col("tbin_utc").alias("a"), F.lit(None).cast("long").alias("b")))
        .unionByName(live.select(F.lit("key").alias("kind"), F.col("station_id").alias("a"), F.col("tbin_utc").alias("b")))
    )
    distinct = tagged.dropDuplicates(["kind", "a", "b"])
    if lateness:
        # Keys with a bin are de-duplicated under the watermark; keys without
        # one (at most one per station) keep the unbounded path.
        keys = with_lateness(
            live.filter(F.col("tbin_utc").isNotNull()).select(
                "station_id", "tbin_utc", F.expr("timestamp_micros(tbin_utc div 1000)").alias("time_bin")),
            lateness,
        ).dropDuplicates(["station_id", "tbin_utc", "time_bin"]).select(
            F.lit("key").alias("kind"), F.col("station_id").alias("a"), F.col("tbin_utc").alias("b"))
        distinct = distinct.filter((F.col("kind") != "key") | F.col("b").isNull()).unionByName(keys)
    distinct = distinct.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    c_table = VersionedTable(spark, f"{root}/counters", counters.schema)
    d_table = VersionedTable(spark, f"{root}/distinct", distinct.schema)

    def overwrite(table: VersionedTable) -> Callable:
        def per_batch(batch: DataFrame, batch_id: int) -> None:
            table.write(batch, batch_id)
        return per_batch

    run_until_caught_up(counters.writeStream.outputMode("complete").foreachBatch(overwrite(c_table)),
                        f"{checkpoint}/counters")
    run_until_caught_up(distinct.writeStream.outputMode("complete").foreachBatch(overwrite(d_table)),
                        f"{checkpoint}/distinct")
    d = d_table.read().groupBy().pivot("kind", ["station", "bin", "key"]).agg(F.first("n"))
    joined = with_row(c_table.read(), d)
    total = F.coalesce(F.col("total_rows"), F.lit(0))
    return joined.select(
        total.cast("long").alias("total_rows"),
        F.coalesce("station", F.lit(0)).cast("long").alias("unique_stations"),
        F.coalesce("bin", F.lit(0)).cast("long").alias("unique_time_bins"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
            "missing_key_values", "rows_with_missing_values", "rows_with_negative_counts",
            "bikes_exceeding_capacity", "inconsistent_bike_totals", "closed_station_observations",
            "unexpected_status_values")],
        (total - F.coalesce("key", F.lit(0))).cast("long").alias("duplicate_rows"),
    )


def stream_landing(spark: SparkSession, deliveries_source: str, manifest: DataFrame, landing_dir: str,
                   checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Land delivered files as they arrive, idempotently.

    Each batch applies the landing rules from the manifest as it stood after
    the previous batch, writes landed bytes under
    ``data/source=<label>/batch_id=<n>``, then manifest version ``n``, then
    the batch's actions.  A replayed batch rewrites exactly those folders.
    """
    use_utc(spark)
    schema = spark.read.parquet(deliveries_source).schema
    stream = spark.readStream.schema(schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    deliveries = stream.parquet(deliveries_source)
    manifests = VersionedTable(spark, f"{landing_dir}/manifest", manifest.schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        prior = [v for v in manifests.versions() if v < batch_id]
        before = manifests.read(before=batch_id) if prior else manifest
        batch = batch.checkpoint()
        actions = landing_actions(batch, before).checkpoint()
        (
            actions.filter(F.col("action").isin("landed", "replaced"))
            .join(batch.select("delivery_id", "content"), "delivery_id")
            .select("object_name", "delivery_id", "sha256", "delivered_at", "content", "source",
                    F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "batch_id").parquet(f"{landing_dir}/data")
        )
        manifests.write(manifest_after(actions, before), batch_id)
        (
            actions.select("delivery_id", "object_name", "action", "sha256", "state_sha256",
                           F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{landing_dir}/actions")
        )

    run_until_caught_up(deliveries.writeStream.foreachBatch(per_batch), checkpoint)
    return spark.read.parquet(f"{landing_dir}/actions").select(
        "delivery_id", "object_name", "action", "sha256", "state_sha256")
