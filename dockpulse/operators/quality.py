"""Row-level quality work on raw snapshots: a clean one-reading-per-key
panel, the issue report with its clean/quarantine split, exact duplicate
groups and the merge of the live feed into the raw table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.functions import expressions as X
from dockpulse.functions.frames import salted_join
from dockpulse.schema import ACCEPTED_STATUSES, KEY_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from dockpulse.storage import DatedTable, write_parted

NON_KEY = [c for c in RAW_COLUMNS if c not in ("station_id", "ts_utc", "tbin_utc")]
#: Counts and status: what a station's state follows from.
STATE_COLUMNS = ["bikes", "capacity", "mechanical", "ebike", "status"]
ISSUE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("issues", T.ArrayType(T.StringType()))])


def null_last(columns: list[str]) -> list[F.Column]:
    """Struct fields ordering each column with NULL after any value, so a
    min over the struct breaks ties the same way whatever the engine."""
    out = []
    for c in columns:
        out += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    return out


def _has_key() -> F.Column:
    return F.col("station_id").isNotNull() & F.col("tbin_utc").isNotNull()


def clean_snapshots(raw: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One reading per (station_id, tbin_utc), the earliest by ts_utc
    (a NULL ts_utc only when the key has nothing else); keyless rows are
    dropped.  Rows are kept whole and unchanged.

    The choice is a min over a struct led by (ts_utc is NULL, ts_utc), which
    aggregates map-side, so a heavily repeated key reaches the shuffle as one
    partial row per task.

    ``values`` limits the result to the keys, ts_utc and these columns; only
    they are read and shuffled.  Leading columns of the source order, such as
    ``STATE_COLUMNS``, give the same readings as the whole rows do.
    """
    others = [c for c in RAW_COLUMNS if c not in KEY_COLUMNS and c != "ts_utc" and (values is None or c in values)]
    chosen = (
        raw.filter(_has_key())
        .groupBy(*KEY_COLUMNS)
        .agg(F.min(F.struct(
            F.col("ts_utc").isNull().alias("_ts_null"), "ts_utc", *null_last(others)
        )).alias("_r"))
    )
    return chosen.select(*[
        F.col(c) if c in KEY_COLUMNS else F.col(f"_r.{c}").alias(c)
        for c in RAW_COLUMNS if c in (*KEY_COLUMNS, "ts_utc", *others)
    ])


def clean_states(raw: DataFrame) -> DataFrame:
    """The clean panel for jobs that need each reading's counts and status
    only: name, position and weather are NULL, and are not read."""
    panel = clean_snapshots(raw, STATE_COLUMNS)
    return panel.select(*[
        F.col(f.name) if f.name in panel.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in RAW_SCHEMA.fields
    ])


def _issue_flags(repeated: F.Column) -> list[tuple[str, F.Column]]:
    missing_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("station_id", "ts_utc", "tbin_utc")])
    missing_value = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NON_KEY])
    unexpected = F.col("status").isNotNull() & ~F.col("status").isin(ACCEPTED_STATUSES)
    return [
        ("missing_key", missing_key),
        ("missing_value", missing_value),
        ("negative_count", X.negative_count()),
        ("over_capacity", X.over_capacity()),
        ("inconsistent_total", X.inconsistent_total()),
        ("unexpected_status", unexpected),
        ("repeated_key", repeated),
    ]


def with_issues(raw: DataFrame) -> DataFrame:
    """Raw rows with ``issues``: the codes of the rules each row breaks.

    The repeated-key rule needs the key's multiplicity: rows are joined to
    the repeated keys (an aggregate that combines map-side), a hot key's rows
    dealt over several tasks.
    """
    counts = (
        raw.filter(_has_key()).groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_key_rows"))
        .filter(F.col("_key_rows") > 1)
    )
    joined = salted_join(raw, counts, KEY_COLUMNS, "left")
    flags = _issue_flags(F.col("_key_rows").isNotNull())
    issues = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in flags]),
        lambda x: x.isNotNull(),
    )
    return joined.select(*RAW_COLUMNS, issues.alias("issues"))


def row_issue_report(raw: DataFrame) -> DataFrame:
    """Raw rows breaking at least one rule, each with its issue codes."""
    return with_issues(raw).filter(F.size("issues") > 0)


def split_by_issues(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with issues); together they hold every
    input row exactly once."""
    flagged = with_issues(raw)
    clean = flagged.filter(F.size("issues") == 0).select(*RAW_COLUMNS)
    quarantine = flagged.filter(F.size("issues") > 0)
    return clean, quarantine


def write_clean_and_quarantine(raw: DataFrame, path: str) -> tuple[str, str]:
    """Write every raw row once, split by whether it has issues, in a
    single pass: ``<path>/quarantined=false`` is the clean table and
    ``<path>/quarantined=true`` the quarantine (with ``issues``).  Returns
    the two table paths.
    """
    write_parted(with_issues(raw).withColumn("quarantined", F.size("issues") > 0), "quarantined", path)
    return f"{path}/quarantined=false", f"{path}/quarantined=true"


def read_clean(spark, path: str) -> DataFrame:
    """The clean table written by :func:`write_clean_and_quarantine`."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows identical in all fourteen columns (NULL equal to
    NULL, NaN equal to NaN) with more than one copy."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def latest_received(live: DataFrame) -> DataFrame:
    """Per (station_id, tbin_utc) of the live feed, the reading received
    last (then the larger ts_utc, NULL lowest), as fourteen raw columns."""
    others = [c for c in RAW_COLUMNS if c not in KEY_COLUMNS and c != "ts_utc"]
    best = (
        live.filter(_has_key())
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(F.struct("received_at", "ts_utc", *others)).alias("_r"))
    )
    return best.select(
        *[F.col(f"_r.{c}").alias(c) if c not in KEY_COLUMNS else F.col(c) for c in RAW_COLUMNS]
    )


def upsert_live_readings(raw: DataFrame, live: DataFrame) -> DataFrame:
    """Raw rows with every key of the live feed replaced by its newest
    received reading; new keys inserted.  Applying it again changes
    nothing, since the winners replace all rows of their keys.

    The winners are read twice, so they are checkpointed."""
    return replace_readings(raw, latest_received(live).checkpoint())


def replace_readings(raw: DataFrame, winners: DataFrame) -> DataFrame:
    """Raw rows without those of the winners' keys, and the winners.

    ``winners`` come straight from storage, so adaptive execution can split a hot
    key's raw rows.  Their number grows with the feed and Spark takes them for
    far smaller than they are, so the join never broadcasts them."""
    kept = raw.join(winners.select(*KEY_COLUMNS).hint("merge"), KEY_COLUMNS, "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(winners)


def merge_into_table(table: DatedTable, live: DataFrame) -> DataFrame:
    """Merge the live feed into a stored raw table and return that.

    Only the dates that the feed has bins for are read and written anew;
    readers see the old table until all of them are complete.  A rerun of the
    same merge changes nothing.
    """
    table.update(latest_received(live).checkpoint(), replace_readings)
    return table.read()


def feed_agreement(snapshots: DataFrame, live: DataFrame) -> DataFrame:
    """How the live feed agrees with the snapshot panel where both report
    the same station and bin: per UTC hour of the bin, the pairs compared,
    pairs whose state (empty, full, closed, open, other) agrees, and the
    mean absolute difference in bikes.

    Each side first keeps its earliest reading per (station, bin), so the
    join is one-to-one on the key and a repeated key cannot fan out.
    """
    def states(df: DataFrame, prefix: str) -> DataFrame:
        clean = clean_snapshots(df, STATE_COLUMNS)
        state = (
            F.when(X.is_closed(), F.lit("closed"))
            .when(X.is_empty(), F.lit("empty"))
            .when(X.is_full(), F.lit("full"))
            .when(X.is_ok(), F.lit("open"))
            .otherwise(F.lit("other"))
        )
        return clean.select(*KEY_COLUMNS, state.alias(f"{prefix}_state"), F.col("bikes").alias(f"{prefix}_bikes"))

    pairs = states(snapshots, "s").join(states(live, "l"), KEY_COLUMNS)
    hour = F.date_trunc("hour", F.expr("timestamp_micros(tbin_utc div 1000)"))
    return pairs.groupBy(hour.alias("hour_start_utc")).agg(
        F.count(F.lit(1)).alias("pairs"),
        X.count_if(F.col("s_state") == F.col("l_state")).alias("same_state"),
        F.avg(F.abs(F.col("s_bikes") - F.col("l_bikes"))).alias("mean_abs_bike_difference"),
    ).withColumn("agreement_rate", X.safe_ratio("same_state", "pairs"))
