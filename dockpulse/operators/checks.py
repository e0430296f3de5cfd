"""Data checks over the staging view and the two marts.

Each check returns the rows that violate it; an empty result passes.  The
suite fuses the checks of a table into one aggregate per table, so a table
is scanned once for all its checks, not once per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.expressions import count_if
from dockpulse.functions.frames import with_row
from dockpulse.schema import ACCEPTED_STATUSES, PRIORITY_LEVELS

STAGING_NOT_NULL = [
    "observed_at", "time_bin", "station_id", "station_name", "status",
    "is_empty", "is_full", "is_closed",
]
STATION_NOT_NULL = [
    "station_id", "station_name", "total_observations",
    "operational_observations", "rebalancing_priority_level",
]
HOURLY_NOT_NULL = [
    "hour_start_utc", "hour_start_local", "observation_date",
    "observation_hour", "weekday_name", "time_bins_observed",
    "availability_issue_rate",
]
STATION_RATES = [
    "empty_rate", "full_rate", "closed_rate", "availability_issue_rate",
    "quality_issue_rate",
]
HOURLY_RATES = ["empty_station_rate", "full_station_rate", "availability_issue_rate"]

STAGING = "staging_snapshots"
STATION = "station_performance"
HOURLY = "network_hourly"


def check_not_null(staging: DataFrame, columns: list[str] = STAGING_NOT_NULL) -> DataFrame:
    """One row per (staging row, declared column) where that column is NULL."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return (
        staging.filter(any_null)
        .select(
            F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"),
            "observed_at", "time_bin", "station_id",
        )
    )


def _repeated_values(df: DataFrame, column: str, model: str, text: Column) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(model).alias("model"), text.alias("value"), "n")
    )


def check_unique(station_mart: DataFrame, hourly_mart: DataFrame) -> DataFrame:
    """Mart keys that occur more than once, as text, with their counts."""
    return _repeated_values(
        station_mart, "station_id", STATION, F.col("station_id").cast("string")
    ).unionByName(
        _repeated_values(
            hourly_mart, "hour_start_utc", HOURLY,
            F.date_format("hour_start_utc", "yyyy-MM-dd HH:mm:ss"),
        )
    )


def _outside(df: DataFrame, column: str, accepted: list[str], model: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col(column).alias("value"), "n",
        )
    )


def check_accepted_values(staging: DataFrame, station_mart: DataFrame) -> DataFrame:
    """Status and priority-level values outside their accepted lists."""
    return _outside(staging, "status", ACCEPTED_STATUSES, STAGING).unionByName(
        _outside(station_mart, "rebalancing_priority_level", PRIORITY_LEVELS, STATION)
    )


def check_unique_key(staging: DataFrame) -> DataFrame:
    """(station_id, time_bin) keys held by more than one staging row."""
    return (
        staging.groupBy("station_id", "time_bin")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .filter(F.col("record_count") > 1)
    )


def _invalid_rate(columns: list[str]) -> Column:
    return reduce(
        lambda a, b: a | b,
        [F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False)) for c in columns],
    )


def check_station_rates(station_mart: DataFrame) -> DataFrame:
    return station_mart.filter(_invalid_rate(STATION_RATES)).select("station_id", *STATION_RATES)


def check_hourly_rates(hourly_mart: DataFrame) -> DataFrame:
    return hourly_mart.filter(_invalid_rate(HOURLY_RATES)).select("hour_start_utc", *HOURLY_RATES)


def _reconcile(left: DataFrame, right: DataFrame, a: str, b: str, strict: bool) -> DataFrame:
    """Both one-row totals side by side; a row only when they differ.

    By default a NULL total (an empty mart) passes, as a comparison with
    NULL is not true; ``strict`` compares NULL-safely, so an empty mart
    fails.  Each side is a single global aggregate; the second is read as a
    scalar subquery.
    """
    pair = with_row(left, right)
    differs = ~F.col(a).eqNullSafe(F.col(b)) if strict else F.col(a) != F.col(b)
    return pair.filter(differs).select(a, b)


def reconcile_rows(staging: DataFrame, station_mart: DataFrame, strict: bool = False) -> DataFrame:
    """Staging row count against the mart's summed total observations."""
    return _reconcile(
        staging.agg(F.count(F.lit(1)).alias("staging_rows")),
        station_mart.agg(F.sum("total_observations").cast("long").alias("mart_rows")),
        "staging_rows", "mart_rows", strict,
    )


def reconcile_bins(staging: DataFrame, hourly_mart: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct staging bins against the hourly mart's summed bins."""
    return _reconcile(
        staging.agg(F.count_distinct("time_bin").alias("staging_time_bins")),
        hourly_mart.agg(F.sum("time_bins_observed").cast("long").alias("mart_time_bins")),
        "staging_time_bins", "mart_time_bins", strict,
    )


def _row(model: str, check: str, failures: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"), F.lit(check).alias("check"),
        failures.cast("long").alias("failures"),
    )


def _explode_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def staging_summary(staging: DataFrame) -> DataFrame:
    """Every staging-side figure of the suite in one row.

    Row counts, NULL counts and distinct unaccepted statuses are one global
    aggregate; the repeated-key check and the distinct bin count need only
    the (station_id, time_bin) keys with their row counts, combined map-side
    before the shuffle.
    """
    rows = staging.agg(
        F.count(F.lit(1)).alias("staging_rows"),
        *[count_if(F.col(c).isNull()).alias(f"null_{c}") for c in STAGING_NOT_NULL],
        F.count_distinct(F.when(~F.col("status").isin(ACCEPTED_STATUSES), F.col("status")))
        .alias("unaccepted_statuses"),
    )
    keys = (
        staging.groupBy("station_id", "time_bin").agg(F.count(F.lit(1)).alias("rows"))
        .agg(
            count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.count_distinct("time_bin").alias("staging_time_bins"),
        )
    )
    return with_row(rows, keys)


def staging_summary_by(staging: DataFrame, keys: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """The staging-side figures per value of ``by`` (never NULL, and the same
    for all rows of a bin), and the unaccepted statuses per value.  Rows can be
    replaced value by value; :func:`summed_up` adds them up.  ``keys`` has
    ``by`` and, one row per bin, its ``repeated_keys``."""
    rows = staging.groupBy(by).agg(
        F.count(F.lit(1)).alias("staging_rows"), *[count_if(F.col(c).isNull()).alias(f"null_{c}") for c in STAGING_NOT_NULL]
    )
    bins = keys.groupBy(by).agg(F.sum("repeated_keys").alias("repeated_keys"), F.count("time_bin").alias("staging_time_bins"))
    statuses = staging.filter(~F.col("status").isin(ACCEPTED_STATUSES)).select(by, "status").distinct()
    return rows.join(bins, by), statuses


def summed_up(figures: DataFrame, statuses: DataFrame) -> DataFrame:
    """:func:`staging_summary` from the figures of all values."""
    names = ["staging_rows", *[f"null_{c}" for c in STAGING_NOT_NULL], "repeated_keys", "staging_time_bins"]
    return with_row(
        figures.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]),
        statuses.agg(F.count_distinct("status").alias("unaccepted_statuses")),
    )


def _mart_summary(df: DataFrame, not_null: list[str], rates: list[str],
                  extra: list[tuple[str, Column]]) -> DataFrame:
    return df.agg(
        *[count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null],
        count_if(_invalid_rate(rates)).alias("invalid_rates"),
        *[expr.alias(name) for name, expr in extra],
    )


def check_suite(staging: DataFrame, station_mart: DataFrame, hourly_mart: DataFrame) -> DataFrame:
    """The 29 declared checks as (model, check, failures).

    Staging is read once for its key-level figures (plus the status column);
    the marts, one row per station or hour, are each read once.
    """
    return check_suite_on(staging_summary(staging), station_mart, hourly_mart)


def check_suite_on(stg: DataFrame, station_mart: DataFrame, hourly_mart: DataFrame) -> DataFrame:
    """:func:`check_suite` with staging given by its :func:`staging_summary`."""
    station = _mart_summary(
        station_mart, STATION_NOT_NULL, STATION_RATES,
        [
            ("unaccepted_levels", F.count_distinct(
                F.when(~F.col("rebalancing_priority_level").isin(PRIORITY_LEVELS),
                       F.col("rebalancing_priority_level")))),
            ("mart_rows", F.sum("total_observations").cast("long")),
        ],
    )
    hourly = _mart_summary(
        hourly_mart, HOURLY_NOT_NULL, HOURLY_RATES,
        [("mart_time_bins", F.sum("time_bins_observed").cast("long"))],
    )
    repeated_station = (
        station_mart.filter(F.col("station_id").isNotNull()).groupBy("station_id").count()
        .agg(count_if(F.col("count") > 1).alias("repeated_station_ids"))
    )
    repeated_hour = (
        hourly_mart.filter(F.col("hour_start_utc").isNotNull()).groupBy("hour_start_utc").count()
        .agg(count_if(F.col("count") > 1).alias("repeated_hours"))
    )
    s = stg.select(*[F.col(c).alias(f"s_{c}") for c in stg.columns])
    m = station.select(*[F.col(c).alias(f"m_{c}") for c in station.columns])
    h = hourly.select(*[F.col(c).alias(f"h_{c}") for c in hourly.columns])
    one = with_row(with_row(with_row(with_row(s, m), h), repeated_station), repeated_hour)

    def differs(a: str, b: str) -> Column:
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)), 1).otherwise(0)

    rows = (
        [_row(STAGING, f"not_null:{c}", F.col(f"s_null_{c}")) for c in STAGING_NOT_NULL]
        + [
            _row(STAGING, "accepted_values:status", F.col("s_unaccepted_statuses")),
            _row(STAGING, "unique_key:station_id,time_bin", F.col("s_repeated_keys")),
        ]
        + [_row(STATION, f"not_null:{c}", F.col(f"m_null_{c}")) for c in STATION_NOT_NULL]
        + [
            _row(STATION, "unique:station_id", F.col("repeated_station_ids")),
            _row(STATION, "accepted_values:rebalancing_priority_level", F.col("m_unaccepted_levels")),
            _row(STATION, "valid_rates:" + ",".join(STATION_RATES), F.col("m_invalid_rates")),
            _row(STATION, "reconcile:total_observations", differs("s_staging_rows", "m_mart_rows")),
        ]
        + [_row(HOURLY, f"not_null:{c}", F.col(f"h_null_{c}")) for c in HOURLY_NOT_NULL]
        + [
            _row(HOURLY, "unique:hour_start_utc", F.col("repeated_hours")),
            _row(HOURLY, "valid_rates:" + ",".join(HOURLY_RATES), F.col("h_invalid_rates")),
            _row(HOURLY, "reconcile:time_bins_observed", differs("s_staging_time_bins", "h_mart_time_bins")),
        ]
    )
    return _explode_rows(one, rows)


class ChecksFailed(AssertionError):
    """Raised when a check suite reports failures."""


def assert_checks_pass(report: DataFrame) -> None:
    """Raise, naming the failing checks, when any check has failures.

    The report is a 29-row summary, so reading it on the driver is cheap.
    """
    failing = [
        f"{r['model']}.{r['check']}={r['failures']}"
        for r in report.filter(F.col("failures") > 0).collect()
    ]
    if failing:
        raise ChecksFailed("data checks failed: " + ", ".join(failing))
