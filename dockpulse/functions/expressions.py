"""Column expressions shared by the staging view, the marts and the checks.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Comparisons follow SQL three-valued logic: a NULL operand
gives NULL unless an OR is already true.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.schema import (
    HIGH_PRIORITY_SCORE,
    LOCAL_TIME_ZONE,
    MEDIUM_PRIORITY_SCORE,
    STATUS_CLOSED,
    STATUS_OK,
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nanos_to_timestamp(nanos: str) -> Column:
    """Epoch nanoseconds (a column name) truncated to a microsecond instant.

    Integer division keeps the value exact; a floating division would round
    the last digits of nanosecond epochs.
    """
    return F.expr(f"timestamp_micros(`{nanos}` div 1000)")


def utc_date(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def utc_hour(ts: str | Column) -> Column:
    return F.hour(col(ts)).cast("long")


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday, e.g. Monday."""
    return F.date_format(col(ts), "EEEE")


def hour_bucket(ts: str | Column) -> Column:
    """Floor an instant to its UTC hour (session zone is UTC)."""
    return F.date_trunc("hour", col(ts))


def local_wall_clock(ts: str | Column, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone``, as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts).cast("timestamp_ntz"))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating division that is NULL when the denominator is zero."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def percent_round(rate: str | Column) -> Column:
    """Rate as a percentage rounded to two decimals, half away from zero.

    Scaling to hundredths of a percent before rounding to an integer avoids
    the decimal-expansion differences of rounding a double to two places.
    """
    return F.round(col(rate) * F.lit(100.0) * F.lit(100.0), 0) / F.lit(100.0)


def priority_level(operational: str | Column, score: str | Column) -> Column:
    return (
        F.when(col(operational) == 0, F.lit("NO_OPERATIONAL_DATA"))
        .when(col(score) >= HIGH_PRIORITY_SCORE, F.lit("HIGH"))
        .when(col(score) >= MEDIUM_PRIORITY_SCORE, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def is_ok(status: str | Column = "status") -> Column:
    return col(status) == F.lit(STATUS_OK)


def is_closed(status: str | Column = "status") -> Column:
    return col(status) == F.lit(STATUS_CLOSED)


def is_empty(status: str | Column = "status", bikes: str | Column = "bikes") -> Column:
    return is_ok(status) & (col(bikes) == 0)


def is_full(
    status: str | Column = "status",
    bikes: str | Column = "bikes",
    capacity: str | Column = "capacity",
) -> Column:
    return is_ok(status) & (col(capacity) > 0) & (col(bikes) >= col(capacity))


def inconsistent_total(
    mechanical: str | Column = "mechanical",
    ebike: str | Column = "ebike",
    bikes: str | Column = "bikes",
) -> Column:
    return (col(mechanical) + col(ebike)) != col(bikes)


def over_capacity(bikes: str | Column = "bikes", capacity: str | Column = "capacity") -> Column:
    return col(bikes) > col(capacity)


def negative_count(*counts: str | Column) -> Column:
    """True when any count is below zero (an OR chain, not ``least``,
    which would skip NULLs)."""
    cols = counts or ("bikes", "capacity", "mechanical", "ebike")
    return reduce(lambda a, b: a | b, [col(c) < 0 for c in cols])


def trusted(
    status: str | Column = "status",
    negative: str | Column = "has_negative_count",
    over: str | Column = "has_bikes_over_capacity",
) -> Column:
    """Row whose bike and dock measures are trusted: OK, not negative and
    not over capacity.  An inconsistent bike total is still trusted."""
    return is_ok(status) & ~col(negative) & ~col(over)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_when(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none."""
    return F.coalesce(F.sum(F.when(cond, col(value))), F.lit(0)).cast("long")


def is_missing(c: str, floating: bool) -> Column:
    if floating:
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()
