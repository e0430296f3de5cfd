"""Distinct stations over any period, from one small sketch per day.

Distinct counts can't be added up over days, and counting them again for every
period would read all readings each time.  A theta sketch of the stations of a
day can be merged with those of other days, and compared with another period's.
Up to ``2 ** SKETCH_BITS`` stations all counts are exact; beyond, their relative
error is about one in ``2 ** (SKETCH_BITS / 2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.storage import VersionedTable

SKETCH_BITS = 14
DAILY_SKETCHES = "day date, stations binary, troubled binary"


def daily_sketches(staging: DataFrame) -> DataFrame:
    """``day, stations, troubled``: the stations that reported on each UTC day, and
    those that reported to be empty or full.  Readings without a bin have no day."""
    troubled = F.when(F.col("is_empty") | F.col("is_full"), F.col("station_id"))
    return staging.filter("time_bin is not null").groupBy(F.to_date("time_bin").alias("day")).agg(
        F.theta_sketch_agg("station_id", SKETCH_BITS).alias("stations"),
        F.theta_sketch_agg(troubled, SKETCH_BITS).alias("troubled"),
    )


def add_readings(table: VersionedTable, staging: DataFrame) -> DataFrame:
    """Merge readings into the stored sketches and return those.

    Only the new readings are read.  Merging is idempotent, so readings may be
    late, repeated, or added again after a stop."""
    merged = table.read().unionByName(daily_sketches(staging)).groupBy("day").agg(
        *[F.theta_union_agg(c, SKETCH_BITS).alias(c) for c in ("stations", "troubled")]
    )
    return table.replace(merged)


def period_coverage(daily: DataFrame, days: int = 7) -> DataFrame:
    """For the ``days`` up to each day: stations that reported, those that were
    empty or full at some time, and those that came or went since the ``days``
    before (null where nothing is known of these).

    Every day is merged into the periods that hold it, in one aggregate over a few
    rows per day."""
    age = F.sequence(F.lit(0), F.lit(2 * days - 1))
    placed = daily.select("*", F.explode(age).alias("age")).withColumn("last_day", F.date_add("day", F.col("age")))
    current = F.col("age") < days

    def merged(column: str, where: Column) -> Column:
        return F.theta_union_agg(F.when(where, F.col(column)), SKETCH_BITS)

    periods = placed.groupBy("last_day").agg(
        merged("stations", current).alias("now"),
        merged("troubled", current).alias("troubled"),
        merged("stations", ~current).alias("before"),
        F.bool_or(~current).alias("known"),
    )
    newest = daily.agg(F.max("day")).scalar()

    def count(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch)

    return periods.filter(F.col("last_day") <= newest).select(
        F.date_sub("last_day", days - 1).alias("first_day"),
        "last_day",
        count("now").alias("stations"),
        count("troubled").alias("troubled_stations"),
        F.when(F.col("known"), count(F.theta_difference("now", "before"))).alias("new_stations"),
        F.when(F.col("known"), count(F.theta_difference("before", "now"))).alias("gone_stations"),
    )
