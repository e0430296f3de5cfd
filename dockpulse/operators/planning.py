"""Planning by past days: whether the priority levels foresee trouble, and how
many bikes a station should hold when the day begins.

Readings first combine into one row per station and day, or per station and
number of bikes, so what the windows run over does not grow with repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X
from dockpulse.functions.frames import with_row

#: Local hour at which stations have been refilled.
DAY_BEGINS = 6


def priority_backtest(staging: DataFrame) -> DataFrame:
    """How the stations of each priority level fared on every day but the first,
    levels as the station mart would have had them the evening before.

    A station has a level from the day after its first readings on, whether or
    not it reports.  Rates are NULL where nothing was observed."""
    daily = (
        staging.filter("station_id is not null and observation_date is not null")
        .groupBy("station_id", "observation_date")
        .agg(X.count_if(X.is_ok()).alias("operational"), X.count_if(F.col("is_empty") | F.col("is_full")).alias("issues"))
        .checkpoint()
    )
    dates = daily.agg(F.collect_set("observation_date").alias("dates"))
    first = daily.groupBy("station_id").agg(F.min("observation_date").alias("first"))
    every_day = with_row(first, dates).select(
        "station_id", F.explode(F.filter("dates", lambda date: date >= F.col("first"))).alias("observation_date")
    )
    before = Window.partitionBy("station_id").orderBy("observation_date").rowsBetween(Window.unboundedPreceding, -1)
    fared = (
        daily.unionByName(every_day, allowMissingColumns=True)
        .groupBy("station_id", "observation_date")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("operational", "issues")])
        .withColumns({"known_operational": F.sum("operational").over(before), "known_issues": F.sum("issues").over(before)})
        .filter("known_operational is not null")
    )
    score = X.percent_round(X.safe_ratio("known_issues", "known_operational"))
    levels = fared.groupBy("observation_date", X.priority_level("known_operational", score).alias("rebalancing_priority_level")).agg(
        F.count("*").alias("stations"), F.sum("operational").alias("operational_observations"), F.sum("issues").alias("issue_observations")
    )
    return levels.withColumns({
        "issue_rate": X.safe_ratio("issue_observations", "operational_observations"),
        "issue_share": X.safe_ratio("issue_observations", F.sum("issue_observations").over(Window.partitionBy("observation_date"))),
    })


def morning_bike_targets(staging: DataFrame) -> DataFrame:
    """The number of bikes at six in the morning with which a station would have
    been empty or full in the fewest bins until midnight, over all its days.

    ``staging`` also carries ``ts_utc``, which tells the first of several readings
    of a bin.  A bin that is ``change`` bikes above its day's first one is fine for
    every start above ``-change`` and below ``capacity - change``.  So each bin
    opens and closes one stretch of good starts, and a running sum over those ends
    finds the start that the most stretches cover; no start is tried by itself."""
    reading = F.struct(F.col("ts_utc").isNull().alias("undated"), "ts_utc", "available_bikes", "capacity")
    local = X.local_wall_clock("time_bin")
    bins = (
        staging.filter(X.trusted() & F.col("station_id").isNotNull() & (F.hour(local) >= DAY_BEGINS))
        .groupBy("station_id", "time_bin").agg(F.min(reading).alias("reading"))
        .select("station_id", "time_bin", F.to_date(local).alias("date"), F.col("reading.available_bikes").alias("bikes"), "reading.capacity")
    )
    day = Window.partitionBy("station_id", "date").orderBy("time_bin")
    change = F.col("bikes") - F.first("bikes").over(day)
    goods = bins.select(
        "station_id", "bikes", "capacity", (F.row_number().over(day) == 1).alias("begins_day"),
        F.greatest(F.lit(0), 1 - change).alias("good_from"), (F.col("capacity") - change).alias("good_until"),
    )
    # the stretch [good_from, good_until) is empty where a bin can't be helped
    ends = F.when(F.col("good_from") < F.col("good_until"), F.array(
        F.struct(F.col("good_from").alias("start"), F.lit(1).alias("step")), F.struct(F.col("good_until").alias("start"), F.lit(-1).alias("step")),
    )).otherwise(F.array().cast("array<struct<start:bigint,step:int>>"))
    bare = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).alias("step")))
    first_reading = F.struct("bikes", "capacity", "begins_day")
    steps = goods.select("station_id", F.posexplode(F.concat(bare, ends)).alias("place", "end"), first_reading.alias("bin")).groupBy(
        "station_id", "end.start"
    ).agg(
        F.sum("end.step").alias("step"),
        # every bin has one bare end, which carries its counts
        F.count_if(F.col("place") == 0).alias("bins"),
        F.count_if((F.col("place") == 0) & F.col("bin.begins_day")).alias("days"),
        F.count_if((F.col("place") == 0) & ((F.col("bin.bikes") == 0) | (F.col("bin.bikes") >= F.col("bin.capacity")))).alias("problems"),
        F.max("bin.capacity").alias("capacity"),
    )
    good = F.sum("step").over(Window.partitionBy("station_id").orderBy("start"))
    largest = F.max("capacity").over(Window.partitionBy("station_id"))
    best = steps.withColumns({"good": good, "largest": largest}).groupBy("station_id").agg(
        F.sum("days").alias("days"), F.sum("bins").alias("bins"), F.sum("problems").alias("actual_problem_bins"),
        F.min(F.when(F.col("start") <= F.col("largest"), F.struct((-F.col("good")).alias("bad"), "start"))).alias("best"),
    )
    return best.select(
        "station_id", "days", "bins", F.col("best.start").alias("target_bikes"),
        (F.col("bins") + F.col("best.bad")).alias("target_problem_bins"), "actual_problem_bins",
    )
