"""Where riders can go instead: the closest station that still had a bike, or a
free dock, when another ran out of them."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X
from dockpulse.operators.transfers import distance_m, is_position
from dockpulse.schema import BIN_NANOS

BIN_MICROS = BIN_NANOS // 1000

#: Grid cells per degree; a cell is 1.1 km high and, up to 60 degrees north or
#: south, at least half as wide.
CELLS = 100
#: Whatever lies nearer than this is in the same or a neighbouring cell there.
CERTAIN_M = 500.0
#: Where that holds: not near the poles, nor at the date line.
GRIDDED = "abs(latitude) <= 60 and abs(longitude) <= 179"
#: Nearest stations listed for each station.
LISTED = 16
#: What 64 bins have in common: era, number and place between the five-minute marks.
SPAN = ["early", "span", "off"]


def span_of(time_bin: str) -> list[Column]:
    parts = ("{0} < 0", f"{{0}} div {64 * BIN_MICROS}", f"{{0}} % {BIN_MICROS}")
    return [F.expr(part.format(f"unix_micros({time_bin})")).alias(name) for part, name in zip(parts, SPAN)]


def bit_of(time_bin: str) -> Column:
    """The bin's own bit among those of its span."""
    return F.expr(f"shiftleft(1L, cast(unix_micros({time_bin}) div {BIN_MICROS} % 64 as int))")


def neighbours(places: DataFrame) -> DataFrame:
    """``station_id, rank, other, distance_m``: up to ``LISTED`` nearest others of each
    station, without gaps, as far as a grid shows them for sure.

    Cells are halved until they hold few stations.  Stations that then lack
    neighbours are looked at again in cells twice as large."""
    left = gridded = places.filter(GRIDDED).checkpoint()
    cell = [F.floor(F.col(c) * CELLS) for c in ("latitude", "longitude")]
    crowd = gridded.groupBy(*cell).count().agg(F.avg("count")).first()[0] or 1
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    nearest = Window.partitionBy("station_id").orderBy("distance_m", "other")
    lists = []
    for halvings in range(max(0, math.floor(math.log(crowd / LISTED, 4))), -1, -1):
        row, column = (F.floor(F.col(c) * CELLS * 2**halvings) for c in ("latitude", "longitude"))
        others = gridded.select(F.col("station_id").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), row.alias("row"), column.alias("column"))
        spread = left.withColumn("i", F.explode(around)).withColumn("j", F.explode(around)).withColumns({"row": row + F.col("i"), "column": column + F.col("j")})
        metres = distance_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        found = (
            spread.join(others, ["row", "column"]).filter("other <> station_id")
            .select("station_id", "other", metres.alias("distance_m")).filter(F.col("distance_m") < CERTAIN_M / 2**halvings)
            .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= LISTED).checkpoint()
        )
        if halvings:
            full = found.filter(F.col("rank") == LISTED).select("station_id")
            found, left = found.join(full, "station_id", "left_semi"), left.join(full, "station_id", "left_anti").checkpoint()
        lists.append(found.select("station_id", "rank", "other", "distance_m"))
    return reduce(DataFrame.unionByName, lists)


def nearest_alternative(episodes: DataFrame, staging: DataFrame, positions: DataFrame) -> DataFrame:
    """For each empty or full episode, the closest other station with a trusted
    reading in its first bin that had a bike, or a free dock.

    Stations stay where they are, so each one's nearest others are listed once.
    Most episodes find an alternative among them, by looking up who had a bike or a
    free dock in that bin.  Only for the others are all stations of the bin compared."""
    places = positions.filter(is_position()).select("station_id", "latitude", "longitude").checkpoint()
    rows = staging.filter(X.trusted() & F.col("station_id").isNotNull() & F.col("time_bin").isNotNull())
    # 64 bins share a row, with one bit each
    bit = bit_of("time_bin")
    states = rows.groupBy(F.col("station_id").alias("other"), *span_of("time_bin")).agg(
        F.bit_or(F.when(F.col("available_bikes") > 0, bit).otherwise(0)).alias("empty"),
        F.bit_or(F.when(F.col("available_docks") > 0, bit).otherwise(0)).alias("full"),
    )
    key = ["station_id", "state", "start_bin"]
    starts = episodes.select(*key, *span_of("start_bin")).checkpoint()
    offers = F.when(F.col("state") == "empty", F.col("empty")).otherwise(F.col("full")).bitwiseAND(bit_of("start_bin")) != 0

    listed = neighbours(places)
    asked = starts.join(listed.select("station_id", "rank", "other"), "station_id")
    first = asked.join(states.hint("merge"), [*SPAN, "other"]).filter(offers).groupBy(*key).agg(F.min("rank").alias("rank"))
    near = first.join(listed, ["station_id", "rank"]).select(*key, "other", "distance_m").checkpoint()

    far = starts.join(near, key, "left_anti").join(places, "station_id")
    others = states.join(places.select(F.col("station_id").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), "other")
    metres = distance_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    met = far.join(others, SPAN).filter((F.col("other") != F.col("station_id")) & offers)
    closest = met.groupBy(*key).agg(F.min(F.struct(metres.alias("distance_m"), "other")).alias("nearest")).select(*key, "nearest.other", "nearest.distance_m")
    return starts.join(near.unionByName(closest), key, "left").select(*key, F.col("other").alias("alternative_station_id"), "distance_m")
