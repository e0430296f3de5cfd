"""Which bikes to move where: a truck plan for the network as it stands.

Stations with too many bikes and stations with too few are each put in the order
of a space-filling curve, which keeps neighbours close.  The larger side's bikes
close to a ring, the smaller side's are laid along it, and overlapping stretches
are the transfers.  Over all places where the smaller side can begin, every bike
meets every free place equally often.  So the mean cost of all placements is that
of moving bikes at random, and the cheapest placement, which is taken, is never
dearer.

While the smaller side turns, the number of bikes that two stations exchange rises,
stays and falls in straight lines.  So the cost of all placements follows from the
four bends of each pair of stations, without laying out any placement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import expressions as X

EARTH_RADIUS_M = 6_371_000.0
#: Cells of the curve per degree: about 100 m.
CURVE_CELLS = 1000


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres on a sphere."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def is_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Both coordinates are numbers; NaN is greater than infinity."""
    return (F.abs(latitude) < float("inf")) & (F.abs(longitude) < float("inf"))


def curve_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Place on a Z-order curve: the bits of both coordinates in turn."""
    def spread(cell: Column) -> Column:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            cell = cell.bitwiseOR(F.shiftleft(cell, shift)).bitwiseAND(F.lit(mask))
        return cell

    lat, lon = (F.floor((F.col(c) + 360) * CURVE_CELLS).cast("long") for c in (latitude, longitude))
    return spread(lat).bitwiseOR(F.shiftleft(spread(lon), 1))


def current_readings(live: DataFrame) -> DataFrame:
    """Each station's newest complete reading: bikes, capacity and status."""
    parts = ["ts_utc", "received_at", "bikes", "capacity", "status"]
    complete = live.filter(F.col("station_id").isNotNull()).dropna(subset=[c for c in parts if c != "received_at"])
    newest = complete.groupBy("station_id").agg(F.max(F.struct(*parts)).alias("newest"))
    return newest.select("station_id", "newest.bikes", "newest.capacity", "newest.status")


def truck_transfers(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Bikes to move ``from_station_id, to_station_id``, from stations above
    four fifths of their docks to stations below one fifth.

    ``readings`` has a row per station with bikes, capacity and status,
    ``positions`` its latitude and longitude.  Stations that are not open,
    have an impossible count or no position are left out."""
    spot = F.struct("latitude", "longitude")
    stations = (
        readings.filter(X.is_ok() & F.expr("bikes between 0 and capacity"))
        .join(positions.filter(is_position()), "station_id")
        .select("station_id", spot.alias("spot"), curve_position().alias("place"), F.expr("""
            case when 5 * bikes > 4 * capacity then bikes - 4 * capacity div 5
                 when 5 * bikes < capacity then bikes - (capacity + 4) div 5 end""").alias("spare"))
        .filter("spare <> 0")
    )
    side = Window.partitionBy("gives").orderBy("place", "station_id")
    laid = (
        stations.withColumns({"gives": F.col("spare") > 0, "bikes": F.abs("spare")})
        .withColumn("start", F.sum("bikes").over(side) - F.col("bikes"))
        .select("station_id", "spot", "gives", "bikes", "start")
        .checkpoint()
    )
    totals = laid.agg(
        F.coalesce(F.sum(F.when(F.col("gives"), F.col("bikes"))), F.lit(0)).alias("given"),
        F.coalesce(F.sum(F.when(~F.col("gives"), F.col("bikes"))), F.lit(0)).alias("taken"),
    ).first()
    ring = max(totals)
    if not min(totals):
        return laid.sparkSession.createDataFrame([], "from_station_id bigint, to_station_id bigint, bikes bigint")

    on_ring = F.col("gives") == F.lit(totals["given"] == ring)
    # few rows make many pairs, so they are dealt over all cores
    fixed = laid.filter(on_ring).repartition(2 * laid.sparkSession.sparkContext.defaultParallelism).alias("a")
    pairs = fixed.crossJoin(F.broadcast(laid.filter(~on_ring)).alias("b"))
    best = cheapest_shift(pairs, ring)
    begin = F.pmod(F.col("b.start") + best, F.lit(ring))
    # a stretch over the ring's end goes on at its beginning
    shared = [
        F.greatest(F.lit(0), F.least(F.col("a.start") + F.col("a.bikes"), at + F.col("b.bikes")) - F.greatest("a.start", at))
        for at in (begin, begin - ring)
    ]
    giver, taker = ("a", "b") if totals["given"] == ring else ("b", "a")
    return pairs.select(
        F.col(f"{giver}.station_id").alias("from_station_id"), F.col(f"{taker}.station_id").alias("to_station_id"), (shared[0] + shared[1]).alias("bikes")
    ).filter("bikes > 0")


def cheapest_shift(pairs: DataFrame, ring: int) -> int:
    """By how much to turn the stretches ``b`` along the ring of stretches ``a``.

    The cost is made of straight lines, so it is least at one of their bends.  Sums
    over the bends before a shift give its cost but for a constant and a slope; the
    slope follows from the cost being the same after a full turn.  Distances count
    in whole millimetres, which keeps these sums exact."""
    a, b = F.col("a.spot"), F.col("b.spot")
    metres = distance_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
    met = pairs.select(
        F.round(metres * 1000).cast("long").alias("cost"), F.col("a.bikes").alias("x"), F.col("b.bikes").alias("y"),
        (F.col("a.start") - F.col("b.start") - F.col("b.bikes")).alias("first"),
    )
    bends = [("first", "cost"), ("first + least(x, y)", "-cost"), ("first + greatest(x, y)", "-cost"), ("first + x + y", "cost")]
    bends = met.select(F.inline(F.array(*[
        F.struct(F.pmod(F.expr(at), F.lit(ring)).alias("shift"), F.expr(bend).alias("bend")) for at, bend in bends
    ]))).groupBy("shift").agg(F.sum("bend").cast("decimal(20,0)").alias("bend"))
    before = Window.orderBy("shift").rowsBetween(Window.unboundedPreceding, 0)
    sums = bends.select("shift", F.sum("bend").over(before).alias("slope"), F.sum(F.col("bend") * F.col("shift")).over(before).alias("moment"))
    turn = bends.agg(F.sum(F.col("bend") * F.col("shift"))).first()[0]
    cost = F.col("shift") * F.lit(turn) + (F.col("shift") * F.col("slope") - F.col("moment")) * F.lit(ring)
    return sums.agg(F.min_by("shift", F.struct(cost.alias("cost"), "shift"))).first()[0]
