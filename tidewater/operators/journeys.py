"""Earliest arrivals over timed trips, from every station at once.

Trips of one stretch are kept by the hour they start in, together with the
earliest end of all later ones.  A traveller at a station thus meets the next
useful trip of every stretch by an equality join on station and hour, however
long the wait.  Each round takes the pairs of stations whose arrival became
earlier one trip further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

HOUR = 3_600_000


def departures(trips: DataFrame, depart_at: int) -> DataFrame:
    """station, hour, next_station, options and later_end, for every hour from
    ``depart_at`` (epoch ms) to the last trip of a stretch.

    ``options`` are the trips that start in the hour, without those that a
    later one overtakes; ``later_end`` is the earliest end of trips that start
    in later hours.  There is one row per stretch and hour, so the table grows
    with the time that the trips cover, not with their number.
    """
    stretch = ["station", "next_station"]
    usable = trips.filter(F.col("started_at") >= depart_at).groupBy(
        F.col("from_station_id").alias("station"), F.col("to_station_id").alias("next_station"), "started_at").agg(
        F.min("ended_at").alias("ended_at"))
    usable = usable.withColumn("hour", F.floor(F.col("started_at") / HOUR))
    behind = Window.partitionBy(*stretch, "hour").orderBy("started_at").rowsBetween(1, Window.unboundedFollowing)
    useful = usable.withColumn("_best", F.min("ended_at").over(behind)).filter("_best IS NULL OR ended_at < _best")
    hours = useful.groupBy(*stretch, "hour").agg(
        F.collect_list(F.struct("started_at", "ended_at")).alias("options"), F.min("ended_at").alias("_end"))
    by_hour = Window.partitionBy(*stretch).orderBy("hour")
    following = by_hour.rowsBetween(1, Window.unboundedFollowing)
    idle_from = F.coalesce(F.lag("hour").over(by_hour) + 1, F.lit(depart_at // HOUR))
    filled = hours.select(*stretch, F.col("hour").alias("_hour"), "options", "_end", F.min("_end").over(following).alias("_after"),
                          idle_from.alias("_from")).withColumn("hour", F.explode(F.sequence("_from", "_hour")))
    own = F.col("hour") == F.col("_hour")
    return filled.select("station", "hour", "next_station", F.when(own, F.col("options")).alias("options"),
                         F.when(own, F.col("_after")).otherwise(F.least("_end", "_after")).alias("later_end"))


def earliest_arrivals(trips: DataFrame, depart_at: int) -> DataFrame:
    """origin, station and arrives_at (epoch ms) for every ordered pair of
    different stations that trips join from ``depart_at`` on.

    ``trips`` have from_station_id, to_station_id, started_at and ended_at
    (epoch ms, ended_at above started_at).  A change takes no time.  Rounds
    equal the trips of the longest journey, and each is checkpointed.
    """
    checkpoint_root(trips.sparkSession)
    table = departures(trips, depart_at).checkpoint()
    at = F.lit(depart_at).cast("long")
    reached = table.select(F.col("station").alias("origin"), "station").distinct().select(
        "origin", "station", at.alias("arrives_at"), F.lit(True).alias("earlier")).checkpoint()
    in_time = F.filter("options", lambda trip: trip.started_at >= F.col("arrives_at"))
    end = F.least(F.array_min(F.transform(in_time, lambda trip: trip.ended_at)), F.col("later_end"))
    while not reached.filter("earlier").isEmpty():
        moving = reached.filter("earlier").withColumn("hour", F.floor(F.col("arrives_at") / HOUR))
        onward = moving.join(table, ["station", "hour"]).select(
            "origin", F.col("next_station").alias("station"), end.alias("arrives_at"), F.lit(None).cast("long").alias("known"))
        known = reached.select("origin", "station", "arrives_at", F.col("arrives_at").alias("known"))
        reached = known.unionByName(onward).filter("arrives_at IS NOT NULL").groupBy("origin", "station").agg(
            F.min("arrives_at").alias("arrives_at"), F.min("known").alias("known")).select(
            "origin", "station", "arrives_at", F.coalesce(F.col("arrives_at") < F.col("known"), F.lit(True)).alias("earlier")).checkpoint()
    return reached.filter("origin <> station").select("origin", "station", "arrives_at")
