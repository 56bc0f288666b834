"""Trips of trains between stations, read off the arrival feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import millis_time, valid_vehicle_id
from tidewater.operators import journeys
from tidewater.operators.occupancy import on_known_lines
from tidewater.operators.relational import previous_in_order
from tidewater.session import load, use_utc

TRAIN = ["line", "train_id"]
MORNING_PEAK = dt.datetime(2025, 9, 15, 8, 0, tzinfo=dt.timezone.utc)


def train_trips(arrivals: DataFrame) -> DataFrame:
    """line, train_id, from_station_id, to_station_id, started_at, ended_at
    (epoch ms) and in_service of every trip, copies of a message counted once.

    A message that names the station before ends a trip.  The trip began when
    the train last arrived anywhere, which has to be at that station, or else
    an arrival is missing and the trip is left out.  Messages of one train and
    moment are brought together first, so the moment before is found between
    distinct times, day by day for a train of many arrivals.  in_service tells
    whether any message of the trip had that status.
    """
    valid = on_known_lines(arrivals).filter(valid_vehicle_id("train_id", "line"))
    moved = F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull()
    hop = F.when(moved, F.struct("prev_station_id", "station_id", (F.coalesce("train_status", F.lit(0)) == 1).alias("in_service")))
    moments = valid.groupBy(*TRAIN, "key_ts").agg(F.collect_set("station_id").alias("stations"), F.collect_set(hop).alias("hops"))
    moments = moments.withColumn("here", F.struct("key_ts", "stations"))
    ordered = previous_in_order(moments, TRAIN, ["key_ts"], "here", F.to_date(millis_time("key_ts")), "before")
    trips = ordered.select(*TRAIN, "before", F.col("key_ts").alias("ended_at"), F.inline("hops"))
    trips = trips.filter(F.array_contains("before.stations", F.col("prev_station_id")))
    return trips.groupBy(*TRAIN, F.col("prev_station_id").alias("from_station_id"), F.col("station_id").alias("to_station_id"),
                         F.col("before.key_ts").alias("started_at"), "ended_at").agg(F.max("in_service").alias("in_service"))


def travel_times(trips: DataFrame) -> DataFrame:
    """Number of trips and their mean, median and longest time in seconds per stretch of a line.

    The exact median keeps a count for every distinct length of a stretch;
    partial counts are merged, so no task holds a stretch's trips.
    """
    length = F.col("ended_at") - F.col("started_at")
    return trips.groupBy("line", "from_station_id", "to_station_id").agg(
        F.count("*").alias("trips"), (F.avg(length) / 1000).alias("mean_s"), (F.median(length) / 1000).alias("median_s"), (F.max(length) / 1000).alias("max_s"))


def segment_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed travel times between the stations of each line."""
    use_utc(spark)
    return travel_times(train_trips(load(spark, tables_dir, "train_arrivals")))


def earliest_arrivals(spark: SparkSession, tables_dir: str, depart_at: dt.datetime = MORNING_PEAK) -> DataFrame:
    """When a traveller who leaves a station at ``depart_at`` or later could
    first reach each other station, on the trips that trains in service made."""
    use_utc(spark)
    trips = train_trips(load(spark, tables_dir, "train_arrivals")).filter("in_service")
    found = journeys.earliest_arrivals(trips, round(depart_at.timestamp() * 1000))
    return found.select(F.col("origin").alias("from_station_id"), F.col("station").alias("to_station_id"),
                        millis_time("arrives_at").alias("arrives_at"))
