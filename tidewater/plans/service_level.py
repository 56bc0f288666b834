"""How riders and trains meet: entries under each weather, and waits for the next train."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.occupancy import on_known_lines
from tidewater.operators.relational import latest_before
from tidewater.plans.board import DEFAULT_STATUS
from tidewater.plans.ridership import FEED_END, FEED_START
from tidewater.session import load, use_utc

HOUR_MS = 3_600_000


def entries_per_weather(entries: DataFrame, readings: DataFrame, start: dt.datetime = FEED_START, end: dt.datetime = FEED_END) -> DataFrame:
    """Turnstile entries of the clock hours from ``start`` to ``end``, by hour
    of day and by the weather last read when the hour began."""
    first, last = (int(t.timestamp() * 1000) for t in (start, end))
    hours = entries.sparkSession.range(first, last, HOUR_MS).toDF("key_ts")
    weather = latest_before(hours, readings, "key_ts", "status", "weather", 24 * HOUR_MS, order_by=["partition", "offset"])
    counted = entries.filter((F.col("key_ts") >= first) & (F.col("key_ts") < last)).groupBy(
        (F.floor(F.col("key_ts") / HOUR_MS) * HOUR_MS).alias("key_ts")).agg(F.count("*").alias("entries"))
    per_hour = weather.join(counted, "key_ts", "left").groupBy(
        F.coalesce("weather", F.lit(DEFAULT_STATUS)).alias("weather"), F.hour(F.timestamp_millis("key_ts")).alias("hour_of_day"))
    return per_hour.agg(F.count("*").alias("hours"), F.coalesce(F.sum("entries"), F.lit(0)).alias("entries")).withColumn(
        "entries_per_hour", F.col("entries") / F.col("hours"))


def waits_for_trains(entries: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Entries per line, station and hour of day, how many saw no later train,
    and the mean and 90% wait in seconds of the others.

    An entry's train is the next one in service at its line and station.
    """
    keys = ["line", "station_id"]
    backwards = (-F.col("key_ts")).alias("before")
    asked = on_known_lines(entries).select(*keys, "key_ts", backwards)
    trains = on_known_lines(arrivals).filter(F.col("train_status") == 1).select(*keys, "key_ts", backwards)
    met = latest_before(asked, trains, "before", "key_ts", "arrives", HOUR_MS, keys)
    waits = met.withColumn("wait", F.col("arrives") - F.col("key_ts"))
    return waits.groupBy(*keys, F.hour(F.timestamp_millis("key_ts")).alias("hour_of_day")).agg(
        F.count("*").alias("entries"), (F.count("*") - F.count("wait")).alias("stranded"), (F.avg("wait") / 1000).alias("mean_wait_s"),
        (F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait)") / 1000).alias("p90_wait_s"))


def entries_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How entries vary with the weather at each hour of the day."""
    use_utc(spark)
    return entries_per_weather(load(spark, tables_dir, "turnstile_entries"), load(spark, tables_dir, "weather_readings"))


def passenger_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long passengers wait for the next train, to find where a line runs too few."""
    use_utc(spark)
    return waits_for_trains(load(spark, tables_dir, "turnstile_entries"), load(spark, tables_dir, "train_arrivals"))
