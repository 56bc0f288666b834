"""Patterns in the service calls worth following up: addresses that call
again within a day, and hours in which a crime type stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.relational import latest_by_key
from tidewater.plans.calls import CALL_ORDER, DEFAULT_WINDOW, decode_calls
from tidewater.session import load, use_utc

DAY_SECONDS = 24 * 60 * 60
BASELINE_DAYS = 7


def spelled_alike(name: str) -> Column:
    """Lower case without surrounding spaces."""
    return F.lower(F.trim(name))


def repeat_callers(calls: DataFrame) -> DataFrame:
    """Addresses with two calls less than 24 hours apart, and their densest 24 hours.

    ``calls`` has one row per call: address and call_date_time.  Calls of one
    moment are counted first.  A span that starts on one day ends on the next,
    so every time is looked at with the times of its own and the following
    day: a busy address is split over its days instead of filling one task.
    """
    placed = calls.where("call_date_time is not null").select(spelled_alike("address").alias("address"), F.unix_micros("call_date_time").alias("at"))
    times = placed.where("address != ''").groupBy("address", "at").agg(F.count("*").alias("n"))
    span = DAY_SECONDS * 1_000_000
    day = F.floor(F.col("at") / span)
    days = times.withColumn("day", F.explode(F.array(day, day - 1)))
    following = Window.partitionBy("address", "day").orderBy("at").rangeBetween(0, span - 1)
    spans = days.withColumn("within", F.sum("n").over(following)).where(F.col("day") == day)
    busiest = F.max(F.struct("within", (-F.col("at")).alias("before")))
    found = spans.groupBy("address").agg(F.sum("n").alias("calls"), busiest.alias("busiest"))
    return found.where("busiest.within > 1").select(
        "address", "calls", F.col("busiest.within").alias("most_in_24h"), F.timestamp_micros(-F.col("busiest.before")).alias("busiest_from"))


def call_spikes(calls: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Calls per crime type and clock hour beside the mean of the same hour of
    the ``days`` days before, in which an hour without calls counts 0.

    An hour is a spike when it exceeds the mean by three times its square
    root.  Hours without a full baseline before them are left out.
    """
    named = calls.where("crime_id is not null and original_crime_type_name is not null and call_date_time is not null")
    hourly = named.groupBy(F.window("call_date_time", DEFAULT_WINDOW).start.alias("window_start"),
                           spelled_alike("original_crime_type_name").alias("crime_type")).agg(
        F.count_distinct("crime_id").alias("calls"))
    # Kept, since the first hour of the feed is taken from it too.
    hourly = hourly.checkpoint()
    first = hourly.agg(F.min("window_start").alias("first")).scalar()
    # The same hour of other days: a few rows, where missing ones add nothing to the sum.
    same_hour = Window.partitionBy("crime_type", F.hour("window_start")).orderBy(F.unix_seconds("window_start"))
    past = F.sum("calls").over(same_hour.rangeBetween(-days * DAY_SECONDS, -DAY_SECONDS))
    judged = hourly.withColumn("expected", F.coalesce(past, F.lit(0)) / F.lit(float(days)))
    spike = F.col("calls") > F.col("expected") + 3 * F.sqrt(F.greatest("expected", F.lit(1.0)))
    return judged.where(F.col("window_start") >= first + F.expr(f"INTERVAL {days * 24} HOURS")).select(
        "window_start", "crime_type", "calls", "expected", spike.alias("spike"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "call_messages")


def repeat_call_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that call again within a day, from the last version of every call."""
    decoded = decode_calls(_messages(spark, tables_dir), keep=CALL_ORDER, fields=["crime_id", "address", "call_date_time"])
    return repeat_callers(latest_by_key(decoded.where("crime_id is not null"), "crime_id", CALL_ORDER, values=["address", "call_date_time"]))


def hourly_call_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a crime type draws far more calls than in the week before."""
    fields = ["crime_id", "original_crime_type_name", "call_date_time"]
    return call_spikes(decode_calls(_messages(spark, tables_dir), keep=(), fields=fields))
