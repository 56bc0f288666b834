"""Extent and gaps of the message feeds, to be looked at before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import millis_time
from tidewater.session import load, use_utc

PARTITION = ["feed", "topic", "partition"]
CALL_FEED = "call_messages"
TRANSIT_FEEDS = ["train_arrivals", "turnstile_entries", "weather_readings"]
BLOCK = 1 << 20


def inventory(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """Messages, first and last offset, missing offsets and the runs they form,
    and the latest time of every feed, topic and partition.

    ``messages`` has feed, topic, partition, offset and at.  Offsets are
    compared with the one before inside blocks of ``block``, so that a large
    partition is spread over many tasks; only the ends of blocks are then
    compared with each other.
    """
    blocks = Window.partitionBy(*PARTITION, "block").orderBy("offset")
    placed = messages.withColumn("block", F.floor(F.col("offset") / block))
    gap_before = lambda before, offset: F.coalesce(F.col(offset) > F.col(before) + 1, F.lit(False)).cast("bigint")
    inside = placed.withColumn("before", F.lag("offset").over(blocks)).groupBy(*PARTITION, "block").agg(
        F.count("*").alias("messages"), F.min("offset").alias("first"), F.max("offset").alias("last"),
        F.count(F.when(F.col("before").isNull() | (F.col("before") < F.col("offset")), 1)).alias("offsets"), F.sum(gap_before("before", "offset")).alias("gaps"), F.max("at").alias("at"))
    between = inside.withColumn("before", F.lag("last").over(Window.partitionBy(*PARTITION).orderBy("block")))
    whole = between.groupBy(*PARTITION).agg(
        F.sum("messages").alias("messages"), F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") + 1 - F.sum("offsets")).alias("missing"),
        F.sum(F.col("gaps") + gap_before("before", "first")).alias("gaps"), F.max("at").alias("latest_at"))
    return whole


def require_messages(feeds: dict[str, DataFrame]) -> None:
    """Stop with an error that names every feed without a single topic."""
    absent = [name for name, messages in feeds.items() if messages.isEmpty()]
    if absent:
        raise RuntimeError(f"feeds without a topic: {', '.join(absent)}")


def feed_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent and missing offsets of every topic partition of the four feeds."""
    use_utc(spark)
    times = {CALL_FEED: F.col("timestamp")} | {name: millis_time("key_ts") for name in TRANSIT_FEEDS}
    feeds = {name: load(spark, tables_dir, name).select(F.lit(name).alias("feed"), "topic", "partition", "offset", time.alias("at"))
             for name, time in times.items()}
    require_messages(feeds)
    return inventory(reduce(DataFrame.unionByName, feeds.values()))
