"""Platform occupancy folded from arrival messages.

Each arrival message is two events: the train leaves the platform it was at
(when the message names one), then occupies its new platform.  Applying the
events in message order and keeping the last write per platform is a keyed
"latest" aggregate, so it needs no sequential state: ``max_by`` over the
message order, with the departure half ordered before the arrival half of
the same message.  An emptied platform keeps a row with a null train, so a
later-arriving but earlier-keyed message cannot refill it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import platform_side
from tidewater.operators.relational import known_keys, latest_by_key, unknown_keys
from tidewater.schemas import LINES, MESSAGE_ORDER

PLATFORM = ["line", "station_id", "direction"]
EVENT_ORDER = [*MESSAGE_ORDER, "phase"]


def on_known_lines(arrivals: DataFrame) -> DataFrame:
    """Arrival messages whose line is exactly one of the three lines."""
    return arrivals.filter(F.col("line").isin(*LINES))


def platform_events(arrivals: DataFrame) -> DataFrame:
    """Departure and arrival halves of every message on a known line.

    Columns: the message order columns, line, half, phase (0 departure,
    1 arrival), station_id, direction (the platform side), train_id and
    train_status (null for a departure).
    """
    departure = F.struct(
        F.lit("departure").alias("half"), F.lit(0).alias("phase"),
        F.col("prev_station_id").alias("station_id"),
        platform_side("prev_direction").alias("direction"),
        F.lit(None).cast("string").alias("train_id"), F.lit(None).cast("int").alias("train_status"))
    arrival = F.struct(
        F.lit("arrival").alias("half"), F.lit(1).alias("phase"), F.col("station_id"),
        platform_side("direction").alias("direction"), F.col("train_id"), F.col("train_status"))
    moved = F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull()
    halves = F.when(moved, F.array(departure, arrival)).otherwise(F.array(arrival))
    return on_known_lines(arrivals).select(*MESSAGE_ORDER, "line", F.inline(halves))


def applied_events(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Halves whose (line, station_id) is registered in ``stations``."""
    return known_keys(events, stations, ["line", "station_id"])


def skipped_events(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Halves the fold skips because their station is not on the line."""
    return unknown_keys(events, stations, ["line", "station_id"])


def fold_platforms(events: DataFrame, keep_order: bool = False) -> DataFrame:
    """State of every touched platform after its last applied event."""
    return latest_by_key(events, PLATFORM, EVENT_ORDER, values=["train_id", "train_status"],
                         keep_order=keep_order)


def occupancy(arrivals: DataFrame, stations: DataFrame) -> DataFrame:
    """Current train and status per (line, station_id, direction).

    ``stations`` holds the registered (line, station_id) pairs.
    """
    return fold_platforms(applied_events(platform_events(arrivals), stations)).select(
        *PLATFORM, "train_id", "train_status")


def platform_pivot(platforms: DataFrame) -> DataFrame:
    """Trains on side a and side b per (line, station_id)."""
    return platforms.groupBy("line", "station_id").agg(
        F.max(F.when(F.col("direction") == "a", F.col("train_id"))).alias("train_a"),
        F.max(F.when(F.col("direction") == "b", F.col("train_id"))).alias("train_b"))
