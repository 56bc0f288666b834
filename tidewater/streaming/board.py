"""The live status board, assembled from the current-state tables that the
occupancy, turnstile and weather streams keep.  The streams advance
independently; each refresh reads whatever batches each has committed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.columns import display_label, truncate_int
from tidewater.plans.board import DEFAULT_STATUS, DEFAULT_TEMPERATURE, assemble_board
from tidewater.plans.stations import station_dimension_from
from tidewater.schemas import ARRIVAL_TOPIC_PATTERN, TURNSTILE_TOPIC, WEATHER_TOPIC
from tidewater.streaming.state import StateTable

BOARD_FEEDS = [ARRIVAL_TOPIC_PATTERN, f"^{re.escape(TURNSTILE_TOPIC)}$", f"^{re.escape(WEATHER_TOPIC)}$"]


def require_feeds(spark: SparkSession, transport, patterns: list[str] = BOARD_FEEDS) -> None:
    """Fail before starting when a feed the board needs has no topic."""
    topics = transport.topics(spark)
    missing = [p for p in patterns if not any(re.search(p, t) for t in topics)]
    if missing:
        raise RuntimeError(f"no topic for the feeds {missing}")


def current_weather_from(state: DataFrame) -> DataFrame:
    """One row: the weather table's value, or the defaults when empty."""
    last = state.agg(F.max_by(F.struct("temperature", "status"), F.lit(1)).alias("w"))
    temperature = F.coalesce(F.col("w.temperature"), F.lit(DEFAULT_TEMPERATURE))
    status = F.coalesce(F.col("w.status"), F.lit(DEFAULT_STATUS))
    return last.select(temperature.alias("temperature"), status.alias("status"),
                       truncate_int(temperature).alias("temperature_display"),
                       display_label(status, title=True).alias("status_label"))


def board_from_state(spark: SparkSession, stops: DataFrame, occupancy: StateTable, totals: StateTable,
                     weather: StateTable) -> DataFrame:
    platforms = occupancy.read(spark).select("line", "station_id", "direction", "train_id")
    counts = totals.read(spark).select("station_id", "count")
    return assemble_board(station_dimension_from(stops), platforms, counts,
                          current_weather_from(weather.read(spark)))


def refresh_board(spark: SparkSession, stops: DataFrame, occupancy: StateTable, totals: StateTable,
                  weather: StateTable, snapshots: str) -> None:
    """Append one board snapshot, stamped with the refresh time."""
    board = board_from_state(spark, stops, occupancy, totals, weather)
    board.withColumn("snapshot_at", F.current_timestamp()).write.mode("append").parquet(snapshots)


def board_refresher(spark: SparkSession, stops: DataFrame, occupancy: StateTable, totals: StateTable,
                    weather: StateTable, snapshots: str, checkpoint: str,
                    every: str = "10 seconds") -> StreamingQuery:
    """Refresh the board snapshot on a fixed cadence.

    A rate source ticks once per trigger and each micro-batch appends one
    snapshot, so Spark's trigger does the scheduling and the checkpoint
    records which refreshes ran.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_board(spark, stops, occupancy, totals, weather, snapshots)

    return (ticks.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())
