"""The transit status board and its hourly history.

The board has one row per station-dimension row: line colour, name, the
trains at both platforms, the station's total turnstile entries and the
current weather.  Each part comes from its own feed; the parts are keyed
tables joined on (line, station_id) or station_id, plus one weather value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import display_label, line_color, platform_cell, truncate_int
from tidewater.operators import occupancy as occ
from tidewater.plans.arrivals import registered_stations
from tidewater.plans.ridership import FEED_END, FEED_START, entry_counts
from tidewater.plans.stations import station_dimension_from
from tidewater.session import load, use_utc

DEFAULT_TEMPERATURE = 70.0
DEFAULT_STATUS = "sunny"
WEATHER_ORDER = ["key_ts", "partition", "offset"]
# Board order of the lines.
LINE_RANK = {"blue": 0, "green": 1, "red": 2}


def latest_weather(weather: DataFrame, keep_order: bool = False) -> DataFrame:
    """Exactly one row: the last reading by (key_ts, partition, offset), or
    the defaults before any reading, with its display form.  With
    ``keep_order`` the reading's order columns are returned too."""
    order = F.struct(*WEATHER_ORDER)
    last = weather.agg(F.max_by(F.struct("temperature", "status"), order).alias("w"), F.max(order).alias("at"))
    temperature = F.coalesce(F.col("w.temperature"), F.lit(DEFAULT_TEMPERATURE))
    status = F.coalesce(F.col("w.status"), F.lit(DEFAULT_STATUS))
    return last.select(temperature.alias("temperature"), status.alias("status"),
                       truncate_int(temperature).alias("temperature_display"),
                       display_label(status, title=True).alias("status_label"),
                       *([f"at.{c}" for c in WEATHER_ORDER] if keep_order else []))


def _line_rank(line: Column) -> Column:
    expr = None
    for name, rank in LINE_RANK.items():
        expr = F.when(line == name, F.lit(rank)) if expr is None else expr.when(line == name, F.lit(rank))
    return expr.otherwise(F.lit(len(LINE_RANK)))


def assemble_board(stations: DataFrame, platforms: DataFrame, totals: DataFrame,
                   weather: DataFrame) -> DataFrame:
    """Join the board's parts.

    ``stations``: the station dimension; ``platforms``: occupancy rows per
    (line, station_id, direction); ``totals``: entries per station_id;
    ``weather``: the one-row current weather.  Totals match on station_id
    alone, so an interchange shows its full total on each of its lines.
    The weather value is attached as a scalar subquery.
    """
    pivot = occ.platform_pivot(platforms)
    board = (stations.join(pivot, ["line", "station_id"], "left")
             .join(totals.select("station_id", F.col("count").alias("_entries")), "station_id", "left"))
    # The board is one row per dimension row, a bounded table; one ordered
    # window over it gives the display rank.
    rank = F.row_number().over(Window.orderBy(_line_rank(F.col("line")), "order", "station_id"))
    # One scalar subquery for both weather fields, so the feed is read once.
    now = weather.select(F.struct("temperature_display", "status_label")).scalar()
    return board.select(
        rank.cast("int").alias("board_rank"), "line", line_color("line").alias("color"), "station_id",
        "station_name", "order", platform_cell("train_a").alias("train_a"),
        platform_cell("train_b").alias("train_b"),
        F.coalesce(F.col("_entries"), F.lit(0)).cast("long").alias("entries"),
        now.getField("temperature_display").alias("temperature"),
        now.getField("status_label").alias("weather"))


def board_from(stops: DataFrame, arrivals: DataFrame, entries: DataFrame, weather: DataFrame) -> DataFrame:
    stations = station_dimension_from(stops)
    platforms = occ.occupancy(arrivals, registered_stations(stops))
    return assemble_board(stations, platforms, entry_counts(entries), latest_weather(weather))


def _hour_bucket(key_ts: Column, first: dt.datetime) -> Column:
    """End of the clock hour holding ``key_ts``, at the earliest ``first``:
    the first snapshot that includes the message."""
    hour_ms = 3_600_000
    end = (F.floor(key_ts / F.lit(hour_ms)) + F.lit(1)) * F.lit(hour_ms)
    return F.timestamp_millis(F.greatest(end, F.lit(int(first.timestamp() * 1000))))


def board_history(stops: DataFrame, arrivals: DataFrame, entries: DataFrame, weather: DataFrame,
                  first: dt.datetime = FEED_START + dt.timedelta(hours=1),
                  last: dt.datetime = FEED_END) -> DataFrame:
    """The board as it stood at every hour end H from ``first`` to ``last``,
    using only messages keyed before H.

    Instead of replaying the feeds once per hour, each feed is reduced to
    its last event per key and hour bucket; the snapshots then carry the
    last known value forward over an hour grid per key (a window per
    platform or station, 1 row per hour).  The work grows with the feeds
    plus keys x hours, not feeds x hours.
    """
    cutoff = F.lit(int(last.timestamp() * 1000))
    hours = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 HOUR"))
    stations = station_dimension_from(stops)

    # Platforms: last applied event per platform and hour bucket, then
    # carried forward (an emptied platform stays a row with a null train).
    events = occ.applied_events(occ.platform_events(arrivals.filter(F.col("key_ts") < cutoff)),
                                registered_stations(stops))
    events = events.withColumn("snapshot_at", _hour_bucket(F.col("key_ts"), first))
    per_bucket = events.groupBy(*occ.PLATFORM, "snapshot_at").agg(
        F.max_by(F.struct("train_id"), F.struct(*occ.EVENT_ORDER)).alias("_state"))
    platforms = per_bucket.select(*occ.PLATFORM).distinct().withColumn("snapshot_at", F.explode(hours))
    platforms = platforms.join(per_bucket, [*occ.PLATFORM, "snapshot_at"], "left")
    carried = Window.partitionBy(*occ.PLATFORM).orderBy("snapshot_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    platforms = platforms.withColumn("_state", F.last("_state", ignorenulls=True).over(carried))
    trains = platforms.groupBy("line", "station_id", "snapshot_at").agg(
        F.max(F.when(F.col("direction") == "a", F.col("_state.train_id"))).alias("train_a"),
        F.max(F.when(F.col("direction") == "b", F.col("_state.train_id"))).alias("train_b"))

    # Entries: hourly counts per station, summed up to each hour.
    counted = (entries.filter(F.col("key_ts") < cutoff)
               .groupBy("station_id", _hour_bucket(F.col("key_ts"), first).alias("snapshot_at"))
               .agg(F.count(F.lit(1)).alias("_n")))
    station_ids = stations.select("station_id").distinct().withColumn("snapshot_at", F.explode(hours))
    running = Window.partitionBy("station_id").orderBy("snapshot_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = (station_ids.join(counted, ["station_id", "snapshot_at"], "left")
              .withColumn("entries", F.sum(F.coalesce("_n", F.lit(0))).over(running).cast("long"))
              .drop("_n"))

    # Weather: last reading per hour bucket, carried forward over the hours.
    readings = (weather.filter(F.col("key_ts") < cutoff)
                .groupBy(_hour_bucket(F.col("key_ts"), first).alias("snapshot_at"))
                .agg(F.max_by(F.struct("temperature", "status"), F.struct(*WEATHER_ORDER)).alias("_w")))
    spark = stops.sparkSession
    hour_rows = spark.range(1).select(F.explode(hours).alias("snapshot_at"))
    # One series of len(hours) rows: a bounded single-partition window.
    series = Window.orderBy("snapshot_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weather_now = (hour_rows.join(readings, "snapshot_at", "left")
                   .withColumn("_w", F.last("_w", ignorenulls=True).over(series)))
    temperature = F.coalesce(F.col("_w.temperature"), F.lit(DEFAULT_TEMPERATURE))
    status = F.coalesce(F.col("_w.status"), F.lit(DEFAULT_STATUS))
    weather_now = weather_now.select("snapshot_at", truncate_int(temperature).alias("temperature"),
                                     display_label(status, title=True).alias("weather"))

    grid = stations.withColumn("snapshot_at", F.explode(hours))
    board = (grid.join(trains, ["line", "station_id", "snapshot_at"], "left")
             .join(totals, ["station_id", "snapshot_at"], "left")
             .join(F.broadcast(weather_now), "snapshot_at", "left"))
    return board.select("snapshot_at", "line", "station_id", "station_name",
                        platform_cell("train_a").alias("train_a"), platform_cell("train_b").alias("train_b"),
                        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"), "temperature", "weather")


# ---------------------------------------------------------------------------
# Jobs over the feed tables.


def current_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest weather reading in board form."""
    use_utc(spark)
    return latest_weather(load(spark, tables_dir, "weather_readings"))


def _feeds(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    use_utc(spark)
    return [load(spark, tables_dir, "transit_stops")] + [
        load(spark, tables_dir, t) for t in ("train_arrivals", "turnstile_entries", "weather_readings")]


def status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status board over the whole feeds."""
    return board_from(*_feeds(spark, tables_dir))


def status_board_hourly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board at the end of every hour of September 2025."""
    return board_history(*_feeds(spark, tables_dir))

