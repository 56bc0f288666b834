"""Arrival feed jobs: occupancy, routing by line, data-quality reports.

Arrival messages name the station a train reached, its line, direction and
status, and where it was before.  Feed order is not event order: the
producer's key time orders events, feed position breaks ties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import display_label, enum_name, millis_time, valid_vehicle_id
from tidewater.operators import avro
from tidewater.operators import occupancy as occ
from tidewater.functions.columns import platform_side
from tidewater.operators.relational import known_keys, preceding_max, previous_in_order
from tidewater.plans.stations import station_records
from tidewater.schemas import (ARRIVAL_TOPIC_PATTERN, LINES, TRANSIT_TOPIC_PATTERN, TURNSTILE_TOPIC,
                               WEATHER_TOPIC)
from tidewater.session import load, use_utc

ARRIVAL_COLUMNS = ["topic", "partition", "offset", "key_ts", "station_id", "train_id", "direction",
                   "line", "train_status", "prev_station_id", "prev_direction"]


def registered_stations(stops: DataFrame) -> DataFrame:
    """(line, station_id) pairs some stop row maps to, green default kept."""
    return station_records(stops).select("line", "station_id").distinct()


def split_by_line(arrivals: DataFrame) -> dict[str, DataFrame]:
    """One DataFrame per known line; other line values are discarded."""
    return {line: arrivals.filter(F.col("line") == F.lit(line)) for line in LINES}


def status_labels(arrivals: DataFrame) -> DataFrame:
    name = enum_name("train_status")
    return arrivals.select("topic", "partition", "offset", "train_id", "train_status",
                           name.alias("status_name"), display_label(name).alias("status_label"))


def invalid_ids(arrivals: DataFrame) -> DataFrame:
    checked = occ.on_known_lines(arrivals)
    return checked.filter(~valid_vehicle_id("train_id", "line")).select(
        "topic", "partition", "offset", "line", "train_id")


def out_of_order(messages: DataFrame) -> DataFrame:
    """Messages keyed earlier than some message before them in their topic
    and partition, with how far behind (ms).  A two-level prefix max, so a
    hot partition is not scanned by one task."""
    scanned = preceding_max(messages.select("topic", "partition", "offset", "key_ts"),
                            ["topic", "partition"], "offset", "key_ts", "_ahead")
    late = scanned.filter(F.col("key_ts") < F.col("_ahead"))
    return late.select("topic", "partition", "offset", "key_ts",
                       (F.col("_ahead") - F.col("key_ts")).alias("behind_ms"))


def hourly_arrivals(arrivals: DataFrame) -> DataFrame:
    rows = occ.on_known_lines(arrivals).withColumn("_t", millis_time("key_ts"))
    per_hour = rows.groupBy("line", "station_id", F.window("_t", "60 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("train_id").alias("trains"))
    return per_hour.select("line", "station_id", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "arrivals", "trains")


def headways(arrivals: DataFrame, stations: DataFrame) -> DataFrame:
    """Seconds between consecutive train arrivals at each platform, summed
    up per clock hour of the arrival: a measure of service regularity.

    Arrivals are taken on the three lines at registered stations, copies
    of one arrival (same platform, train and key time) counted once, in key
    order.  The previous arrival is found per platform and day, and each
    day's first arrival looks back to the day before, so a busy platform
    is never a single task.
    """
    rows = known_keys(occ.on_known_lines(arrivals), stations, ["line", "station_id"])
    rows = rows.withColumn("direction", platform_side("direction"))
    rows = rows.dropDuplicates(["line", "station_id", "direction", "train_id", "key_ts"])
    rows = rows.withColumn("_t", millis_time("key_ts"))
    ordered = previous_in_order(rows, ["line", "station_id", "direction"], ["key_ts", "topic", "partition", "offset"],
                                "key_ts", F.to_date("_t"), "_prev")
    gap = (F.col("key_ts") - F.col("_prev")) / F.lit(1000.0)
    per_hour = ordered.groupBy("line", "station_id", "direction", F.window("_t", "60 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg(gap).alias("mean_gap_s"), F.max(gap).alias("max_gap_s"))
    return per_hour.select("line", "station_id", "direction", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "arrivals", "mean_gap_s", "max_gap_s")


def topic_kind() -> F.Column:
    topic = F.col("topic")
    return (F.when(topic.rlike(ARRIVAL_TOPIC_PATTERN), F.lit("arrival"))
            .when(topic == F.lit(TURNSTILE_TOPIC), F.lit("turnstile"))
            .when(topic == F.lit(WEATHER_TOPIC), F.lit("weather")))


def dispatch(feed: DataFrame) -> DataFrame:
    """Messages of a merged transit stream tagged with their handler kind;
    topics outside the subscription or of no known kind are dropped."""
    subscribed = feed.filter(F.col("topic").rlike(TRANSIT_TOPIC_PATTERN))
    return subscribed.withColumn("kind", topic_kind()).filter(F.col("kind").isNotNull())


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union of message streams by column name, duplicates kept."""
    merged = feeds[0]
    for other in feeds[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged


def redeliveries(messages: DataFrame, feed: str, payload: list[str]) -> DataFrame:
    """Messages with an earlier copy (same topic, key time and payload,
    nulls equal), located by the earliest copy's (partition, offset).

    Copies of one message meet in a window of their own, so the feed is read
    and moved once and no window is larger than the copies of a message.
    """
    copies = Window.partitionBy("topic", "key_ts", *payload).orderBy("partition", "offset")
    placed = messages.select("topic", "partition", "offset", F.row_number().over(copies).alias("_copy"),
                             F.first("partition").over(copies).alias("first_partition"),
                             F.first("offset").over(copies).alias("first_offset"))
    return placed.filter(F.col("_copy") > 1).select(F.lit(feed).alias("feed"), "topic", "partition", "offset",
                                                    "first_partition", "first_offset")


# Arrival value and key records, fields in record order.
ARRIVAL_VALUE_RECORD = [("station_id", "int"), ("train_id", "string"), ("direction", "string"),
                        ("line", "string"), ("train_status", "int"), ("prev_station_id", "nullable_int"),
                        ("prev_direction", "nullable_string")]
ARRIVAL_KEY_RECORD = [("key_ts", "long")]
TURNSTILE_VALUE_RECORD = [("station_id", "int"), ("station_name", "string"), ("line", "string")]
WEATHER_VALUE_RECORD = [("temperature", "double"), ("status", "string")]
# Ids under which a registry holds the schemas; pass others where it differs.
KEY_SCHEMA_ID = 1
VALUE_SCHEMA_ID = 2
TURNSTILE_SCHEMA_ID = 3
WEATHER_SCHEMA_ID = 4


def encode_messages(rows: DataFrame, record: list[avro.Field], value_id: int, key_id: int = KEY_SCHEMA_ID,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Framed Avro messages on each row's topic, keyed by key time.  Rows with
    a null in a non-union field are refused."""
    ok = avro.required_present(record) & avro.required_present(ARRIVAL_KEY_RECORD)
    framed = avro.with_frame(rows.filter(ok), ARRIVAL_KEY_RECORD, key_id, "key")
    framed = avro.with_frame(framed, record, value_id, "value")
    return framed.select("topic", "key", "value", *keep)


def encode_arrivals(arrivals: DataFrame, value_id: int = VALUE_SCHEMA_ID, key_id: int = KEY_SCHEMA_ID,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Framed Avro arrival messages; see ``refused_arrivals`` for the rows left out."""
    return encode_messages(arrivals, ARRIVAL_VALUE_RECORD, value_id, key_id, keep)


def refused_arrivals(arrivals: DataFrame) -> DataFrame:
    ok = avro.required_present(ARRIVAL_VALUE_RECORD) & avro.required_present(ARRIVAL_KEY_RECORD)
    return arrivals.filter(~ok)


def decode_messages(messages: DataFrame, records: dict[int, list[avro.Field]], key_ids: tuple[int, ...] = (KEY_SCHEMA_ID,),
                    keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Typed rows from framed Avro messages keyed by time, whose values are
    the ``records`` by schema id.  Each message gets an outcome: 'ok' with
    key_ts and the record's fields, or 'bad_frame', 'unknown_schema' or
    'bad_body' (value frame checked first, then key) with null fields, so bad
    messages are set aside with their envelope."""
    rows = avro.decode_frames(messages, keep, {"value": records, "key": {i: ARRIVAL_KEY_RECORD for i in key_ids}})
    fields = [name for name in rows.columns if name not in (*keep, "outcome", "key_ts")]
    return rows.select(*keep, "outcome", "key_ts", *fields)


def decode_arrivals(messages: DataFrame, value_ids: tuple[int, ...] = (VALUE_SCHEMA_ID,),
                    key_ids: tuple[int, ...] = (KEY_SCHEMA_ID,)) -> DataFrame:
    """Typed arrival rows from framed Avro messages, with the outcome in
    ``status``; see ``decode_messages``."""
    rows = decode_messages(messages, {i: ARRIVAL_VALUE_RECORD for i in value_ids}, key_ids)
    return rows.withColumnRenamed("outcome", "status")


def decoded_entries(messages: DataFrame, value_ids: tuple[int, ...] = (TURNSTILE_SCHEMA_ID,)) -> DataFrame:
    """Turnstile rows of the broker messages whose frames decode."""
    rows = decode_messages(messages, {i: TURNSTILE_VALUE_RECORD for i in value_ids})
    return rows.filter(F.col("outcome") == "ok").drop("outcome")


def decoded_readings(messages: DataFrame, value_ids: tuple[int, ...] = (WEATHER_SCHEMA_ID,)) -> DataFrame:
    """Weather readings of the broker messages whose frames decode."""
    rows = decode_messages(messages, {i: WEATHER_VALUE_RECORD for i in value_ids})
    return rows.filter(F.col("outcome") == "ok").drop("outcome")


def decoded_arrivals(messages: DataFrame) -> DataFrame:
    """Arrival rows of framed Avro broker messages whose frames decode;
    the ``decode`` step of the occupancy stream on a broker."""
    return decode_arrivals(messages).filter(F.col("status") == "ok").drop("status")


# ---------------------------------------------------------------------------
# Jobs over the feed tables.


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "train_arrivals")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registered_stations(load(spark, tables_dir, "transit_stops"))


def train_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current train and status at every touched platform of the three lines."""
    return occ.occupancy(_arrivals(spark, tables_dir), _stations(spark, tables_dir))


def occupancy_as_of(arrivals: DataFrame, stations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Occupancy replayed from the messages keyed before ``as_of``."""
    cutoff = int(as_of.timestamp() * 1000)
    return occ.occupancy(arrivals.filter(F.col("key_ts") < F.lit(cutoff)), stations)


REVIEW_MOMENT = dt.datetime(2025, 9, 15, 12, 0, tzinfo=dt.timezone.utc)


def train_occupancy_as_of(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime = REVIEW_MOMENT) -> DataFrame:
    """Which train stood at each platform at ``as_of``."""
    return occupancy_as_of(_arrivals(spark, tables_dir), _stations(spark, tables_dir), as_of)


def unknown_station_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Halves the occupancy fold skips for an unregistered station."""
    events = occ.platform_events(_arrivals(spark, tables_dir))
    skipped = occ.skipped_events(events, _stations(spark, tables_dir))
    return skipped.select("topic", "partition", "offset", "half", "line", "station_id")


def known_station_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival messages on the three lines at a station registered on it."""
    arrivals = occ.on_known_lines(_arrivals(spark, tables_dir))
    return known_keys(arrivals, _stations(spark, tables_dir), ["line", "station_id"]).select(*ARRIVAL_COLUMNS)


def arrivals_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-line datasets of the arrival feed, as one table."""
    parts = split_by_line(_arrivals(spark, tables_dir))
    return merge_feeds(*[df.select("line", "topic", "partition", "offset", "train_id", "station_id")
                         for df in parts.values()])


def train_status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status name and display label of each arrival."""
    return status_labels(_arrivals(spark, tables_dir))


def invalid_train_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals whose train id is not of its line's form."""
    return invalid_ids(_arrivals(spark, tables_dir))


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals that reached their topic after a later-keyed message."""
    return out_of_order(_arrivals(spark, tables_dir))


def hourly_arrivals_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and distinct trains per line, station and clock hour."""
    return hourly_arrivals(_arrivals(spark, tables_dir))


def platform_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and gaps between them per platform and clock hour."""
    return headways(_arrivals(spark, tables_dir), _stations(spark, tables_dir))


def merged_transit_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transit envelopes as one feed, each tagged with its handler."""
    use_utc(spark)
    envelope = ["topic", "partition", "offset", "key_ts"]
    feeds = [load(spark, tables_dir, t).select(*envelope)
             for t in ("train_arrivals", "turnstile_entries", "weather_readings")]
    return dispatch(merge_feeds(*feeds)).select(*envelope, "kind")


def encode_framed_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every encodable arrival row as a framed Avro message."""
    return encode_arrivals(_arrivals(spark, tables_dir))


REDELIVERY_PAYLOADS = {
    "train_arrivals": ["station_id", "train_id", "direction", "line", "train_status",
                       "prev_station_id", "prev_direction"],
    "turnstile_entries": ["station_id", "station_name", "line"],
    "weather_readings": ["temperature", "status"],
}


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once in the transit feeds."""
    use_utc(spark)
    found = [redeliveries(load(spark, tables_dir, feed), feed, payload)
             for feed, payload in REDELIVERY_PAYLOADS.items()]
    return merge_feeds(*found)
