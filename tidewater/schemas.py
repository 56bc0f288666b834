"""Declared schemas of the feeds and dimension tables."""

from pyspark.sql import types as T

# The fourteen fields of a service-call message, in the order they are sent.
CALL_FIELDS = [
    "crime_id", "original_crime_type_name", "report_date", "call_date",
    "offense_date", "call_time", "call_date_time", "disposition", "address",
    "city", "state", "agency_id", "address_type", "common_location",
]

# Format of call_date_time in a call message; other spellings decode to null.
CALL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
CALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"

CALL_SCHEMA = T.StructType(
    [T.StructField(name, T.TimestampType() if name == "call_date_time" else T.StringType())
     for name in CALL_FIELDS]
)

# Message envelope shared by every topic, as a broker hands it out.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

DISPOSITION_CODE_SCHEMA = T.StructType([
    T.StructField("disposition_code", T.StringType()),
    T.StructField("description", T.StringType()),
])

STOP_SCHEMA = T.StructType([
    T.StructField("stop_id", T.IntegerType()),
    T.StructField("direction_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_descriptive_name", T.StringType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("red", T.BooleanType()),
    T.StructField("blue", T.BooleanType()),
    T.StructField("green", T.BooleanType()),
])

# Station record published by the stop transform.
STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Payload fields of an arrival message, in record order.
ARRIVAL_FIELDS = [
    ("station_id", T.IntegerType()), ("train_id", T.StringType()),
    ("direction", T.StringType()), ("line", T.StringType()),
    ("train_status", T.IntegerType()), ("prev_station_id", T.IntegerType()),
    ("prev_direction", T.StringType()),
]
ARRIVAL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ARRIVAL_FIELDS])

TURNSTILE_SCHEMA = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("temperature", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

# Order position of a transit message: producer key time, then feed position.
MESSAGE_ORDER = ["key_ts", "topic", "partition", "offset"]

LINES = ["red", "blue", "green"]

# Topics of the transit feeds.
ARRIVAL_TOPIC_PREFIX = "transit.station.arrivals."
ARRIVAL_TOPIC_PATTERN = r"^transit\.station\.arrivals\..+$"
TURNSTILE_TOPIC = "transit.station.turnstiles"
WEATHER_TOPIC = "transit.weather.readings"
TRANSIT_TOPIC_PATTERN = r"^transit\..*$"
CALL_TOPIC = "muni.police.service_calls"
