"""Framed turnstile and weather messages as a broker delivers them.

Messages are decoded by the schema id that their frame names, whatever their
topic, and stored in one table.  What cannot be decoded goes to the table's
quarantine part with its envelope and raw bytes, so it can be read again once
its schema is known or its producer mended; entry totals and the current
weather are kept from the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.arrivals import (TURNSTILE_SCHEMA_ID, TURNSTILE_VALUE_RECORD, WEATHER_SCHEMA_ID,
                                      WEATHER_VALUE_RECORD, decode_messages, encode_messages)
from tidewater.session import setting

ENVELOPE = ("topic", "partition", "offset")
# Columns of the stored messages.
STORED = {"topic": "string", "partition": "int", "offset": "bigint", "outcome": "string", "key_ts": "bigint",
          "station_id": "int", "station_name": "string", "line": "string", "temperature": "double", "status": "string",
          "key": "binary", "value": "binary"}
# A task keeps a file open for each outcome, so that it need not hold and sort its messages to write them.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "8")
RECORDS = {TURNSTILE_SCHEMA_ID: TURNSTILE_VALUE_RECORD, WEATHER_SCHEMA_ID: WEATHER_VALUE_RECORD}


def encode_entries(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turnstile entries as framed Avro messages."""
    return encode_messages(entries, TURNSTILE_VALUE_RECORD, TURNSTILE_SCHEMA_ID, keep=keep)


def encode_readings(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weather readings as framed Avro messages."""
    return encode_messages(readings, WEATHER_VALUE_RECORD, WEATHER_SCHEMA_ID, keep=keep)


def decode_with_raw(messages: DataFrame) -> DataFrame:
    """One row per message: envelope, outcome, key_ts and the fields of both
    kinds of message, and for damaged ones the raw key and value."""
    rows = decode_messages(messages, RECORDS, keep=(*ENVELOPE, "key", "value"))
    damaged = F.col("outcome") != "ok"
    return rows.withColumns({name: F.when(damaged, F.col(name)) for name in ("key", "value")}).select(*STORED)


def store_messages(messages: DataFrame, folder: str) -> None:
    """Decode messages into a new table at ``folder``, with a partition for each outcome."""
    with setting(messages.sparkSession, *OPEN_FILES):
        decode_with_raw(messages).write.partitionBy("outcome").parquet(folder)


def store_messages_stream(messages: DataFrame, folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """``store_messages`` for a stream of messages; a restart neither loses nor repeats any."""
    writer = decode_with_raw(messages).writeStream.format("parquet").partitionBy("outcome").outputMode("append")
    with setting(messages.sparkSession, *OPEN_FILES):
        return writer.option("path", folder).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All stored messages, damaged ones with nulls after their outcome."""
    return _stored(spark, folder).drop("key", "value")


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The damaged messages: envelope, what is wrong, raw key and value."""
    return _stored(spark, folder).where("outcome != 'ok'").select(*ENVELOPE, "outcome", "key", "value")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in STORED.items())
    return spark.read.schema(schema).parquet(folder).select(*STORED)
