"""Streams over the file transport: each micro-batch reads one new file.
The rows written here are made up for the tests, or copied from the
smallest feed tables."""

import datetime as dt
import json
import os
import struct
import tempfile
import time

import pytest

from tidewater.plans import arrivals
from tidewater.session import load

AVAILABLE_NOW = {"availableNow": True}
ENVELOPE = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def fresh_dir():
    return tempfile.mkdtemp(prefix="tidewater-test-")


def write_batches(spark, transport, batches, schema):
    """One file per batch, written in order, so a stream reads them in order."""
    for rows in batches:
        transport.write(spark.createDataFrame(rows, schema).coalesce(1))


def call_batches(times_per_batch):
    offset = 0
    batches = []
    for times in times_per_batch:
        rows = []
        for t in times:
            value = json.dumps({"crime_id": str(offset), "original_crime_type_name": "Theft",
                                "disposition": "ARR", "call_date_time": f"2025-09-01T{t}:00.000"})
            rows.append(("muni.police.service_calls", 0, offset, dt.datetime(2025, 9, 2), None, value.encode()))
            offset += 1
        batches.append(rows)
    return batches


SEVEN_BATCHES = [["10:00", "10:00", "10:50"], ["10:51"], ["10:05"], ["11:20"], ["11:21"], ["10:30"], ["12:30"]]


def test_turnstile_and_weather_frames_decode(spark):
    # Made-up messages: byte 0, schema id, then the record.
    key = b"\0\0\0\0\x01" + b"\x0a"
    entry = b"\0\0\0\0\x03" + b"\x0e" + b"\x04Oz" + b"\x06red"
    reading = b"\0\0\0\0\x04" + struct.pack("<d", 71.5) + b"\x0asunny"
    rows = [("t", 0, k, key, value) for k, value in enumerate([entry, reading, reading[:-1], None])]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary")
    assert [tuple(r) for r in arrivals.decoded_entries(messages).collect()] == [("t", 0, 0, 5, 7, "Oz", "red")]
    assert [tuple(r) for r in arrivals.decoded_readings(messages).collect()] == [("t", 0, 1, 5, 71.5, "sunny")]
