"""Framed Avro messages against a plain byte-by-byte reader, and the table
that keeps damaged ones.  All messages are made up for the tests."""

import math
import os
import random
import re
import struct
import tempfile

from pyspark.sql import functions as F

from tests.test_plans import plan_of
from tidewater.operators import avro
from tidewater.plans import arrivals, transit_messages
from tidewater.session import load

RECORD = [("a", "int"), ("b", "nullable_string"), ("c", "double"), ("d", "long"), ("e", "string"), ("f", "nullable_int")]
SCHEMA = "a int, b string, c double, d bigint, e string, f int"


def plain_read(frame, records):
    """(outcome, values) of a frame, read one byte after the other."""
    if frame is None or len(frame) < 5 or frame[0] != 0:
        return "bad_frame", None
    schema_id, at = int.from_bytes(frame[1:5], "big"), 5
    if schema_id not in records:
        return "unknown_schema", None

    def varint():
        nonlocal at
        value = 0
        for k in range(10):
            byte = frame[at]
            at += 1
            value |= (byte & 127) << 7 * k
            if byte < 128:
                assert value < 2**64
                return value >> 1 ^ -(value & 1)
        raise AssertionError("too long")

    values = []
    try:
        for _, kind in records[schema_id]:
            if kind.startswith("nullable_"):
                branch = varint()
                assert branch in (0, 1)
                if branch == 0:
                    values.append(None)
                    continue
            if kind.endswith("string"):
                size = varint()
                assert 0 <= size <= len(frame) - at
                values.append(frame[at:at + size].decode())
                at += size
            elif kind == "double":
                values.append(struct.unpack("<d", frame[at:at + 8])[0])
                at += 8
            else:
                values.append(varint())
                assert not kind.endswith("int") or -2**31 <= values[-1] < 2**31
        assert at == len(frame)
    except (AssertionError, IndexError, struct.error, UnicodeDecodeError):
        return "bad_body", None
    return "ok", values


def test_decoding_equals_a_plain_reader(spark):
    rng = random.Random(8)
    rows = [(rng.choice([0, -1, 63, 64, -65, 2**31 - 1, -2**31, rng.randrange(-10**6, 10**6)]),
             rng.choice([None, "", "é" * rng.randrange(90), "plain"]),
             rng.choice([0.0, -0.0, 71.3, -4e-320, 1e308, math.inf, -math.inf, rng.gauss(0, 100)]),
             rng.choice([2**63 - 1, -2**63, 1756684800123, 0]), "x" * rng.choice([0, 3, 63, 64, 9000]), rng.choice([None, 5, -5]))
            for _ in range(150)]
    encoded = avro.with_frame(spark.createDataFrame(rows, SCHEMA), RECORD, 9, "frame").collect()
    frames = [bytes(r.frame) for r in encoded]
    assert [plain_read(f, {9: RECORD}) for f in frames] == [("ok", list(r)) for r in rows]
    # Deliberately damaged: cut off, too long, changed anywhere, random.
    damaged = [f[:rng.randrange(len(f))] for f in frames[:40]] + [f + b"\0" for f in frames[40:50]] + [None, b""]
    for f in frames:
        at = rng.randrange(min(len(f), 40))
        damaged.append(f[:at] + rng.randbytes(1) + f[at + 1:])
    damaged += [b"\0\0\0\0\x09" + rng.randbytes(rng.randrange(30)) for _ in range(150)]
    damaged += [b"\0\0\0\0\x08" + b"\xff" * n + bytes([last]) for n in (8, 9, 10) for last in (0, 1, 2, 127)]
    records = {9: RECORD, 8: [("d", "long")]}
    frame = spark.createDataFrame(list(enumerate(frames + damaged)), "k int, frame binary").repartition(3)
    for r in avro.decode_frames(frame, ["k", "frame"], {"frame": records}).collect():
        outcome, values = plain_read(None if r.frame is None else bytes(r.frame), records)
        assert r.outcome == outcome, (r, outcome)
        names = [name for name, _ in records[int.from_bytes(r.frame[1:5], "big")]] if values else []
        expected = dict(zip(names, values or []))
        for name, _ in RECORD:
            assert str(r[name]) == str(expected.get(name)), r


def transit_feed(spark, tables):
    at = ("partition", "offset")
    frames = transit_messages.encode_entries(load(spark, tables, "turnstile_entries"), at).union(
        transit_messages.encode_readings(load(spark, tables, "weather_readings"), at))
    # Deliberately damaged: some values lose their last byte.
    return frames.withColumn("value", F.expr("if(offset % 9 = 4, substring(value, 1, length(value) - 1), value)"))


def test_damaged_messages_are_kept_with_their_raw_bytes(spark, sf0001):
    feed = transit_feed(spark, sf0001)
    folder = f"{tempfile.mkdtemp(prefix='tidewater-test-')}/messages"
    transit_messages.store_messages(feed, folder)
    kept = transit_messages.quarantined_messages(spark, folder)
    assert {r.outcome for r in kept.collect()} == {"bad_body"}
    names = ["topic", "partition", "offset", "key", "value"]
    assert sorted(map(tuple, kept.select(names).collect())) == sorted(map(tuple, feed.where("offset % 9 = 4").select(names).collect()))
    stored = transit_messages.decoded_messages(spark, folder)
    assert stored.count() == feed.count()
    entries = load(spark, sf0001, "turnstile_entries").where("offset % 9 != 4")
    good = stored.where("outcome = 'ok' and station_id is not null").select(entries.columns)
    assert sorted(map(tuple, good.collect())) == sorted(map(tuple, entries.collect()))


def test_messages_are_stored_without_sorting_them(spark, sf0001, monkeypatch):
    decode, files = transit_messages.decode_with_raw, []

    def watched(messages):
        files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return decode(messages)

    monkeypatch.setattr(transit_messages, "decode_with_raw", watched)
    transit_messages.store_messages(transit_feed(spark, sf0001), f"{tempfile.mkdtemp(prefix='tidewater-test-')}/messages")
    # Spark sorts a task's rows once they need more files than it may keep open; there are four outcomes.
    assert files[0] > 4


def test_no_messages_make_an_empty_table(spark, sf0001):
    folder = f"{tempfile.mkdtemp(prefix='tidewater-test-')}/messages"
    transit_messages.store_messages(transit_feed(spark, sf0001).limit(0), folder)
    assert transit_messages.decoded_messages(spark, folder).isEmpty()
    assert transit_messages.quarantined_messages(spark, folder).isEmpty()


def test_streamed_messages_are_stored_once(spark, sf0001):
    base = tempfile.mkdtemp(prefix="tidewater-test-")
    feed = transit_feed(spark, sf0001)
    feed.repartition(3).write.parquet(f"{base}/feed")
    for _ in range(2):  # The second run resumes and finds nothing new.
        source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/feed")
        transit_messages.store_messages_stream(source, f"{base}/out", f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
    assert os.path.isdir(f"{base}/out/outcome=bad_body")
    assert transit_messages.decoded_messages(spark, f"{base}/out").count() == feed.count()


def test_decoding_runs_no_python(spark, sf0001, capsys):
    frames = arrivals.encode_arrivals(load(spark, sf0001, "train_arrivals"), keep=("partition", "offset"))
    for rows in (arrivals.decode_arrivals(frames), transit_messages.decode_with_raw(transit_feed(spark, sf0001))):
        plan = plan_of(rows.where("topic != ''"), capsys)
        assert "Generate" in plan and "Python" not in plan and "Pandas" not in plan


def test_decoding_is_compiled(spark, capsys):
    many = [(f"field{k}", "nullable_int") for k in range(20)]
    text = F.col("id").cast("string")
    messages = spark.range(3).select(text.alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                     text.cast("binary").alias("key"), text.cast("binary").alias("value"))
    for rows in (transit_messages.decode_with_raw(messages), arrivals.decode_arrivals(messages),
                 avro.decode_frames(messages, ["offset"], {"value": {9: many}})):
        # A lambda function is interpreted for every row; Java does not compile methods of 8000 bytes or more.
        assert "transform(" not in plan_of(rows, capsys)
        rows.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000


def test_missing_parts_and_repeated_messages(spark, sf0001):
    entry = transit_feed(spark, sf0001).where("offset % 9 != 4 and topic like '%turnstile%'").first()
    rows = [("t", 0, 1, entry.key, entry.value), ("t", 0, 1, entry.key, entry.value), ("t", 0, 2, None, entry.value),
            (None, None, None, entry.key, None), ("t", 0, 3, None, None), ("t", 0, 4, entry.value, entry.key)]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary")
    found = transit_messages.decode_with_raw(feed).collect()
    assert [r.outcome for r in found] == ["ok", "ok", "bad_frame", "bad_frame", "bad_frame", "unknown_schema"]
    assert found[0] == found[1] and found[0].station_id is not None and found[0].key is None
    assert all(r.key_ts is None and r.station_id is None for r in found[2:])
    assert [(r.key, r.value) for r in found[2:]] == [(r[3], r[4]) for r in rows[2:]]
