"""Small hand-built cases for the rules behind the jobs.  All rows here are
made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import line_of, slug, valid_vehicle_id
from tidewater.operators import occupancy as occ
from tidewater.plans import arrivals, board, calls, orders, stations
from tidewater.schemas import STOP_SCHEMA

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def stop_rows(spark, rows):
    """rows: (stop_id, station_id, name, order, red, blue, green)."""
    full = [(sid, "N", name, name, name, st, order, r, b, g) for sid, st, name, order, r, b, g in rows]
    return spark.createDataFrame(full, STOP_SCHEMA)


def test_line_of_first_true_flag(spark):
    flags = spark.createDataFrame(
        [(True, True, False), (False, True, False), (False, False, True), (False, False, False),
         (None, None, None)], "red boolean, blue boolean, green boolean")
    got = flags.select(line_of().alias("a"), line_of(strict=True).alias("b")).collect()
    assert [r.a for r in got] == ["red", "blue", "green", "green", "green"]
    assert [r.b for r in got] == ["red", "blue", "green", None, None]


def test_slug(spark):
    names = spark.createDataFrame([("Western/O'Hare Branch",), ("Sox-35th",), ("St. Mary's / Lake",)], "n string")
    got = [r.s for r in names.select(slug("n").alias("s")).collect()]
    assert got == ["western_and_ohare_branch", "sox_35th", "st._marys__and__lake"]


def test_train_id_form(spark):
    ids = spark.createDataFrame(
        [("RL007", "red"), ("RL1234", "red"), ("RL0007", "red"), ("rl007", "red"), ("BL007", "red"),
         (None, "red"), ("RL07", "red"), (" RL007", "red"), ("GL000", "green")], "train_id string, line string")
    got = [r.v for r in ids.select(valid_vehicle_id("train_id", "line").alias("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False, True]


def test_rolling_seven_days(spark):
    rows = spark.createDataFrame(
        [(1, ts("2024-03-01 23:59:59")), (2, ts("2024-03-02 00:00:00")), (3, ts("2024-03-08 23:59:59")),
         (4, ts("2024-03-09 00:00:00")), (5, None)], "order_id bigint, dt timestamp")
    kept = orders.rolling_days(rows, "2024-03-10").select("order_id").collect()
    assert sorted(r.order_id for r in kept) == [2, 3]


def test_extract_country_exact(spark):
    rows = spark.createDataFrame(
        [(1, ts("2024-03-05 10:00:00"), "US"), (2, ts("2024-03-05 10:00:00"), "us"),
         (3, ts("2024-03-05 10:00:00"), " US "), (4, ts("2024-03-05 10:00:00"), None),
         (1, ts("2024-03-05 10:00:00"), "US")], "order_id bigint, dt timestamp, country string")
    kept = orders.weekly_extract(rows, "2024-03-10", "US").collect()
    assert sorted(r.order_id for r in kept) == [1, 1]


def arrival_rows(spark, rows):
    """rows: (key_ts, offset, station_id, train_id, direction, line, status, prev_id, prev_dir)."""
    full = [("transit.station.arrivals.x", 0, off, k, st, tr, d, ln, s, pid, pd_)
            for k, off, st, tr, d, ln, s, pid, pd_ in rows]
    return spark.createDataFrame(full, "topic string, partition int, offset bigint, key_ts bigint, "
                                       "station_id int, train_id string, direction string, line string, "
                                       "train_status int, prev_station_id int, prev_direction string")


def known(spark, pairs):
    return spark.createDataFrame(pairs, "line string, station_id int")


def test_departure_empties_platform(spark):
    msgs = arrival_rows(spark, [(1, 0, 1, "X", "a", "red", 1, None, None),
                                (2, 1, 1, "Y", "a", "red", 1, None, None),
                                (3, 2, 2, "X", "a", "red", 1, 1, "a")])
    got = {(r.station_id, r.direction): r.train_id
           for r in occ.occupancy(msgs, known(spark, [("red", 1), ("red", 2)])).collect()}
    assert got == {(1, "a"): None, (2, "a"): "X"}


def test_unknown_station_half_is_skipped(spark):
    msgs = arrival_rows(spark, [(1, 0, 1, "X", "b", "red", 1, None, None),
                                (2, 1, 99, "X", "b", "red", 1, 1, "b")])
    stations_known = known(spark, [("red", 1)])
    got = {(r.station_id, r.direction): r.train_id for r in occ.occupancy(msgs, stations_known).collect()}
    assert got == {(1, "b"): None}
    skipped = occ.skipped_events(occ.platform_events(msgs), stations_known).collect()
    assert [(r.half, r.station_id) for r in skipped] == [("arrival", 99)]


def test_key_order_not_arrival_order(spark):
    # The later-keyed message arrives first; the earlier one must not win.
    msgs = arrival_rows(spark, [(20, 0, 1, "Y", "a", "blue", 1, None, None),
                                (10, 1, 1, "X", "a", "blue", 2, None, None)])
    got = occ.occupancy(msgs, known(spark, [("blue", 1)])).collect()
    assert [(r.train_id, r.train_status) for r in got] == [("Y", 1)]


def test_weather_defaults_and_display(spark):
    schema = "key_ts bigint, partition int, offset bigint, temperature double, status string"
    empty = spark.createDataFrame([], schema)
    row = board.latest_weather(empty).collect()[0]
    assert (row.temperature_display, row.status_label) == (70, "Sunny")
    one = spark.createDataFrame([(5, 0, 0, -3.7, "partly_cloudy"), (4, 0, 1, 50.0, "windy")], schema)
    row = board.latest_weather(one).collect()[0]
    assert (row.temperature, row.temperature_display, row.status_label) == (-3.7, -3, "Partly Cloudy")


def test_board_totals_match_on_station_only(spark):
    stops = stop_rows(spark, [(1, 7, "Hub", 1, True, False, False), (2, 7, "Hub", 1, False, False, True),
                              (3, 8, "Quiet", 2, True, False, False)])
    msgs = arrival_rows(spark, [])
    entries = spark.createDataFrame([(i, 0, i, 7) for i in range(7)],
                                    "key_ts bigint, partition int, offset bigint, station_id int")
    weather = spark.createDataFrame([], "key_ts bigint, partition int, offset bigint, temperature double, "
                                        "status string")
    got = {(r.line, r.station_id): (r.entries, r.train_a, r.train_b)
           for r in board.board_from(stops, msgs, entries, weather).collect()}
    assert got == {("red", 7): (7, "---", "---"), ("green", 7): (7, "---", "---"),
                   ("red", 8): (0, "---", "---")}


def test_route_neighbours(spark):
    stops = stop_rows(spark, [(11, 1, "Alpha", 1, True, False, False), (12, 1, "Alpha", 1, True, False, False),
                              (21, 2, "Beta", 2, True, False, False), (22, 2, "Beta", 2, True, False, False),
                              (31, 3, "Alpha", 3, True, False, False), (32, 3, "Alpha", 3, True, False, False)])
    route = {r.station_id: (r.position, r.a_station_id, r.b_station_id)
             for r in stations.route_topology_from(stops).collect()}
    assert route == {1: (0, None, 2), 2: (1, 1, 3), 3: (2, 2, None)}
    by_name = {r.station_name: (r.station_id, r.position) for r in stations.route_topology_by_name_from(stops).collect()}
    assert by_name == {"Alpha": (1, 0), "Beta": (2, 1)}


def test_hop_distances_match_breadth_first_search(spark):
    # Two lines crossing at station 3: 1-2-3-4 and 5-3-6.
    stops = stop_rows(spark, [(1, 1, "s1", 1, True, False, False), (2, 2, "s2", 2, True, False, False),
                              (3, 3, "s3", 3, True, False, False), (4, 4, "s4", 4, True, False, False),
                              (5, 5, "s5", 1, False, True, False), (6, 3, "s3", 2, False, True, False),
                              (7, 6, "s6", 3, False, True, False)])
    got = {(r.from_station_id, r.to_station_id): r.hops for r in stations.hop_distances_from(stops).collect()}
    edges = {1: {2}, 2: {1, 3}, 3: {2, 4, 5, 6}, 4: {3}, 5: {3}, 6: {3}}
    want = {}
    for start in edges:
        seen, frontier, d = {start}, {start}, 0
        while frontier:
            d += 1
            frontier = {n for f in frontier for n in edges[f]} - seen
            seen |= frontier
            want.update({(start, n): d for n in frontier})
    assert got == want


def call_message(offset, payload, topic="muni.police.service_calls"):
    value = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    return (topic, 0, offset, ts("2025-09-01 12:00:00"), None, value)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key binary, value binary")


def call(crime_id, disposition, when="2025-09-01T10:15:00.000", kind="Theft"):
    return {"crime_id": crime_id, "original_crime_type_name": kind, "disposition": disposition,
            "call_date_time": when}


def test_shared_description_gives_separate_rows(spark):
    rows = [call_message(i, call(str(i), d)) for i, d in enumerate(["CAN", "CAN", "22", "XXX", None])]
    codes = spark.createDataFrame([("CAN", "Cancel"), ("22", "Cancel")], "disposition_code string, description string")
    got = calls.hourly_call_counts_from(messages_df(spark, rows), codes).collect()
    assert sorted((r.description, r["count"]) for r in got) == [("Cancel", 1), ("Cancel", 1)]


def test_decode_keeps_fields_and_rejects_bad_values(spark):
    # Deliberately broken message values, made up for this test.
    rows = [call_message(0, {**call("1", "ARR"), "priority": "A"}),
            call_message(1, call("2", "ARR", when="09/01/2025 10:15")),
            call_message(2, {"crime_id": "3"}),
            call_message(3, b"[]"),
            call_message(4, b'{"crime_id": "4",}'),
            call_message(5, b"\xff\xfe not text"),
            call_message(6, b'"just a string"'),
            (call_message(7, b"")[:5] + (None,))]
    df = messages_df(spark, rows)
    decoded = {r.offset: r for r in calls.decode_calls(df).collect()}
    assert sorted(decoded) == [0, 1, 2]
    assert decoded[0].call_date_time == dt.datetime(2025, 9, 1, 10, 15)
    assert decoded[1].call_date_time is None and decoded[1].disposition == "ARR"
    assert decoded[2].disposition is None
    assert sorted(r.offset for r in calls.call_rejects(df).collect()) == [3, 4, 5, 6, 7]


def test_published_calls_decode_back(spark):
    rows = [call_message(i, call(str(i), d, kind=k))
            for i, (d, k) in enumerate([("ARR", "Théft "), (None, "x"), ("CAN", None)])]
    decoded = calls.decode_calls(messages_df(spark, rows), keep=())
    published = calls.encode_calls(decoded, "replay").select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), "key", "value")
    again = calls.decode_calls(published, keep=())
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, decoded.collect()), key=str)


def test_avro_frames_round_trip_and_reject(spark):
    rows = arrival_rows(spark, [(1700000000000, 0, 5, "RL005", "a", "red", 1, None, None),
                                (1700000000001, 1, -3, "BL100", "b", "blue", 2, 4, "a")])
    frames = arrivals.encode_arrivals(rows, keep=("partition", "offset"))
    good = {r.offset: r for r in arrivals.decode_arrivals(frames).collect()}
    assert good[0].status == "ok" and good[0].station_id == 5 and good[0].prev_station_id is None
    assert good[1].station_id == -3 and good[1].prev_direction == "a" and good[1].key_ts == 1700000000001
    key = bytes(frames.collect()[0].key)
    bad = spark.createDataFrame(
        [("t", 0, 0, key, b""), ("t", 0, 1, key, b"\x01\x00\x00\x00\x02\x00"),
         ("t", 0, 2, key, b"\x00\x00\x00\x00\x09\x00"), ("t", 0, 3, key, b"\x00\x00\x00\x00\x02\x0a"),
         ("t", 0, 4, key, bytes(frames.collect()[0].value) + b"\x00")],
        "topic string, partition int, offset bigint, key binary, value binary")
    got = {r.offset: r.status for r in arrivals.decode_arrivals(bad).collect()}
    assert got == {0: "bad_frame", 1: "bad_frame", 2: "unknown_schema", 3: "bad_body", 4: "bad_body"}


def test_refused_rows_are_not_encoded(spark):
    rows = arrival_rows(spark, [(1, 0, 5, None, "a", "red", 1, None, None)])
    assert arrivals.encode_arrivals(rows).count() == 0
    assert arrivals.refused_arrivals(rows).count() == 1


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_preceding_max_matches_running_max(spark, block):
    from tidewater.operators.relational import preceding_max

    values = [5, 3, 9, 1, 9, 2, 11, 4, 0, 12]
    rows = [(g, i, v) for g in ("p", "q") for i, v in enumerate(values if g == "p" else values[::-1])]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r.g, r.o): r.m for r in preceding_max(df, ["g"], "o", "v", "m", block=block).collect()}
    for g in ("p", "q"):
        seq = values if g == "p" else values[::-1]
        for i in range(len(seq)):
            assert got[(g, i)] == (max(seq[:i]) if i else None)


def test_message_key_holds_epoch_millis(spark):
    from tidewater.functions.columns import message_key

    df = spark.createDataFrame([(ts("2025-09-01 00:00:01.5"),)], "t timestamp")
    assert df.select(message_key("t").alias("k")).first().k.timestamp == 1756684801500


def test_avro_bytes_follow_the_binary_encoding(spark):
    # Worked by hand: ints and lengths are zigzag varints, unions carry a
    # branch index (0 null, 1 value) before the value.
    rows = arrival_rows(spark, [(1000, 0, 1, "RL001", "a", "red", 1, None, "b"),
                                (-1, 1, -2, "", "b", "blue", 0, 64, None)])
    frames = {r.offset: r for r in arrivals.encode_arrivals(rows, keep=("offset",)).collect()}
    assert bytes(frames[0].value).hex() == ("00" "00000002" "02" "0a" + "RL001".encode().hex() + "02" + "61"
                                            + "06" + "red".encode().hex() + "02" + "00" + "02" "02" + "62")
    assert bytes(frames[0].key).hex() == "00" "00000001" "d00f"
    assert bytes(frames[1].value).hex() == ("00" "00000002" "03" "00" "02" "62" "08" + "blue".encode().hex()
                                            + "00" + "02" "8001" + "00")
    assert bytes(frames[1].key).hex() == "00" "00000001" "01"


def test_only_one_json_object_is_a_call(spark):
    from tidewater.plans.calls import call_rejects, decode_calls

    # Made-up messages; the second half is deliberately broken.
    texts = ['{"crime_id":"a"}', ' {"crime_id":null} ', "{}", "{'crime_id':'x'}", '{"crime_id":"y"} junk', '{"a":1}{"b":2}',
             '{"crime_id": NaN}', '{"a":1},{"b":2}', "[]", "null", "", '{"crime_id":"z"', '{"a":"x"},{"_end":"1"}]', None]
    rows = [("t", 0, k, None, None if text is None else text.encode()) for k, text in enumerate(texts)]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    assert {r.offset for r in decode_calls(feed).collect()} == {0, 1, 2}
    assert {r.offset for r in call_rejects(feed).collect()} == set(range(3, len(texts)))
