"""The occupancy fold against a sequential model, and the hourly board
history against the board recomputed from the messages before each hour.
Generated rows are made up for the tests."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import occupancy as occ
from tidewater.plans import board
from tidewater.session import load

STATIONS = [1, 2, 3]
KNOWN = {("red", 1), ("red", 2), ("blue", 1)}

message = st.tuples(
    st.integers(0, 6),                      # key_ts, with ties
    st.sampled_from(STATIONS + [9]),        # station, 9 unknown
    st.sampled_from(["T1", "T2", "T3"]),
    st.sampled_from(["a", "b", "A", None]),
    st.sampled_from(["red", "blue", "Red"]),
    st.integers(0, 2),
    st.one_of(st.none(), st.sampled_from(STATIONS + [9])),
    st.one_of(st.none(), st.sampled_from(["a", "b"])),
)


def sequential(messages):
    """Apply the messages one by one in (key_ts, topic, partition, offset) order."""
    state = {}
    ordered = sorted(enumerate(messages), key=lambda m: (m[1][0], "t", 0, m[0]))
    for _, (key_ts, station, train, direction, line, status, prev, prev_dir) in ordered:
        if line not in ("red", "blue", "green"):
            continue
        if prev is not None and prev_dir is not None and (line, prev) in KNOWN:
            state[(line, prev, "a" if prev_dir == "a" else "b")] = (None, None)
        if (line, station) in KNOWN:
            state[(line, station, "a" if direction == "a" else "b")] = (train, status)
    return state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=12))
def test_fold_matches_sequential_model(spark, messages):
    rows = [("t", 0, i, *m) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key_ts bigint, station_id int, "
                                     "train_id string, direction string, line string, train_status int, "
                                     "prev_station_id int, prev_direction string").repartition(3)
    known = spark.createDataFrame(sorted(KNOWN), "line string, station_id int")
    got = {(r.line, r.station_id, r.direction): (r.train_id, r.train_status)
           for r in occ.occupancy(df, known).collect()}
    assert got == sequential(messages)


def test_history_matches_board_of_earlier_messages(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    stops, arrivals, entries, weather = (load(spark, tables, t) for t in
                                         ("transit_stops", "train_arrivals", "turnstile_entries", "weather_readings"))
    history = board.board_history(stops, arrivals, entries, weather)
    cols = ["line", "station_id", "station_name", "train_a", "train_b", "entries", "temperature", "weather"]
    for hour in ["2025-09-01 01:00:00", "2025-09-12 07:00:00", "2025-10-01 00:00:00"]:
        cutoff = F.unix_millis(F.to_timestamp(F.lit(hour)))
        before = [df.filter(F.col("key_ts") < cutoff) for df in (arrivals, entries, weather)]
        want = board.board_from(stops, *before).select(*cols)
        got = history.filter(F.col("snapshot_at") == F.to_timestamp(F.lit(hour))).select(*cols)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(-50, 50)), min_size=1, max_size=40),
       st.integers(1, 5))
def test_scans_match_sequential_scans(spark, rows, block):
    from tidewater.operators.relational import preceding_max, previous_in_order

    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, o long, v long")
    got_max = {r.o: r.m for r in preceding_max(df, ["g"], "o", "v", "m", block=block).collect()}
    got_prev = {r.o: r.prev for r in previous_in_order(df, ["g"], ["o"], "v", F.floor(F.col("o") / block),
                                                        "prev").collect()}
    for g in ("p", "q"):
        seen = [(o, v) for group, o, v in data if group == g]
        for i, (o, v) in enumerate(seen):
            assert got_max[o] == (max(w for _, w in seen[:i]) if i else None)
            assert got_prev[o] == (seen[i - 1][1] if i else None)
