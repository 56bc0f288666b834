"""Jobs with no exact SQL, checked against brute-force computations."""

import math
import os

import pandas as pd
import pytest

from tidewater.plans import calls
from tidewater.session import load


def kind(day):
    return "saturday" if day.dayofweek == 5 else "sunday" if day.dayofweek == 6 else "weekday"


def decoded_calls(spark, tables):
    return calls.decode_calls(load(spark, tables, "call_messages"), keep=("timestamp",)).toPandas()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_calls_within_five_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = decoded_calls(spark, tables).dropna(subset=["call_date_time", "crime_id"])
    exact = rows.groupby(rows["call_date_time"].dt.floor("h"))["crime_id"].nunique()
    got = calls.approx_hourly_distinct_calls(spark, tables).toPandas().set_index("window_start")["distinct_calls"]
    assert len(got) == len(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


def test_delay_quantiles_fall_in_their_rank_window(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = decoded_calls(spark, tables).dropna(subset=["call_date_time"])
    delay = (rows["timestamp"].dt.tz_localize(None) - rows["call_date_time"]).dt.total_seconds()
    rows = rows.assign(delay=delay, day=rows["call_date_time"].dt.date)
    got = calls.call_arrival_delay_quantiles(spark, tables).toPandas().set_index("call_date")
    for day, group in rows.groupby("day"):
        ordered = sorted(group["delay"])
        n = len(ordered)
        assert got.loc[day, "messages"] == n
        for q, col in ((0.5, "p50_delay_s"), (0.9, "p90_delay_s"), (0.99, "p99_delay_s")):
            lo = min(math.floor((q - 0.01) * n), math.ceil(q * n) - 1)
            hi = max(math.ceil((q + 0.01) * n), math.floor(q * n) + 1)
            ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - got.loc[day, col]) < 1e-6]
            assert any(max(1, lo) <= r <= min(n, hi) for r in ranks), (day, q)


def test_headways_match_sorted_differences(spark, data_root):
    from tidewater.plans import arrivals

    tables = os.path.join(data_root, "odd")
    stops = load(spark, tables, "transit_stops").toPandas()
    stops = stops.assign(line=["red" if r is True else "blue" if b is True else "green"
                               for r, b in zip(stops["red"], stops["blue"])])
    known = set(zip(stops["line"], stops["station_id"]))
    rows = load(spark, tables, "train_arrivals").toPandas()
    rows = rows[rows["line"].isin(["red", "blue", "green"])]
    rows = rows[[(a, b) in known for a, b in zip(rows["line"], rows["station_id"])]]
    rows = rows.assign(direction=["a" if d == "a" else "b" for d in rows["direction"]])
    rows = rows.sort_values(["key_ts", "topic", "partition", "offset"])
    rows = rows.drop_duplicates(["line", "station_id", "direction", "train_id", "key_ts"])
    rows["gap"] = rows.groupby(["line", "station_id", "direction"])["key_ts"].diff() / 1000.0
    rows["hour"] = pd.to_datetime(rows["key_ts"], unit="ms").dt.floor("h")
    want = rows.groupby(["line", "station_id", "direction", "hour"]).agg(
        arrivals=("key_ts", "size"), mean_gap_s=("gap", "mean"), max_gap_s=("gap", "max"))
    got = arrivals.platform_headways(spark, tables).toPandas().set_index(
        ["line", "station_id", "direction", "window_start"])
    assert len(got) == len(want)
    for key, row in want.iterrows():
        g = got.loc[key]
        assert g["arrivals"] == row["arrivals"]
        for col in ("mean_gap_s", "max_gap_s"):
            assert (pd.isna(g[col]) and pd.isna(row[col])) or abs(g[col] - row[col]) < 1e-6


def test_type_variants_group_spellings(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    names = decoded_calls(spark, tables)["original_crime_type_name"].dropna()
    per = names.groupby([names.str.strip(" ").str.lower(), names]).size()
    shared = {n for n, group in per.groupby(level=0) if len(group) > 1}
    want = {(n, v): c for (n, v), c in per.items() if n in shared}
    got = {(r.normalized_type, r.variant): r.calls for r in calls.call_type_variants(spark, tables).collect()}
    assert got == want
