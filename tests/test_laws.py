"""Laws the jobs obey on the feed tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.plans import arrivals, calls, orders, stations
from tidewater.session import load
from tidewater.sinks.tables import replace_table, staging_database


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def positions(df):
    return sorted(map(tuple, df.select("topic", "partition", "offset").collect()))


def test_decoded_and_rejected_messages_make_up_the_feed(spark, tables):
    decoded = positions(calls.decode_call_messages(spark, tables))
    rejected = positions(calls.call_decode_rejects(spark, tables))
    feed = positions(load(spark, tables, "call_messages"))
    assert not set(decoded) & set(rejected)
    assert sorted(decoded + rejected) == feed


def test_merged_feed_counts_per_kind_equal_the_tables(spark, tables):
    kinds = {r.kind: r["count"] for r in arrivals.merged_transit_feed(spark, tables).groupBy("kind").count().collect()}
    assert kinds == {"arrival": load(spark, tables, "train_arrivals").count(),
                     "turnstile": load(spark, tables, "turnstile_entries").count(),
                     "weather": load(spark, tables, "weather_readings").count()}


def test_each_country_equals_its_own_extract(spark, tables):
    everything = orders.weekly_extract_all_countries(spark, tables)
    for country in ["US", " US ", "us"]:
        mine = everything.filter((F.col("country") == country) & (F.col("extract") == "sales"))
        alone = orders.sales_weekly_extract(spark, tables, country=country)
        assert sorted(map(tuple, mine.select("order_id", "dt").collect())) == sorted(map(tuple, alone.collect()))


def test_hops_are_symmetric_and_obey_the_triangle_inequality(spark, tables):
    hops = {(r.from_station_id, r.to_station_id): r.hops for r in stations.station_hop_distances(spark, tables).collect()}
    assert all(hops[(b, a)] == d for (a, b), d in hops.items())
    nodes = {a for a, _ in hops}
    adjacent = [(a, b) for (a, b), d in hops.items() if d == 1]
    for a, b in adjacent:
        for c in nodes - {a, b}:
            if (a, c) in hops:
                assert abs(hops[(b, c)] - hops[(a, c)]) <= 1


def test_merging_an_increment_twice_changes_nothing(spark, tables):
    stops = load(spark, tables, "transit_stops")
    stored = stations.station_dimension_from(stops.filter(F.col("stop_id") < 30200), keep_stop_id=True)
    increment = stations.station_records(stops.filter(F.col("stop_id") >= 30200))
    once = stations.merge_stations(stored, increment)
    twice = stations.merge_stations(once, increment)
    cols = ["line", "station_id", "station_name", "order", "stop_id"]
    assert sorted(map(tuple, once.select(*cols).collect()), key=str) == \
        sorted(map(tuple, twice.select(*cols).collect()), key=str)
    whole = stations.station_dimension_from(stops, keep_stop_id=True)
    assert sorted(map(tuple, once.select(*cols).collect()), key=str) == \
        sorted(map(tuple, whole.select(*cols).collect()), key=str)


def test_ingest_from_a_mark_returns_the_rest(spark, tables):
    full = stations.incremental_stop_ingest(spark, tables)
    after = stations.incremental_stop_ingest(spark, tables, after=30150)
    assert sorted(r.stop_id for r in after.collect()) == sorted(r.stop_id for r in full.collect() if r.stop_id > 30150)
    rows, mark = stations.stop_increment(load(spark, tables, "transit_stops"), 30150)
    top = mark.first().mark
    again, same = stations.stop_increment(load(spark, tables, "transit_stops"), top)
    assert again.count() == 0 and same.first().mark == top


def test_replacing_with_the_same_run_leaves_the_same_table(spark, tables):
    database = "tidewater_law_staging"
    staging_database(spark, database, tempfile.mkdtemp(prefix="tidewater-test-"))
    extract = orders.sales_weekly_extract(spark, tables)
    replace_table(extract, f"{database}.sales")
    first = sorted(map(tuple, spark.table(f"{database}.sales").collect()))
    replace_table(extract, f"{database}.sales")
    assert sorted(map(tuple, spark.table(f"{database}.sales").collect())) == first
