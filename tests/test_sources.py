"""Readers, writers and the incremental mark.  Files and rows here are
made up for the tests."""

import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from tidewater.plans.orders import weekly_extract
from tidewater.schemas import DISPOSITION_CODE_SCHEMA, STOP_SCHEMA
from tidewater.sinks.tables import replace_table, staging_database
from tidewater.sources.tables import (MarkStore, ingest_increment, read_csv, read_json_array, read_jdbc_increment,
                                      rows_after)


def scratch():
    return tempfile.mkdtemp(prefix="tidewater-test-")


def test_json_array_file_keeps_numeric_looking_codes(spark):
    path = os.path.join(scratch(), "codes.json")
    with open(path, "w") as fh:
        json.dump([{"disposition_code": "47", "description": "Gone"},
                   {"disposition_code": "HLD ", "description": "Held"}], fh, indent=2)
    rows = read_json_array(spark, path, DISPOSITION_CODE_SCHEMA).collect()
    assert [(r.disposition_code, r.description) for r in rows] == [("47", "Gone"), ("HLD ", "Held")]


def test_csv_with_quotes_and_flags(spark):
    path = os.path.join(scratch(), "stops.csv")
    with open(path, "w") as fh:
        fh.write("stop_id,direction_id,stop_name,station_name,station_descriptive_name,station_id,order,"
                 "red,blue,green\n")
        fh.write('30001,E,"Clark/Lake (Inner Loop, East)",Clark/Lake,"Clark/Lake (Loop)",40380,7,TRUE,FALSE,\n')
    row = read_csv(spark, path, STOP_SCHEMA).collect()[0]
    assert row.stop_name == "Clark/Lake (Inner Loop, East)"
    assert (row.red, row.blue, row.green) == (True, False, None)


def test_increment_returns_only_rows_above_the_mark(spark):
    marks = MarkStore(spark, os.path.join(scratch(), "marks"))
    written = []
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "stop_id int, name string")
    mark = ingest_increment(first, "stop_id", marks.load("stops"), written.append, marks, "stops")
    assert mark == 3 and marks.load("stops") == 3
    # Row 2 changes and rows 0 and 4 appear: only 4 lies above the mark.
    second = spark.createDataFrame([(0, "z"), (1, "a"), (2, "B"), (3, "c"), (4, "d")], "stop_id int, name string")
    mark = ingest_increment(second, "stop_id", marks.load("stops"), written.append, marks, "stops")
    assert [r.stop_id for r in written[1].collect()] == [4]
    assert mark == 4 and marks.load("stops") == 4
    assert rows_after(second, "stop_id", 4).count() == 0


def test_staging_table_holds_only_the_latest_run(spark):
    database = "tidewater_test_staging"
    staging_database(spark, database, os.path.join(scratch(), "warehouse"))
    rows = spark.createDataFrame(
        [(1, "2024-03-03 10:00:00", "US"), (2, "2024-03-07 10:00:00", "US"), (3, "2024-03-07 10:00:00", "US")],
        "order_id bigint, dt string, country string").withColumn("dt", F.to_timestamp("dt"))
    name = f"{database}.stg_sales_orders"
    replace_table(weekly_extract(rows, "2024-03-06", "US"), name)
    replace_table(weekly_extract(rows, "2024-03-10", "US"), name)
    assert sorted(r.order_id for r in spark.table(name).collect()) == [1, 2, 3]
    replace_table(weekly_extract(rows, "2024-03-14", "US"), name)
    assert sorted(r.order_id for r in spark.table(name).collect()) == [2, 3]


def test_partitioned_staging_holds_the_latest_week_even_when_it_is_empty(spark):
    database = "tidewater_test_partitioned"
    staging_database(spark, database, scratch())
    name = f"{database}.orders"
    rows = spark.createDataFrame([(1, "US", "US"), (2, "", ""), (3, "it's", "it's")],
                                 "order_id bigint, country string, part string")
    for week in (rows, rows.limit(0), rows.where("order_id = 2")):
        replace_table(week, name, partition_by=["part"])
        staged = spark.table(name).select("order_id", "country").collect()
        assert sorted(map(tuple, staged)) == sorted(map(tuple, week.select("order_id", "country").collect()))


class JdbcReads:
    """Stands in for a session: answers the two kinds of JDBC read from a list of rows and notes their options."""

    def __init__(self, spark, rows):
        self.spark, self.rows, self.reads = spark, rows, []

    @property
    def read(self):
        self.reads.append({})
        return self

    def format(self, name):
        assert name == "jdbc"
        return self

    def option(self, key, value):
        return self.options(**{key: value})

    def options(self, **more):
        self.reads[-1].update(more)
        return self

    def load(self):
        asked = self.reads[-1]
        if "query" in asked:
            mark = re.fullmatch(r"SELECT MIN\(stop_id\) AS low, MAX\(stop_id\) AS high FROM stops(?: WHERE stop_id > (\d+))?", asked["query"])[1]
            new = [key for key, _ in self.rows if mark is None or key > int(mark)]
            return self.spark.createDataFrame([(min(new, default=None), max(new, default=None))], "low int, high int")
        low, high = re.fullmatch(r"\(SELECT \* FROM stops WHERE stop_id BETWEEN (\d+) AND (\d+)\) increment", asked["dbtable"]).groups()
        return self.spark.createDataFrame([r for r in self.rows if int(low) <= r[0] <= int(high)], "stop_id int, name string")


def test_jdbc_increments_follow_each_other(spark):
    table, got = [], []
    database, marks = JdbcReads(spark, table), MarkStore(spark, os.path.join(scratch(), "marks"))
    for new in ([], [(30001, "a"), (30009, "b")], [(30010, "c")], []):
        table += new
        rows = read_jdbc_increment(database, "jdbc:any", "stops", "stop_id", marks.load("stops"), properties={"user": "reader"})
        assert rows.columns == ["stop_id", "name"]
        ingest_increment(rows, "stop_id", marks.load("stops"), lambda df: got.append(sorted(map(tuple, df.collect()))), marks, "stops")
    assert got == [[], [(30001, "a"), (30009, "b")], [(30010, "c")], []]
    ranges = [(r["lowerBound"], r["upperBound"]) for r in database.reads if "partitionColumn" in r]
    assert ranges == [("30001", "30009")] and all(r["user"] == "reader" for r in database.reads)
