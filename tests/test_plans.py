"""Physical plans: filters and columns reach the Parquet scan, lookups are
broadcast, batch jobs run no Python, and each message is parsed once."""

import os

import pytest

from tidewater.plans import arrivals, board, calls, orders


def plan_of(df, capsys):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_extract_pushes_filters_and_prunes_columns(spark, tables, capsys):
    plan = plan_of(orders.sales_weekly_extract(spark, tables), capsys)
    assert "PushedFilters: [IsNotNull(dt), IsNotNull(country), GreaterThanOrEqual(dt" in plan
    assert "EqualTo(country,US)" in plan
    assert "ReadSchema: struct<order_id:bigint,dt:timestamp,country:string>" in plan


def test_call_count_parses_once_and_broadcasts_codes(spark, tables, capsys):
    plan = plan_of(calls.hourly_call_counts(spark, tables), capsys)
    assert plan.count("from_json(") == 1
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize("job", [calls.hourly_call_counts, calls.late_call_drops, arrivals.train_occupancy,
                                 arrivals.redelivered_messages,
                                 board.status_board, board.status_board_hourly_history])
def test_batch_jobs_run_no_python(spark, tables, capsys, job):
    plan = plan_of(job(spark, tables), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_occupancy_combines_before_the_shuffle(spark, tables, capsys):
    plan = plan_of(arrivals.train_occupancy(spark, tables), capsys)
    assert "partial_max_by" in plan
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan


def test_redeliveries_read_and_move_each_feed_once(spark, tables, capsys):
    plan = plan_of(arrivals.redelivered_messages(spark, tables), capsys)
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan
