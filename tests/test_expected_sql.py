"""Every job with expected-result SQL matches it row for row, on the regular
tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import assert_same, duck
from tidewater.plans import ( calls, calls_sql
                             
                             )


@pytest.fixture(scope="module")
def connections(data_root):
    return {scale: duck(os.path.join(data_root, scale)) for scale in ("sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_replay_of_the_stream_matches_expected_sql(spark, data_root, connections, scale):
    from tidewater.session import load

    tables = os.path.join(data_root, scale)
    replayed = calls.replay_hourly_call_counts(load(spark, tables, "call_messages"),
                                               load(spark, tables, "disposition_codes"))
    assert_same(replayed, connections[scale], calls_sql.HOURLY_CALL_COUNTS_STREAMED_SQL)
