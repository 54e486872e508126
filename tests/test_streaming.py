"""Streaming rollups equal their batch counterparts, with late rows and a restart."""

import os

from churnkit.operators.billing import monthly_billing
from churnkit.operators.usage import usage_rollup
from churnkit.sources.tables import read_input
from churnkit.streaming import rollups
from tests.compare import rows_of


def _land_in_pieces(spark, df, landing, pieces=4):
    """Write a table as several files arriving one after another (latest-dated first)."""
    ordered = df.orderBy(df.columns[1], ascending=False).repartition(pieces)
    for i, part in enumerate(ordered.randomSplit([1.0] * pieces, seed=7)):
        part.write.mode("overwrite").parquet(os.path.join(landing, f"arrival_{i}"))
    return [os.path.join(landing, f"arrival_{i}") for i in range(pieces)]


def _assert_equal(a, b):
    assert rows_of(a.toPandas()) == rows_of(b.toPandas())


def test_usage_stream_with_restart(spark, small_dir, scratch):
    logs = read_input(spark, small_dir, "user_logs")
    parts = _land_in_pieces(spark, logs, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    # First run sees two arrivals, then stops; the restart sees the rest.
    for i, p in enumerate(parts[:2]):
        os.symlink(p, os.path.join(landing, f"a{i}"))
    rollups.usage_rollup_stream(spark, landing + "/*", out, ck, files_per_batch=1).awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        os.symlink(p, os.path.join(landing, f"a{i}"))
    rollups.usage_rollup_stream(spark, landing + "/*", out, ck, files_per_batch=1).awaitTermination()
    # A further restart with nothing new changes nothing.
    rollups.usage_rollup_stream(spark, landing + "/*", out, ck).awaitTermination()
    _assert_equal(rollups.usage_rollup_result(spark, out), usage_rollup(logs))


def test_billing_stream_out_of_order(spark, small_dir, scratch):
    tx = read_input(spark, small_dir, "transactions")
    parts = _land_in_pieces(spark, tx, os.path.join(scratch, "parts"), pieces=3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, p in enumerate(parts):
        os.symlink(p, os.path.join(landing, f"a{i}"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    rollups.monthly_billing_stream(spark, landing + "/*", out, ck, files_per_batch=1).awaitTermination()
    _assert_equal(rollups.monthly_billing_result(spark, out), monthly_billing(tx))


def test_daily_listening_stream_matches_sql(spark, small_dir, scratch):
    from churnkit.streaming.rollups import DAILY_LISTENING_SQL
    from tests.compare import assert_same, duck
    logs = read_input(spark, small_dir, "user_logs")
    parts = _land_in_pieces(spark, logs, os.path.join(scratch, "parts"), pieces=3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    os.symlink(parts[0], os.path.join(landing, "a0"))
    rollups.daily_listening_stream(spark, landing + "/*", out, ck, files_per_batch=1).awaitTermination()
    for i, p in enumerate(parts[1:], start=1):
        os.symlink(p, os.path.join(landing, f"a{i}"))
    rollups.daily_listening_stream(spark, landing + "/*", out, ck, files_per_batch=1).awaitTermination()
    assert_same(rollups.daily_listening_result(spark, out), duck(small_dir), DAILY_LISTENING_SQL)
