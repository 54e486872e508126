"""Approximate profiles stay within their stated error against exact counts."""

import numpy as np
from pyspark.sql import functions as F

from churnkit.functions.quantiles import exact_quantiles
from churnkit.plans import profile_jobs
from churnkit.sources.tables import read_input


def test_daily_active_users_error(spark, mid_dir):
    logs = read_input(spark, mid_dir, "user_logs")
    exact = {r["day"]: r["n"] for r in logs.select(
        F.try_to_date(F.col("date").cast("string"), "yyyyMMdd").alias("day"), "msno")
        .where("day IS NOT NULL").groupBy("day").agg(F.count_distinct("msno").alias("n")).collect()}
    got = {r["day"]: r["active_users"] for r in profile_jobs.approx_daily_active_users(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_approx_quartiles_rank_error(spark, mid_dir):
    logs = read_input(spark, mid_dir, "user_logs")
    out = {r["column_name"]: r for r in profile_jobs.approx_log_describe(spark, mid_dir).collect()}
    vals = sorted(r[0] for r in logs.select("num_unq").where("num_unq IS NOT NULL").collect())
    n = len(vals)
    for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        q = out["num_unq"][key]
        lo = sum(1 for v in vals if v < q)
        hi = sum(1 for v in vals if v <= q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], accuracy=100).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_exact_quantiles_on_large_column_match_numpy(spark):
    df = spark.range(0, 20000).select(((F.col("id") * 7919) % 10007 / 3.0).alias("x"))
    got = {r["p"]: r["value"] for r in
           exact_quantiles(df, ["x"], [0.1, 0.5, 0.9], accuracy=1000).collect()}
    xs = np.array([r[0] for r in df.collect()])
    for p, v in got.items():
        assert abs(v - np.quantile(xs, p)) < 1e-9


def test_exact_quantiles_where_one_value_fills_the_column(spark):
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 10 > 0, 5.0).otherwise(F.col("id") / 7.0).alias("x"),
        F.lit(None).cast("double").alias("none"))
    found = exact_quantiles(df, ["x", "none"], [0.01, 0.25, 0.5, 0.99], accuracy=1000)
    got = {(r["column_name"], r["p"]): r["value"] for r in found.collect()}
    xs = np.array([r[0] for r in df.select("x").collect()])
    for p in (0.01, 0.25, 0.5, 0.99):
        assert abs(got["x", p] - np.quantile(xs, p)) < 1e-9
        assert got["none", p] is None
    # The repeated value reaches the ordered window as one row.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate", plan.index("Window"))
