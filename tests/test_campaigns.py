"""Campaign lists, cancellations and monthly members on small made-up inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnkit.functions.ranking import numbered
from churnkit.operators import campaigns, retention
from churnkit.operators.cancellations import cancellation_outcomes
from churnkit.operators.listening import rejected_rows
from churnkit.plans import campaign_jobs, cohort_jobs
from churnkit.sources.tables import read_input
from tests.compare import assert_same, duck


def test_rows_are_numbered_in_order(spark):
    # Many ties, NULLs and repeated rows over several tasks.
    rows = [(random.Random(i).choice([None, 0.5, 1.0, 2.5]), f"u{i % 400}") for i in range(1000)]
    df = spark.createDataFrame(rows, "v double, msno string").repartition(7)
    got = numbered(df, "n", F.desc_nulls_last("v"), F.asc("msno")).orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 1001))
    assert [(r["v"], r["msno"]) for r in got] == sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert numbered(df.limit(0), "n", F.asc("v")).count() == 0


@pytest.mark.parametrize("users", [0, 1, 7, 10, 123])
def test_capture_equals_sql(spark, small_dir, users):
    chance = random.Random(users)
    # Made-up scores, many of them equal.
    scores = spark.createDataFrame([(f"u{i}", int(chance.random() < 0.2), chance.choice([0.1, 0.3, 0.7]))
                                    for i in range(users)], "msno string, is_churn int, probability double")
    con = duck(small_dir)
    con.register("scores", scores.toPandas())
    assert assert_same(campaigns.churn_capture(scores), con, campaigns.CHURN_CAPTURE_SQL) == min(users, 10)
    means = [r["mean_probability"] for r in campaigns.churn_capture(scores).orderBy("tenth").collect()]
    assert means == sorted(means, reverse=True)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_revenue_at_risk_equals_sql(spark, request, which):
    base = request.getfixturevalue(which)
    # Made-up probabilities, some equal, and a user without any billing.
    scores = read_input(spark, base, "submission").select(
        "msno", (F.pmod(F.xxhash64("msno"), F.lit(5)) / 4).alias("churn_probability"))
    scores = scores.union(spark.createDataFrame([("nobody", 0.5)], scores.schema))
    con = duck(base)
    con.register("scores", scores.toPandas())
    assert_same(campaigns.revenue_at_risk(scores, read_input(spark, base, "transactions")), con,
                campaigns.REVENUE_AT_RISK_SQL)


def test_latest_subscriptions_set_the_price(spark):
    events = [("a", 20170101, 30, 500, 0), ("a", 20170201, 60, 200, 0), ("a", 20170201, 0, 900, None),
              ("a", 20170301, 30, 700, 1), ("a", 20170230, 30, 800, 0), ("b", 20170101, 30, 100, 0),
              ("b", 20170102, 30, None, 0), ("c", 20170101, 7, 0, 0)]
    tx = spark.createDataFrame(events, "msno string, transaction_date int, payment_plan_days int, "
                                       "actual_amount_paid int, is_cancel int")
    prices = {r["msno"]: r["monthly_price"] for r in campaigns.monthly_prices(tx).collect()}
    assert prices == {"a": 100.0, "b": None, "c": 0.0}


def test_cancellations_are_followed(spark):
    # Made-up billing events: date, expiry, cancellation, plan.
    events = [("back", 20170101, 20170131, 0, 30), ("back", 20170110, 20170111, 1, 30),
              ("back", 20170112, 20170111, 0, 7), ("back", 20170210, 20170310, 0, 90),
              ("late", 20170101, 20170102, 1, None), ("late", 20170202, 20170302, None, 30),
              ("gone", 20170101, 20170102, 1, 30), ("open", 20170301, 20170302, 1, 30)]
    tx = spark.createDataFrame([e for e in events for _ in range(2)],
                               "msno string, transaction_date int, membership_expire_date int, is_cancel int, payment_plan_days int")
    got = {r["msno"]: (r["return_date"], r["gap_days"], r["outcome"], r["old_plan_days"], r["new_plan_days"])
           for r in cancellation_outcomes(tx).collect()}
    assert got == {"back": (dt.date(2017, 2, 10), 30, "renewed", 30, 90),
                   "late": (dt.date(2017, 2, 2), 31, "returned", None, 30),
                   "gone": (None, None, "left", None, None), "open": (None, None, "open", None, None)}


def test_monthly_members_add_up(spark, mid_dir):
    spells = cohort_jobs.membership_spells(spark, mid_dir)
    months = retention.member_movements(spells).orderBy("month").collect()
    assert len(months) == 27 and months[-1]["closing_members"] > 0
    assert all(a["closing_members"] == b["opening_members"] for a, b in zip(months, months[1:]))
    kept = retention.retention(spells).groupBy(F.expr("add_months(cohort_month, months_since)").alias("month")).agg(
        F.sum("members").alias("members"))
    kept = {r["month"]: r["members"] for r in kept.collect()}
    assert all(kept.get(m["month"], 0) == m["closing_members"] for m in months)


def test_rejected_log_rows_have_a_reason(spark):
    # Made-up log rows.
    logs = spark.createDataFrame([("a", 20170230, 5.0), ("a", 20170201, None), ("a", 20170201, 86400.0), ("a", 20170201, -3.0)],
                                 "msno string, date int, total_secs double")
    rows = rejected_rows(older=logs, newer=logs.limit(0)).collect()
    assert sorted((r["table_name"], r["reason"]) for r in rows) == [
        ("older", "bad_date"), ("older", "impossible_seconds"), ("older", "no_seconds")]


def test_campaign_reaches_most_churners_first(spark, mid_dir):
    tenths = campaign_jobs.churn_capture_by_tenth(spark, mid_dir).orderBy("tenth").collect()
    assert tenths[4]["captured_share"] > 0.5 and tenths[-1]["captured_share"] == 1
    listed = campaign_jobs.revenue_at_risk(spark, mid_dir)
    assert listed.count() == read_input(spark, mid_dir, "submission").count()
