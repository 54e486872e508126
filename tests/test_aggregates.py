"""Hand-sized cases for the custom aggregates and per-row measures."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnkit.functions.aggregates import mode_of, signed_abs_max
from churnkit.functions.dates import parse_yyyymmdd, tenure_months
from churnkit.operators.billing import billing_rollup, monthly_billing
from churnkit.operators.usage import log_day_metrics, usage_rollup

TX = ("msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
      "actual_amount_paid int, is_auto_renew int, transaction_date int, membership_expire_date int, "
      "is_cancel int")
LOGS = ("msno string, date int, num_25 int, num_50 int, num_75 int, num_985 int, num_100 int, "
        "num_unq int, total_secs double")


def test_mode_smallest_wins_tie(spark):
    df = spark.createDataFrame([(1, v) for v in (30, 7, 30, 7)] + [(1, None)], "k int, v int")
    assert df.groupBy("k").agg(mode_of("v")).first()[1] == 7


def test_abs_max_keeps_sign(spark):
    df = spark.createDataFrame([(1, v) for v in (10, -50, 30)], "k int, v int")
    assert df.groupBy("k").agg(signed_abs_max("v")).first()[1] == -50


def test_abs_max_tie_earlier_date_then_positive(spark):
    rows = [(1, -50, 1), (1, 50, 2)]
    df = spark.createDataFrame(rows, "k int, v int, d int")
    out = df.groupBy("k").agg(signed_abs_max("v", F.negative("d"))).first()[1]
    assert out == -50
    df = spark.createDataFrame([(1, -50, 2), (1, 50, 1)], "k int, v int, d int")
    assert df.groupBy("k").agg(signed_abs_max("v", F.negative("d"))).first()[1] == 50
    df = spark.createDataFrame([(1, -50, 1), (1, 50, 1)], "k int, v int, d int")
    assert df.groupBy("k").agg(signed_abs_max("v", F.negative("d"))).first()[1] == 50


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=12))
def test_mode_matches_brute_force(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "k int, v int").repartition(3)
    counts = {v: values.count(v) for v in set(values)}
    best = min(counts, key=lambda v: (-counts[v], v))
    assert df.groupBy("k").agg(mode_of("v")).first()[1] == best


def _tx(msno, date, days, diff=0, price=100):
    # Made-up billing events for the test.
    return (msno, 41, days, price, price - diff, 1, date, date + 100, 0)


def test_mode_of_modes_two_levels(spark):
    rows = [_tx("u", 20170105, 7), _tx("u", 20170110, 7), _tx("u", 20170115, 7),
            _tx("u", 20170205, 30), _tx("u", 20170305, 30)]
    tx = spark.createDataFrame(rows, TX)
    out = billing_rollup(monthly_billing(tx)).first()
    assert out["payment_plan_days_mode"] == 30
    assert out["payment_plan_days_sum"] == 67
    assert out["trans_count"] == 3


def test_monthly_gap_tie_earliest_month(spark):
    rows = [_tx("u", 20170105, 30, diff=-20), _tx("u", 20170205, 30, diff=20)]
    out = billing_rollup(monthly_billing(spark.createDataFrame(rows, TX))).first()
    assert out["plan_actual_diff_abs_max"] == -20


def test_invalid_transaction_date_fails(spark):
    tx = spark.createDataFrame([_tx("u", 20170230, 30)], TX)
    with pytest.raises(Exception):
        monthly_billing(tx).collect()


def _log(secs, counts=(1, 0, 0, 0, 3), msno="u"):
    # Made-up listening rows for the test.
    return (msno, 20170301, *counts, 1, secs)


def test_day_boundary(spark):
    logs = spark.createDataFrame([_log(86399.75), _log(86400.0), _log(-5.0), _log(None)], LOGS)
    flags = [r["valid_day"] for r in log_day_metrics(logs).collect()]
    assert flags == [True, False, True, False]
    assert usage_rollup(logs).first()["num_log_entries"] == 2


def test_silent_day_and_ratio_means(spark):
    logs = spark.createDataFrame([_log(10.0, (0, 0, 0, 0, 0)), _log(10.0, (1, 0, 0, 0, 3))], LOGS)
    out = usage_rollup(logs).first()
    assert out["num_songs_mean"] == 2
    assert out["full_pct_mean"] == 0.75
    assert out["num_log_entries"] == 2
    logs = spark.createDataFrame([_log(1.0, (1, 0, 0, 0, 0)), _log(1.0, (0, 0, 0, 0, 9))], LOGS)
    assert usage_rollup(logs).first()["short_pct_mean"] == 0.5


def test_tenure(spark):
    df = spark.createDataFrame([(v,) for v in (20170430, 20170331, 20160430, 20170510, None)], "d int")
    got = [r[0] for r in df.select(tenure_months(parse_yyyymmdd("d"), dt.date(2017, 4, 30))).collect()]
    assert got == [0.0, 1.0, 12.17, -0.33, None]


def test_bad_date_strict_and_lenient(spark):
    df = spark.createDataFrame([(20170230,)], "d int")
    assert df.select(parse_yyyymmdd("d", strict=False)).first()[0] is None
    with pytest.raises(Exception):
        df.select(parse_yyyymmdd("d", strict=True)).collect()
