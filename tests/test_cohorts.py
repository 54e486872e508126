"""Spells, shuffled features and month-ahead scoring on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from churnkit.functions.quantiles import grouped_medians
from churnkit.operators.spells import membership_spells
from churnkit.plans import cohort_jobs

TX = "msno string, transaction_date int, membership_expire_date int, is_cancel int"


def _spells(spark, events):
    rows = membership_spells(spark.createDataFrame([("a", *e) for e in events], TX)).orderBy("spell_no").collect()
    return [(r["start_date"], r["end_date"], r["gap_days"]) for r in rows]


def test_spells_break_after_thirty_days(spark):
    day = dt.date
    # Made-up billing events of one user.
    first = (20170215, 20170315, 0)
    assert _spells(spark, [first, first, (20170414, 20170514, 0)]) == [(day(2017, 2, 15), day(2017, 5, 14), None)]
    assert _spells(spark, [first, (20170415, 20170515, 0)]) == [
        (day(2017, 2, 15), day(2017, 3, 15), 31), (day(2017, 4, 15), day(2017, 5, 15), None)]


def test_cancellations_without_a_membership_are_ignored(spark):
    day = dt.date
    # The first has nothing to end; the last two come more than thirty days after the expiry.
    events = [(20170101, 20170102, 1), (20170115, 20170215, 0), (20170120, 20170121, 1),
              (20170301, 20170801, 1), (20170302, 20170901, 1), (20170303, 20170403, 0)]
    assert _spells(spark, events) == [(day(2017, 1, 15), day(2017, 1, 21), 41), (day(2017, 3, 3), day(2017, 4, 3), None)]


def test_grouped_medians(spark):
    # Nine in ten values are equal, and one group is large enough to be sketched.
    rows = spark.range(60_000).select(
        (F.col("id") % 3).alias("g"), F.when(F.col("id") % 10 > 0, 1.0).otherwise(F.col("id") * 1.5).alias("v"))
    rows = rows.union(spark.range(40_001).select(F.lit(7), F.col("id") * 0.1))
    expected = rows.toPandas().groupby("g")["v"].median().to_dict()
    assert {r["g"]: r["median"] for r in grouped_medians(rows, ["g"], "v", accuracy=1000).collect()} == expected


def test_grouped_medians_of_odd_values(spark):
    groups = {"negative": [-3.5, -2.0, -2.0, -0.001, 7.0], "even": [-1.0, 1e9], "zeros": [0.0, -0.0, 0.0, 1e-9],
              "missing": [None, 4.0, None], "empty": [None], "endless": [1.0, float("inf"), float("nan")]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    assert {r["g"]: r["median"] for r in grouped_medians(rows, ["g"], "v").collect()} == {
        "negative": -2.0, "even": (1e9 - 1) / 2, "zeros": 0.0, "missing": 4.0, "endless": float("inf")}


def test_grouped_medians_sort_no_raw_rows(spark):
    rows = spark.range(100).selectExpr("id % 3 AS g", "CAST(id AS DOUBLE) AS v")
    plan = grouped_medians(rows, ["g"], "v")._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_one_training_label_gives_its_rate(spark):
    later = spark.createDataFrame([("a", 1), ("b", 0)], "msno string, is_churn int")
    for label in (0, 1):
        train = spark.createDataFrame([("c", label)], "msno string, is_churn int")
        assert {r["probability"] for r in cohort_jobs.score_next(train, later).collect()} == {float(label)}


def test_next_month_is_scored_whole(spark, mid_dir):
    scored = cohort_jobs.next_month_evaluation(spark, mid_dir)
    assert scored.count() == scored.where("probability between 0 and 1").select("msno").distinct().count() > 100
