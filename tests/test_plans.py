"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from churnkit.operators import billing, cohorts, features, listening, lookup, usage
from churnkit.ml.design import one_hot_long
from churnkit.sources.tables import load_inputs, read_input


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_usage_scan_is_pruned_and_filtered(spark, small_dir):
    plan = plan_of(usage.usage_rollup(load_inputs(spark, small_dir).user_logs))
    assert "LessThan(total_secs,86400.0)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "date" not in scan.split("ReadSchema")[1]


def test_feature_joins_reuse_aggregate_partitioning(spark, small_dir, no_broadcast):
    t = load_inputs(spark, small_dir)
    plan = plan_of(features.user_features(t.churn_labels, t.members, t.user_logs, t.transactions))
    # labels, members, logs, user-month billing, per-user billing: one exchange each.
    assert plan.count("Exchange hashpartitioning") == 5
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_keeps_k_rows_per_task(spark, small_dir):
    t = load_inputs(spark, small_dir)
    assert "TakeOrderedAndProject" in plan_of(usage.top_listening_days(t.user_logs))
    feats = features.user_features(t.churn_labels, t.members, t.user_logs, t.transactions)
    assert "TakeOrderedAndProject" in plan_of(lookup.sample_rows(feats, 10, 3))


def test_listening_history_sends_rows_once(spark, small_dir):
    logs = [read_input(spark, small_dir, name) for name in ("user_logs", "user_logs_history")]
    assert plan_of(listening.daily_history(*logs)).count("Exchange hashpartitioning") == 1


def test_days_of_a_month_meet_the_cohort_in_one_row(spark, small_dir, no_broadcast):
    labels = read_input(spark, small_dir, "churn_labels").selectExpr("msno", "DATE '2017-03-10' AS expiry_date", "is_churn")
    trend = cohorts.listening_trend(labels, read_input(spark, small_dir, "user_logs"))
    above_join = [line for line in plan_of(trend).splitlines() if "Exchange hashpartitioning(msno" in line]
    assert len(above_join) == 3 and not any(", day#" in line for line in above_join)


def test_billing_rollup_sends_months_not_partial_modes(spark, small_dir):
    monthly = billing.monthly_billing(load_inputs(spark, small_dir).transactions)
    steps = [line for line in plan_of(billing.billing_rollup(monthly)).splitlines() if "Aggregate" in line or "Exchange" in line]
    assert "partial_mode" in steps[1] and "Exchange" in steps[2]


def test_channel_indicators_compute_their_users_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    users = spark.range(20, numPartitions=1).selectExpr("CAST(id AS STRING) AS msno", "CAST(id % 2 AS INT) AS registered_via")
    assert one_hot_long(users.mapInPandas(count, users.schema)).count() == 40
    assert seen.value == 20
