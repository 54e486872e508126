"""Profiling, lookup and sampling jobs over the feature table and raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.operators import features, lookup, profiling
from churnkit.plans.feature_jobs import complete_feature_table, feature_table
from churnkit.schemas import FEATURE_COLUMNS, NON_NUMERIC_FEATURES
from churnkit.session import checkpointed
from churnkit.sources.tables import load_inputs, read_input

NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in NON_NUMERIC_FEATURES]
LOG_MEASURES = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.column_profile(feature_table(spark, base_dir))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = checkpointed(feature_table(spark, base_dir).select(*NUMERIC_FEATURES))
    return profiling.describe(feats, NUMERIC_FEATURES)


def percent_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.percent_null(feature_table(spark, base_dir))


def complete_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.complete_share(feature_table(spark, base_dir))


def churn_by_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn shares of all labelled users and of those without kept log rows."""
    feats = feature_table(spark, base_dir)
    groups = feats.select(
        "is_churn", F.explode(F.when(F.col("num_log_entries").isNull(), F.array(F.lit("all"), F.lit("no_logs")))
                              .otherwise(F.array(F.lit("all")))).alias("user_group"))
    counts = groups.groupBy("user_group", "is_churn").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy("user_group"))
    return counts.select("user_group", "is_churn", "users", (F.col("users") / total).alias("share"))


def null_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_patterns(feature_table(spark, base_dir))


def null_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_correlation(feature_table(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.correlation_matrix(feature_table(spark, base_dir), NUMERIC_FEATURES)


def finite_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.finite_check(complete_feature_table(spark, base_dir), NUMERIC_FEATURES)


def listening_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    secs = profiling.plausible_seconds(read_input(spark, base_dir, "user_logs"))
    return profiling.histogram(secs, "total_secs")


def listening_density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    secs = profiling.plausible_seconds(read_input(spark, base_dir, "user_logs"))
    return profiling.density_curve(secs, "total_secs")


def price_paid_joint_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.joint_counts(read_input(spark, base_dir, "transactions"),
                                  "plan_list_price", "actual_amount_paid")


def top_common_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most common ages among labelled users with a recorded age."""
    labels = read_input(spark, base_dir, "churn_labels").select("msno")
    ages = labels.join(read_input(spark, base_dir, "members").select("msno", "bd"), "msno")
    return profiling.top_values(ages, "bd", 5)


def value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_inputs(spark, base_dir)
    parts = [profiling.value_shares(t.transactions, "transactions", c)
             for c in ("payment_method_id", "is_auto_renew", "is_cancel")]
    parts += [profiling.value_shares(t.churn_labels, "churn_labels", "is_churn"),
              profiling.value_shares(t.submission, "submission", "is_churn")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_levels(read_input(spark, base_dir, "members"),
                                     ["city", "bd", "gender", "registered_via"])


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_inputs(spark, base_dir)
    return profiling.row_counts({"members": t.members, "transactions": t.transactions,
                                 "user_logs": t.user_logs, "churn_labels": t.churn_labels,
                                 "submission": t.submission})


def approx_log_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_describe(read_input(spark, base_dir, "user_logs"), LOG_MEASURES)


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.daily_active_users(read_input(spark, base_dir, "user_logs"))


def user_history_lookup(spark: SparkSession, base_dir: str, msno: str | None = None) -> DataFrame:
    """Every billing event of one user (default: the user with the most events)."""
    transactions = read_input(spark, base_dir, "transactions")
    return lookup.user_history(transactions, lookup.busiest_user(transactions) if msno is None else msno)


def user_first_transactions(spark: SparkSession, base_dir: str, msno: str | None = None) -> DataFrame:
    transactions = read_input(spark, base_dir, "transactions")
    return lookup.user_first_transactions(transactions, lookup.busiest_user(transactions) if msno is None else msno)


def msno_pattern_search(spark: SparkSession, base_dir: str, pattern: str = "[+/]{2}") -> DataFrame:
    return lookup.pattern_search(read_input(spark, base_dir, "members"), pattern)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    users = lookup.preview(read_input(spark, base_dir, "churn_labels"))
    return lookup.preview(_features_of(spark, base_dir, users))


def sample_users(spark: SparkSession, base_dir: str, n: int = 10, seed: int = 12) -> DataFrame:
    users = lookup.sample_rows(read_input(spark, base_dir, "churn_labels"), n, seed)
    return lookup.sample_rows(_features_of(spark, base_dir, users), n, seed)


def _features_of(spark: SparkSession, base_dir: str, users: DataFrame) -> DataFrame:
    """Feature rows of a few users; their ids reach the scans of all inputs as filters."""
    ids = [r["msno"] for r in users.select("msno").collect()]
    t = load_inputs(spark, base_dir)
    return features.user_features(*[df.where(F.col("msno").isin(ids)) for df in
                                    (t.churn_labels, t.members, t.user_logs, t.transactions)])
