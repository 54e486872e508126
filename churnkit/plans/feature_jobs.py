"""Jobs of the feature build and the reports over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import billing, features, members, reports, usage
from churnkit.session import run_path, runs_root
from churnkit.sources.storage import newest_run
from churnkit.sources.tables import load_inputs, read_input, read_saved, write_table


def saved(spark: SparkSession, name: str, base_dir: str, df: DataFrame) -> DataFrame:
    """Save ``df`` as the newest table ``name`` of the inputs in ``base_dir``, and read it back.

    Results of earlier runs, and of other inputs, stay readable.
    """
    path = run_path(spark, name, base_dir)
    write_table(df, path)
    return read_saved(spark, path)


def newest_saved(spark: SparkSession, name: str, base_dir: str) -> DataFrame | None:
    """The last table that :func:`saved` wrote for these inputs, if any."""
    path = newest_run(spark, runs_root(spark, name, base_dir))
    return read_saved(spark, path) if path else None


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the 32-column feature table and save it, replacing any earlier one."""
    return saved(spark, "user_features", base_dir, feature_table(spark, base_dir))


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table as a lazy plan (not saved), input to the profiles."""
    return features.user_features(*[read_input(spark, base_dir, name) for name in
                                    ("churn_labels", "members", "user_logs", "transactions")])


def complete_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.complete_cases(feature_table(spark, base_dir))


def complete_case_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep complete feature rows and save them for modelling."""
    return saved(spark, "complete_case_features", base_dir, complete_feature_table(spark, base_dir))


def member_block(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = read_input(spark, base_dir, "churn_labels")
    return members.member_block(labels.select("msno", "is_churn"), read_input(spark, base_dir, "members"))


def usage_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.usage_rollup(read_input(spark, base_dir, "user_logs"))


def log_day_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.log_day_metrics(read_input(spark, base_dir, "user_logs"))


def heavy_listening_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.heavy_listening_days(read_input(spark, base_dir, "user_logs"))


def top_listening_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.top_listening_days(read_input(spark, base_dir, "user_logs"))


def monthly_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.monthly_billing(read_input(spark, base_dir, "transactions"))


def billing_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.billing_rollup(billing.monthly_billing(read_input(spark, base_dir, "transactions")))


def monthly_billing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.monthly_billing_summary(read_input(spark, base_dir, "transactions"))


def churn_by_auto_renew(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.churn_by_auto_renew(complete_feature_table(spark, base_dir))


def churn_rate_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.churn_rate_by_channel(complete_feature_table(spark, base_dir))


def submission_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_inputs(spark, base_dir)
    return features.submission_features(t.submission, t.members, t.user_logs, t.transactions)


def features_as_of_cutoff(spark: SparkSession, base_dir: str,
                          cutoff: dt.date = dt.date(2017, 2, 28)) -> DataFrame:
    t = load_inputs(spark, base_dir)
    return features.features_as_of(t.churn_labels, t.members, t.user_logs, t.transactions, cutoff)
