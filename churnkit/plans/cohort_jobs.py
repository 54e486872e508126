"""Jobs over expiry cohorts and the whole listening and billing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.ml import evaluation, models
from churnkit.operators import cancellations, cohorts, drift, labelling, listening, retention, spells
from churnkit.operators.features import complete_cases
from churnkit.plans.feature_jobs import saved
from churnkit.session import checkpointed
from churnkit.sources.tables import read_input, read_listening

def membership_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """When every user joined, left and came back, from the whole billing history."""
    return spells.membership_spells(read_input(spark, base_dir, "transactions"))


def member_movements_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members at the start of every month, those who joined, came back or left, and at its end."""
    return retention.member_movements(membership_spells(spark, base_dir))


def retention_by_start_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of each month's new users who are members one, two and more months later."""
    return retention.retention(membership_spells(spark, base_dir))


def cancellation_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every cancellation, and of the plan that the user had."""
    return cancellations.cancellation_outcomes(read_input(spark, base_dir, "transactions"))


def daily_listening_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge both log tables into one row per user and day, and save the history.

    Rows that can't be used are saved with their reasons as ``listening_history_rejects``.
    """
    logs = {name: read_input(spark, base_dir, name) for name in ("user_logs", "user_logs_history")}
    saved(spark, "listening_history_rejects", base_dir, listening.rejected_rows(**logs))
    history = listening.daily_history(*logs.values())
    # Side by side, the rows of a user take little space.
    return saved(spark, "listening_history", base_dir, history.sortWithinPartitions("msno", "day"))


def cohort_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and save the training table of the February and March 2017 cohorts."""
    return saved(spark, "cohort_training_set", base_dir, cohorts.cohort_training_set(
        read_input(spark, base_dir, "transactions"), read_input(spark, base_dir, "members"),
        read_listening(spark, base_dir)))


def usage_trend_before_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listening before expiry of the March 2017 cohort.

    Saves churn rates with and without falling use as the table ``churn_by_listening_trend``.
    """
    labels = labelling.churn_labels_from_billing(read_input(spark, base_dir, "transactions"))
    trend = saved(spark, "usage_trend_before_expiry", base_dir,
                  cohorts.listening_trend(labels, read_listening(spark, base_dir)))
    saved(spark, "churn_by_listening_trend", base_dir, churn_by_trend(trend))
    return trend


def churn_by_trend(trend: DataFrame) -> DataFrame:
    """Churn rate of users whose listening fell, didn't fall, and (NULL) can't be compared."""
    return trend.groupBy((F.col("songs_ratio") < 1).alias("falling")).agg(
        F.count("*").alias("users"), F.avg("is_churn").alias("churn_rate"))


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly measures of the labelled users beside those of March 2017."""
    return drift.feature_drift(read_input(spark, base_dir, "churn_labels"), read_listening(spark, base_dir),
                               read_input(spark, base_dir, "transactions"))


def next_month_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the chosen model on the February cohort, score March, and save the March loss as ``next_month_metrics``."""
    users = checkpointed(complete_cases(cohort_training_set(spark, base_dir)))
    month = lambda m: users.where(F.col("cohort_month") == F.lit(m)).drop("cohort_month")
    scored = saved(spark, "next_month_scores", base_dir, score_next(month(cohorts.FEBRUARY), month(cohorts.MARCH)))
    saved(spark, "next_month_metrics", base_dir, evaluation.loss_report(scored))
    return scored


def score_next(train: DataFrame, later: DataFrame) -> DataFrame:
    """``msno, is_churn, probability`` of ``later`` by the chosen model fitted on ``train``.

    Training rows that all have one label, or none at all, say nothing about differences
    between users: everyone then gets their churn rate (0 without any rows).
    """
    rate = train.agg(F.avg("is_churn")).first()[0] or 0.0
    scored = (models.fit_categorical_boosting(train).score(later) if 0 < rate < 1
              else later.withColumn("probability", F.lit(float(rate))))
    return scored.select("msno", "is_churn", "probability")
