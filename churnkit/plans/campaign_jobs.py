"""Jobs that turn churn scores into work for a retention campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import campaigns
from churnkit.plans import model_jobs
from churnkit.plans.feature_jobs import saved
from churnkit.sources.tables import read_input


def churn_capture_by_tenth(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the hold-out's churners a campaign of each size reaches."""
    return campaigns.churn_capture(model_jobs.holdout_evaluation(spark, base_dir))


def revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the users to score by the monthly revenue at risk, and save the list."""
    scores = model_jobs.submission_scoring(spark, base_dir).withColumnRenamed("is_churn", "churn_probability")
    return saved(spark, "revenue_at_risk", base_dir,
                 campaigns.revenue_at_risk(scores, read_input(spark, base_dir, "transactions")))
