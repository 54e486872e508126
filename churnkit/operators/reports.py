"""Small reports over the feature table: churn by auto-renewal and by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.aggregates import exact_mean
from churnkit.operators.features import COMPLETE_CASE_FEATURES_SQL


def churn_by_auto_renew(complete: DataFrame) -> DataFrame:
    """Users, churners, churn rate and mean listening time per auto-renew mode."""
    return complete.groupBy("is_auto_renew_mode").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.col("is_churn").cast("long")).alias("churners"),
        (F.sum("is_churn") / F.count(F.lit(1))).alias("churn_rate"),
        exact_mean("total_secs_mean").alias("mean_total_secs"),
    )


def churn_rate_by_channel(complete: DataFrame) -> DataFrame:
    """Users, churners and churn rate per registration channel."""
    return complete.groupBy("registered_via").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.col("is_churn").cast("long")).alias("churners"),
        (F.sum("is_churn") / F.count(F.lit(1))).alias("churn_rate"),
    )


CHURN_BY_AUTO_RENEW_SQL = f"""
SELECT is_auto_renew_mode, count(*) AS users, CAST(sum(is_churn) AS BIGINT) AS churners,
       CAST(sum(is_churn) AS DOUBLE) / count(*) AS churn_rate,
       {sq.exact_mean('total_secs_mean')} AS mean_total_secs
FROM ({COMPLETE_CASE_FEATURES_SQL}) c GROUP BY is_auto_renew_mode
"""

CHURN_RATE_BY_CHANNEL_SQL = f"""
SELECT registered_via, count(*) AS users, CAST(sum(is_churn) AS BIGINT) AS churners,
       CAST(sum(is_churn) AS DOUBLE) / count(*) AS churn_rate
FROM ({COMPLETE_CASE_FEATURES_SQL}) c GROUP BY registered_via
"""
