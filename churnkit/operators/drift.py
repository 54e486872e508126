"""How usage and billing measures move from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.aggregates import exact_mean
from churnkit.functions.quantiles import grouped_medians
from churnkit.operators.billing import MONTHLY_BILLING_SQL
from churnkit.operators.cohorts import dated_billing, monthly_usage_partials
from churnkit.operators.usage import USAGE_ROLLUP_SQL, usage_from_partials
from churnkit.schemas import MONTHLY_BILLING, USAGE_BLOCK
from churnkit.session import checkpointed

REFERENCE_MONTH = dt.date(2017, 3, 1)
BILLING_MEASURES = MONTHLY_BILLING[2:]


def _long(rows: DataFrame, month: str, measures: list[str]) -> DataFrame:
    """One row for each user-month and measure."""
    return rows.select(F.col(month).alias("activity_month"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])).alias("m")
    ).select("activity_month", "m.*")


def feature_drift(users: DataFrame, listening: DataFrame, transactions: DataFrame,
                  reference: dt.date = REFERENCE_MONTH) -> DataFrame:
    """Mean and median of every monthly measure over ``users``, beside those of ``reference``.

    A user counts in the months with activity only.  Rows without a calendar date are left out.
    """
    chosen = users.select("msno").distinct()
    keys = ("msno", "activity_month")
    usage = usage_from_partials(monthly_usage_partials(listening), keys).join(chosen, "msno", "left_semi")
    billing = dated_billing(transactions).join(chosen, "msno", "left_semi")
    values = _long(checkpointed(usage), "activity_month", USAGE_BLOCK).unionByName(
        _long(checkpointed(billing), "transaction_month", BILLING_MEASURES))
    group = ["activity_month", "measure"]
    means = values.groupBy(*group).agg(F.count("value").alias("users"), exact_mean("value", scale="decimal(38,12)").alias("mean"))
    months = means.join(grouped_medians(values, group, "value"), group, "left")
    # One row for each month and measure.
    by_measure = Window.partitionBy("measure")
    in_reference = lambda c: F.max(F.when(F.col("activity_month") == F.lit(reference), F.col(c))).over(by_measure)
    return months.select(*group, "users", "mean", "median",
                         in_reference("mean").alias("march_mean"), in_reference("median").alias("march_median"))


# Months are put in front of the ids, so that the per-user rollup gives one row for each month.
_DATED = f"SELECT *, {sq.try_ymd('date')} AS day FROM (SELECT * FROM user_logs UNION ALL SELECT * FROM user_logs_history) a"

FEATURE_DRIFT_SQL = f"""
WITH usage AS (
  WITH user_logs AS (SELECT * REPLACE (strftime(day, '%Y-%m-01') || msno AS msno) FROM ({_DATED}) d WHERE day IS NOT NULL)
  SELECT * FROM ({USAGE_ROLLUP_SQL}) u),
billing AS (
  WITH transactions AS (SELECT * FROM transactions WHERE {sq.try_ymd('transaction_date')} IS NOT NULL)
  SELECT * FROM ({MONTHLY_BILLING_SQL}) m),
long AS (
  {" UNION ALL ".join(f"SELECT CAST(left(msno, 10) AS DATE) AS activity_month, substr(msno, 11) AS msno, '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM usage" for m in USAGE_BLOCK)}
  UNION ALL
  {" UNION ALL ".join(f"SELECT transaction_month, msno, '{m}', CAST({m} AS DOUBLE) FROM billing" for m in BILLING_MEASURES)}),
stats AS (SELECT activity_month, measure, count(v) AS users, avg(v) AS mean, median(v) AS median
          FROM long WHERE msno IN (SELECT msno FROM churn_labels WHERE msno IS NOT NULL) GROUP BY ALL)
SELECT s.*, r.mean AS march_mean, r.median AS march_median
FROM stats s LEFT JOIN (SELECT * FROM stats WHERE activity_month = DATE '2017-03-01') r USING (measure)
"""
