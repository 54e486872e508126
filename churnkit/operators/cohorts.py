"""Expiry cohorts with what was known about their users beforehand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.dates import month_start, parse_yyyymmdd, to_yyyymmdd, valid_yyyymmdd
from churnkit.functions.plays import num_songs
from churnkit.operators.billing import BILLING_ROLLUP_SQL, billing_rollup, monthly_billing
from churnkit.operators.labelling import CHURN_LABEL_DERIVATION_SQL, MARCH_2017, monthly_churn_labels
from churnkit.operators.members import MEMBER_BLOCK_SQL, member_block
from churnkit.operators.usage import (
    USAGE_ROLLUP_SQL, merge_partials, plausible_days, usage_from_partials, usage_partials, with_play_measures,
)
from churnkit.schemas import FEATURE_COLUMNS
from churnkit.session import checkpointed

FEBRUARY, MARCH = dt.date(2017, 2, 1), dt.date(2017, 3, 1)
COHORT_COLUMNS = ["cohort_month", *FEATURE_COLUMNS]


def monthly_usage_partials(listening: DataFrame) -> DataFrame:
    """Usage sums per user and calendar month; rows without a calendar date are left out."""
    dated = plausible_days(listening).withColumn(
        "activity_month", month_start(parse_yyyymmdd("date", strict=False))).where("activity_month is not null")
    return usage_partials(with_play_measures(dated), ["msno", "activity_month"])


def dated_billing(transactions: DataFrame) -> DataFrame:
    """Monthly billing rows of the events that have a calendar date."""
    return monthly_billing(transactions.where(valid_yyyymmdd("transaction_date")))


def cohort_training_set(transactions: DataFrame, members: DataFrame, listening: DataFrame,
                        first: dt.date = FEBRUARY, last: dt.date = MARCH) -> DataFrame:
    """One row for every user of every monthly expiry cohort from ``first`` to ``last``.

    The label is derived from billing, and the features see only activity before the
    cohort's month.  Logs and events are read once for all cohorts: they are reduced to
    user-months first, and only those of cohort users are counted, for every cohort that
    they precede.
    """
    labels = checkpointed(monthly_churn_labels(transactions, first, last).select("cohort_month", "msno", "is_churn"))
    limit, keys = to_yyyymmdd(last), ("cohort_month", "msno")

    def known_to(rows: DataFrame, month: str) -> DataFrame:
        return rows.join(labels.select(*keys), "msno").where(F.col("cohort_month") > F.col(month))

    usage = known_to(monthly_usage_partials(listening.where(F.col("date") < limit)), "activity_month")
    billing = known_to(dated_billing(transactions.where(F.col("transaction_date") < limit)), "transaction_month")
    return (member_block(labels, members, F.date_sub("cohort_month", 1))
            .join(usage_from_partials(merge_partials(usage, list(keys)), keys), list(keys), "left")
            .join(billing_rollup(billing, keys), list(keys), "left").select(*COHORT_COLUMNS))


def listening_trend(labels: DataFrame, listening: DataFrame, start: dt.date = MARCH_2017[0],
                    end: dt.date = MARCH_2017[1], days: int = 30) -> DataFrame:
    """Listening in the last ``days`` before expiry, and in as many days before those.

    ``labels`` (``msno, expiry_date, is_churn``) holds expiries from ``start`` to ``end``,
    which lets the scan skip all other days.  Logs are summed per user and day, and a user's
    days of a month travel as one row to meet the cohort.  Users without any listening stay, with zeros.
    """
    since, until = to_yyyymmdd(start - dt.timedelta(2 * days)), to_yyyymmdd(end - dt.timedelta(1))
    daily = (plausible_days(listening.where(F.col("date").between(since, until)))
             .withColumn("day", parse_yyyymmdd("date", strict=False)).where("day is not null")
             .select("msno", "day", month_start("day").alias("month"), num_songs().alias("songs"), "total_secs")
             .repartition("msno", "month").groupBy("msno", "month", "day")
             .agg(F.sum("songs").alias("songs"), F.sum(F.col("total_secs").cast("decimal(38,9)")).alias("secs")))
    monthly = daily.groupBy("msno", "month").agg(F.collect_list(F.struct("day", "songs", "secs")).alias("days"))
    ahead = F.datediff("expiry_date", "day")
    joined = (labels.select("msno", "expiry_date", "is_churn").join(monthly, "msno", "left")
              .select("msno", "expiry_date", "is_churn", F.inline_outer("days")))
    spans = {"recent": ahead.between(1, days), "earlier": ahead.between(days + 1, 2 * days)}
    total = lambda span, c, kind: F.coalesce(F.sum(F.when(span, F.col(c))).cast(kind), F.lit(0).cast(kind))
    trend = joined.groupBy("msno", "expiry_date", "is_churn").agg(
        *[F.count_if(span).alias(f"{name}_days") for name, span in spans.items()],
        *[total(span, "songs", "long").alias(f"{name}_songs") for name, span in spans.items()],
        *[total(span, "secs", "double").alias(f"{name}_secs") for name, span in spans.items()])
    return trend.withColumn("songs_ratio", F.try_divide(
        F.col("recent_songs").cast("double"), F.col("earlier_songs").cast("double")))


_LISTENING = "(SELECT * FROM user_logs UNION ALL SELECT * FROM user_logs_history)"


def _cohort_sql(start: str, end: str, before: str) -> str:
    """One month's cohort, with features from the rows dated before ``start``."""
    labels = CHURN_LABEL_DERIVATION_SQL.replace("2017-03-31", end).replace("2017-03-01", start)
    number = start.replace("-", "")
    return f"""
SELECT DATE '{start}' AS cohort_month, {", ".join(FEATURE_COLUMNS)} FROM (
  WITH churn_labels AS (SELECT msno, is_churn FROM ({labels}) d)
  SELECT * FROM (
    WITH user_logs AS (SELECT * FROM {_LISTENING} l WHERE date < {number} AND {sq.try_ymd('date')} IS NOT NULL),
    transactions AS (SELECT * FROM transactions
                     WHERE transaction_date < {number} AND {sq.try_ymd('transaction_date')} IS NOT NULL)
    SELECT * FROM ({MEMBER_BLOCK_SQL.replace("2017-04-30", before)}) mb
    LEFT JOIN ({USAGE_ROLLUP_SQL}) u USING (msno) LEFT JOIN ({BILLING_ROLLUP_SQL}) b USING (msno)) f) c
"""


COHORT_TRAINING_SET_SQL = (_cohort_sql("2017-02-01", "2017-02-28", "2017-01-31") + " UNION ALL "
                           + _cohort_sql("2017-03-01", "2017-03-31", "2017-02-28"))

_SPANS = {"recent": "day BETWEEN expiry_date - 30 AND expiry_date - 1",
          "earlier": "day BETWEEN expiry_date - 60 AND expiry_date - 31"}

LISTENING_TREND_SQL = f"""
SELECT *, CAST(recent_songs AS DOUBLE) / NULLIF(earlier_songs, 0) AS songs_ratio FROM (
  SELECT c.msno, expiry_date, is_churn,
         {", ".join(f"count(DISTINCT day) FILTER (WHERE {s}) AS {n}_days" for n, s in _SPANS.items())},
         {", ".join(f"CAST(coalesce(sum(CAST(num_25 AS BIGINT) + num_50 + num_75 + num_985 + num_100) FILTER (WHERE {s}), 0) AS BIGINT) AS {n}_songs" for n, s in _SPANS.items())},
         {", ".join(f"coalesce(sum(total_secs) FILTER (WHERE {s}), 0.0) AS {n}_secs" for n, s in _SPANS.items())}
  FROM ({CHURN_LABEL_DERIVATION_SQL}) c
  LEFT JOIN (SELECT *, {sq.try_ymd('date')} AS day FROM {_LISTENING} a WHERE total_secs < 86400) l ON l.msno = c.msno
  GROUP BY c.msno, expiry_date, is_churn) t
"""
