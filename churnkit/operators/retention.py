"""Members month by month: who joined, came back, left and stayed.

Both reports start from membership spells and count only their first and last months.
Members of a month are then the sum of all changes up to it, so no spell is repeated for
every month that it lasts, and what is summed up is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import month_start
from churnkit.operators.spells import MEMBERSHIP_SPELLS_SQL

FIRST_MONTH, LAST_MONTH = dt.date(2015, 1, 1), dt.date(2017, 3, 1)
COUNTS = ["joined", "returned", "left_members"]


def monthly_changes(spells: DataFrame) -> DataFrame:
    """``cohort_month, month, joined, returned, left_members``, where anything changed.

    ``cohort_month`` is the month in which a user's first spell starts.  A spell is left on
    its end date, or on its first day if a cancellation set an earlier end.
    """
    first = F.min("start_date").over(Window.partitionBy("msno"))
    count = lambda c: c.cast("long")
    no = F.lit(False)
    starts = F.struct(month_start("start_date").alias("month"), count(F.col("spell_no") == 1).alias("joined"),
                      count(F.col("spell_no") > 1).alias("returned"), count(no).alias("left_members"))
    leaves = F.struct(month_start(F.greatest("start_date", "end_date")).alias("month"), count(no).alias("joined"),
                      count(no).alias("returned"), count(~no).alias("left_members"))
    return (spells.select(month_start(first).alias("cohort_month"), F.explode(F.array(starts, leaves)).alias("c"))
            .select("cohort_month", "c.*").groupBy("cohort_month", "month").agg(*[F.sum(c).alias(c) for c in COUNTS]))


def _staying() -> Column:
    return F.col("joined") + F.col("returned") - F.col("left_members")


def member_movements(spells: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Opening members, those who joined, returned and left, and closing members of every month.

    Months from ``first`` to ``last`` without members have rows of zeros.
    """
    months = spells.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"),
        *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    # One row per calendar month from here on.
    monthly = (monthly_changes(spells).drop("cohort_month").unionByName(months)
               .groupBy("month").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    closing = F.sum(_staying()).over(Window.orderBy("month"))
    return (monthly.withColumn("closing_members", closing)
            .where(F.col("month").between(F.lit(first), F.lit(last)))
            .select("month", (F.col("closing_members") - _staying()).alias("opening_members"), *COUNTS, "closing_members"))


def retention(spells: DataFrame, last: dt.date = LAST_MONTH) -> DataFrame:
    """The share of each month's new users who are members one, two and more months later.

    Users who left and came back count again.  Rows go up to the month ``last``, those
    without members included.
    """
    changes = monthly_changes(spells).where(F.col("month") <= F.lit(last)).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "joined", _staying().alias("change"))
    months = F.months_between(F.lit(last), "cohort_month").cast("int")
    cohorts = changes.groupBy("cohort_month").agg(F.sum("joined").alias("cohort_users")).select(
        "cohort_month", "cohort_users", F.explode(F.sequence(F.lit(0), months)).alias("months_since"))
    members = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return (cohorts.join(changes.drop("joined"), ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_users", members.alias("members"))
            .withColumn("share", F.col("members") / F.col("cohort_users")))


# Both statements count the spells that cover each month's end one by one.
_MONTHLY_SPELLS = f"""
s AS (SELECT *, greatest(start_date, end_date) AS leaving,
             CAST(date_trunc('month', min(start_date) OVER (PARTITION BY msno)) AS DATE) AS cohort_month
      FROM ({MEMBERSHIP_SPELLS_SQL}) x),
m AS (SELECT CAST(month AS DATE) AS month, CAST(month + INTERVAL 1 MONTH AS DATE) AS following
      FROM generate_series(DATE '{{first}}', DATE '2017-03-01', INTERVAL 1 MONTH) g(month))
"""

MEMBER_MOVEMENTS_SQL = f"""
WITH {_MONTHLY_SPELLS.format(first='2015-01-01')}
SELECT month, count(*) FILTER (WHERE start_date < month AND leaving >= month) AS opening_members,
  count(*) FILTER (WHERE start_date >= month AND start_date < following AND spell_no = 1) AS joined,
  count(*) FILTER (WHERE start_date >= month AND start_date < following AND spell_no > 1) AS returned,
  count(*) FILTER (WHERE leaving >= month AND leaving < following) AS left_members,
  count(*) FILTER (WHERE start_date < following AND leaving >= following) AS closing_members
FROM m LEFT JOIN s ON true GROUP BY month
"""

RETENTION_SQL = f"""
WITH {_MONTHLY_SPELLS.format(first='1990-01-01')},
u AS (SELECT cohort_month, count(DISTINCT msno) AS cohort_users FROM s GROUP BY cohort_month)
SELECT u.cohort_month, CAST(date_diff('month', u.cohort_month, month) AS INTEGER) AS months_since, cohort_users,
  count(DISTINCT s.msno) FILTER (WHERE start_date < following AND leaving >= following) AS members,
  members / cohort_users AS share
FROM u JOIN m ON month >= u.cohort_month JOIN s ON s.cohort_month = u.cohort_month
GROUP BY u.cohort_month, month, cohort_users
"""
