"""Membership spells: when users joined, left and came back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.operators.labelling import GRACE_DAYS, dated_events

NO_EXPIRY = dt.date(1970, 1, 1)     # written by the billing system when an event has no expiry


def membership_spells(transactions: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """``msno, spell_no, start_date, end_date, gap_days`` for every spell of every user.

    A subscription more than ``grace_days`` after the expiry then in force starts a new
    spell.  A day's cancellations come after its subscriptions and set the earliest of
    their expiries; a cancellation without a membership to end is ignored.  ``gap_days``
    counts from a spell's end to the next start and is NULL for the last spell.  Events
    without two valid dates are left out, and repeated events change nothing.

    Events are first reduced to one row per user and day, so the windows over a user's
    history are bounded by the calendar however many events an account has.
    """
    cancels = F.col("cancel_flag") == 1
    days = (dated_events(transactions).where(F.col("edate") != F.lit(NO_EXPIRY))
            .groupBy("msno", "tdate").agg(F.min(F.when(cancels, F.col("edate"))).alias("cancelled_to"),
                                          F.max(F.when(~cancels, F.col("edate"))).alias("paid_to")))
    user = Window.partitionBy("msno").orderBy("tdate")
    days = days.select("msno", "tdate", F.coalesce("cancelled_to", "paid_to").alias("expiry"),
                       F.col("paid_to").isNotNull().alias("subscribes"))
    # Once a cancellation comes too late, so do all that follow it up to the next subscription.
    days = days.withColumn("run", F.count_if("subscribes").over(user))
    late = ~F.col("subscribes") & (F.datediff("tdate", F.lag("expiry").over(user)) > grace_days)
    ignored = F.max("late").over(Window.partitionBy("msno", "run").orderBy("tdate"))
    days = days.withColumn("late", late).where("run > 0").withColumn("ignored", ignored).where("not ignored")
    lapsed = F.datediff("tdate", F.lag("expiry").over(user)) > grace_days
    days = days.withColumn("starts", F.col("subscribes") & F.coalesce(lapsed, F.lit(True)))
    days = days.withColumn("spell_no", F.count_if("starts").over(user).cast("int"))
    spells = days.groupBy("msno", "spell_no").agg(
        F.min("tdate").alias("start_date"), F.max_by("expiry", "tdate").alias("end_date"))
    following = F.lead("start_date").over(Window.partitionBy("msno").orderBy("spell_no"))
    return spells.withColumn("gap_days", F.datediff(following, "end_date"))


# The same rules walked day by day: each step carries the spell and the expiry in force.
MEMBERSHIP_SPELLS_SQL = f"""
WITH RECURSIVE days AS (
  SELECT msno, td, min(ed) FILTER (WHERE cancels) AS cancelled_to, max(ed) FILTER (WHERE NOT cancels) AS paid_to,
         row_number() OVER (PARTITION BY msno ORDER BY td) AS k
  FROM (SELECT msno, {sq.try_ymd('transaction_date')} AS td, {sq.try_ymd('membership_expire_date')} AS ed,
               coalesce(is_cancel = 1, false) AS cancels FROM transactions) e
  WHERE td IS NOT NULL AND ed <> DATE '1970-01-01' GROUP BY msno, td),
walk AS (
  SELECT msno, 0 AS k, 0 AS spell_no, CAST(NULL AS DATE) AS expiry, CAST(NULL AS DATE) AS td
  FROM days WHERE k = 1
  UNION ALL
  SELECT d.msno, w.k + 1,
         CASE WHEN paid_to IS NOT NULL AND (w.expiry IS NULL OR d.td - w.expiry > 30)
              THEN w.spell_no + 1 ELSE w.spell_no END,
         CASE WHEN paid_to IS NULL AND (w.expiry IS NULL OR d.td - w.expiry > 30)
              THEN w.expiry ELSE coalesce(cancelled_to, paid_to) END,
         d.td
  FROM walk w JOIN days d ON d.msno IS NOT DISTINCT FROM w.msno AND d.k = w.k + 1),
spells AS (
  SELECT msno, spell_no, min(td) AS start_date, arg_max(expiry, k) AS end_date
  FROM walk WHERE spell_no > 0 GROUP BY msno, spell_no)
SELECT msno, spell_no, start_date, end_date,
       CAST(lead(start_date) OVER (PARTITION BY msno ORDER BY spell_no) - end_date AS INTEGER) AS gap_days
FROM spells
"""
