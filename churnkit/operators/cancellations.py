"""What became of every cancellation: renewed, returned later, or left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.dates import parse_yyyymmdd
from churnkit.operators.labelling import GRACE_DAYS
from churnkit.operators.spells import NO_EXPIRY


def cancellation_outcomes(transactions: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per user and day with a cancellation, and what followed it.

    ``expiry_date`` is the earliest expiry that the day's cancellations set.  The user is back
    on ``return_date``, with the first later subscription that goes beyond it: 'renewed' within
    ``grace_days`` of the expiry, else 'returned'.  Users who aren't back have 'left', or are
    'open' while the history ends before their days of grace do.  ``old_plan_days`` and
    ``new_plan_days`` are the longest plans bought last before, and on the return.  Events
    without two valid dates are left out, and repeated events change nothing.

    Events are first reduced to one row per user, day and expiry, so the joins on a
    user's days are bounded by the calendar however many events an account has.
    """
    cancels = F.coalesce(F.col("is_cancel") == 1, F.lit(False))
    events = (transactions.select("msno", parse_yyyymmdd("transaction_date", strict=False).alias("day"),
                                  parse_yyyymmdd("membership_expire_date", strict=False).alias("expiry"),
                                  cancels.alias("cancels"), "payment_plan_days")
              .where(F.col("day").isNotNull() & (F.col("expiry") != F.lit(NO_EXPIRY)))
              .groupBy("msno", "day", "expiry", "cancels").agg(F.max("payment_plan_days").alias("plan")))
    days = events.groupBy("msno", "day").agg(
        F.min(F.when(F.col("cancels"), F.col("expiry"))).alias("expiry_date"),
        F.max(F.when(~F.col("cancels"), F.col("expiry"))).alias("paid_to"),
        F.max(F.when(~F.col("cancels"), F.col("plan"))).alias("plan"))

    so_far = Window.partitionBy("msno").orderBy("day")
    bought = F.last(F.when(F.col("paid_to").isNotNull(), F.struct("plan")), ignorenulls=True).over(so_far)
    cancelled = (days.withColumn("bought", bought).where(F.col("expiry_date").isNotNull())
                 .select("msno", F.col("day").alias("cancel_date"), "expiry_date",
                         F.col("bought.plan").alias("old_plan_days")))

    later = days.where(F.col("paid_to").isNotNull()).select("msno", "day", "paid_to")
    returns = (cancelled.join(later, "msno").where("day > cancel_date and paid_to > expiry_date")
               .groupBy("msno", "cancel_date", "expiry_date").agg(F.min("day").alias("return_date")))
    plans = events.where(~F.col("cancels")).select("msno", F.col("day").alias("return_date"), "expiry", "plan")
    returns = (returns.join(plans, ["msno", "return_date"]).where("expiry > expiry_date")
               .groupBy("msno", "cancel_date", "return_date").agg(F.max("plan").alias("new_plan_days")))

    gap = F.datediff("return_date", "expiry_date")
    ends = days.agg(F.max("day")).scalar()
    outcome = (F.when(gap <= grace_days, "renewed").when(gap > grace_days, "returned")
               .when(F.date_add("expiry_date", grace_days) > ends, "open").otherwise("left"))
    return cancelled.join(returns, ["msno", "cancel_date"], "left").select(
        "msno", "cancel_date", "expiry_date", "return_date", gap.alias("gap_days"), outcome.alias("outcome"),
        "old_plan_days", "new_plan_days")


CANCELLATION_OUTCOMES_SQL = f"""
WITH e AS (
  SELECT * FROM (
    SELECT msno, {sq.try_ymd('transaction_date')} AS td, {sq.try_ymd('membership_expire_date')} AS ed,
           coalesce(is_cancel = 1, false) AS cancels, payment_plan_days AS plan FROM transactions) t
  WHERE td IS NOT NULL AND ed <> DATE '1970-01-01'),
c AS (SELECT msno, td AS cancel_date, min(ed) AS expiry_date FROM e WHERE cancels GROUP BY ALL),
r AS (
  SELECT c.*,
    (SELECT min(s.td) FROM e s WHERE s.msno = c.msno AND NOT s.cancels AND s.td > c.cancel_date
       AND s.ed > c.expiry_date) AS return_date,
    (SELECT max(s.td) FROM e s WHERE s.msno = c.msno AND NOT s.cancels AND s.td <= c.cancel_date) AS bought_date
  FROM c)
SELECT msno, cancel_date, expiry_date, return_date, CAST(return_date - expiry_date AS INTEGER) AS gap_days,
  CASE WHEN return_date - expiry_date <= 30 THEN 'renewed' WHEN return_date IS NOT NULL THEN 'returned'
       WHEN expiry_date + 30 > (SELECT max(td) FROM e) THEN 'open' ELSE 'left' END AS outcome,
  (SELECT max(s.plan) FROM e s WHERE s.msno = r.msno AND NOT s.cancels AND s.td = r.bought_date) AS old_plan_days,
  (SELECT max(s.plan) FROM e s WHERE s.msno = r.msno AND NOT s.cancels AND s.td = r.return_date
     AND s.ed > r.expiry_date) AS new_plan_days
FROM r
"""
