"""Whom a retention campaign should reach: churners by tenth, and the revenue at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.dates import valid_yyyymmdd
from churnkit.functions.ranking import numbered


def churn_capture(scores: DataFrame, groups: int = 10) -> DataFrame:
    """Churners among the users most likely to churn, the next ones, and so on.

    ``scores`` has ``msno, is_churn, probability``.  Users in order of falling probability are
    cut into ``groups`` groups of equal size, the first ones holding one more if need be.
    ``captured_share`` is the share of all churners that a campaign reaches up to a group.
    """
    ranked = numbered(scores.select("msno", "is_churn", "probability"), "place", F.desc("probability"), F.asc("msno"))
    small, larger = divmod(ranked.count(), groups)
    place = F.col("place") - 1
    in_larger = larger * (small + 1)
    tenth = F.when(place < in_larger, F.floor(place / (small + 1))).otherwise(
        larger + F.floor((place - in_larger) / max(small, 1))) + 1
    stats = ranked.groupBy(tenth.cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("is_churn") == 1).alias("churners"),
        F.avg("probability").alias("mean"), F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"))
    up_to = F.sum("churners").over(Window.orderBy("tenth"))         # one row per group
    churners = F.sum("churners").over(Window.partitionBy())
    return stats.select(
        "tenth", "users", "churners", (F.col("churners") / F.col("users")).alias("churn_rate"),
        # Rounding must not lift a mean over the largest of its values.
        F.greatest("min_probability", F.least("max_probability", "mean")).alias("mean_probability"),
        "min_probability", F.try_divide(up_to.cast("double"), churners.cast("double")).alias("captured_share"))


def monthly_prices(transactions: DataFrame) -> DataFrame:
    """``msno, monthly_price``: what 30 days cost by each user's latest subscriptions.

    The dearest subscription of the latest day counts.  The price is 0 for a free period,
    and NULL if none of that day's subscriptions has an amount and a plan of some days.
    """
    cost = F.when(F.col("payment_plan_days") > 0, F.col("actual_amount_paid") * F.lit(30.0) / F.col("payment_plan_days"))
    bought = transactions.where(F.coalesce(F.col("is_cancel") != 1, F.lit(True)) & valid_yyyymmdd("transaction_date"))
    # Two hash aggregations: one over (date, cost) pairs would sort every event.
    daily = bought.groupBy("msno", "transaction_date").agg(F.max(cost).alias("cost"))
    return daily.groupBy("msno").agg(F.max_by("cost", "transaction_date").alias("monthly_price"))


def revenue_at_risk(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """``scores`` (``msno, churn_probability``) ranked by the monthly revenue that churn would cost.

    Users without a known price come last.
    """
    priced = scores.select("msno", "churn_probability").join(monthly_prices(transactions), "msno", "left")
    losses = priced.withColumn("expected_loss", F.col("churn_probability") * F.col("monthly_price"))
    return numbered(losses, "loss_rank", F.desc_nulls_last("expected_loss"), F.asc("msno"))


# Both statements read the scored users from a table ``scores``.
CHURN_CAPTURE_SQL = """
WITH t AS (SELECT *, ntile(10) OVER (ORDER BY probability DESC, msno) AS tenth FROM scores)
SELECT CAST(tenth AS INTEGER) AS tenth, count(*) AS users, count(*) FILTER (WHERE is_churn = 1) AS churners,
       churners / users AS churn_rate, avg(probability) AS mean_probability, min(probability) AS min_probability,
       sum(churners) OVER (ORDER BY tenth) / nullif(sum(churners) OVER (), 0) AS captured_share
FROM t GROUP BY tenth
"""

REVENUE_AT_RISK_SQL = f"""
WITH b AS (
  SELECT msno, {sq.try_ymd('transaction_date')} AS td,
         CASE WHEN payment_plan_days > 0 THEN actual_amount_paid * 30.0::DOUBLE / payment_plan_days END AS cost
  FROM transactions WHERE is_cancel IS DISTINCT FROM 1),
p AS (SELECT msno, max(cost) AS monthly_price FROM b
      WHERE td = (SELECT max(td) FROM b l WHERE l.msno = b.msno) GROUP BY msno)
SELECT msno, churn_probability, monthly_price, churn_probability * monthly_price AS expected_loss,
       row_number() OVER (ORDER BY expected_loss DESC NULLS LAST, msno) AS loss_rank
FROM scores LEFT JOIN p USING (msno)
"""
