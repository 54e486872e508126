"""Billing events: the user-month rollup and the per-user billing rollup.

The rollup has two levels on purpose: repeat charges within a month collapse
to one monthly row first, and the per-user measures (modes, sums and the
number of billed months) are taken over those monthly rows.  Events
aggregate partially before their shuffle, so a user with very many of them is
reduced map-side; after that, the calendar bounds the rows of a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.aggregates import mode_of, signed_abs_max
from churnkit.functions.dates import month_start, parse_yyyymmdd
from churnkit.schemas import BILLING_BLOCK, MONTHLY_BILLING

# The payment method used by about half of all billing events; the feature
# only records whether a user pays with it.
DOMINANT_PAYMENT_METHOD = 41


def billing_events(transactions: DataFrame, method: int = DOMINANT_PAYMENT_METHOD,
                   strict: bool = True) -> DataFrame:
    """Derive per-event billing fields.

    transaction_month is the first day of the transaction's month (an invalid
    date fails the job when ``strict``); payment_method_most_common is 1 for
    the dominant method and 0 otherwise (NULL included); plan_actual_diff is
    list price minus amount paid, positive when less than list was paid.
    """
    tdate = parse_yyyymmdd("transaction_date", strict=strict, name="transaction_date")
    return transactions.select(
        "msno",
        tdate.alias("transaction_date"),
        F.when(F.col("payment_method_id") == method, 1).otherwise(0).alias("payment_method_most_common"),
        "payment_plan_days", "plan_list_price", "actual_amount_paid",
        "is_auto_renew", "is_cancel",
        (F.col("plan_list_price") - F.col("actual_amount_paid")).alias("plan_actual_diff"),
    ).withColumn("transaction_month", month_start("transaction_date"))


def monthly_aggregates() -> list:
    """The user-month aggregates over billing events (shared by batch and stream)."""
    earlier_first = F.negative(F.unix_date("transaction_date")).alias("earlier")
    return [
        mode_of("payment_method_most_common").alias("payment_method_most_common_agg_mode"),
        mode_of("payment_plan_days").alias("payment_plan_days_agg_mode"),
        mode_of("plan_list_price").alias("plan_list_price_agg_mode"),
        mode_of("actual_amount_paid").alias("actual_amount_paid_agg_mode"),
        F.max("is_auto_renew").alias("is_auto_renew_max"),
        F.max("is_cancel").alias("is_cancel_max"),
        signed_abs_max("plan_actual_diff", earlier_first).alias("plan_actual_diff_abs_max"),
        mode_of("plan_actual_diff").alias("plan_actual_diff_agg_mode"),
    ]


def monthly_billing(transactions: DataFrame, method: int = DOMINANT_PAYMENT_METHOD) -> DataFrame:
    """One row per (msno, transaction_month) of modes, maxima and the signed largest gap.

    Modes take the most frequent non-NULL value, the smallest winning a tie.
    For the largest gap, when x and -x tie the earlier transaction date wins,
    then the positive value.  Repeated events count each time.
    """
    events = billing_events(transactions, method)
    return (events.groupBy("msno", "transaction_month").agg(*monthly_aggregates())
            .select(*MONTHLY_BILLING))


def billing_rollup(monthly: DataFrame, keys: tuple[str, ...] = ("msno",)) -> DataFrame:
    """The 14 billing measures over monthly billing rows, per user unless ``keys`` says more.

    Modes and sums are taken over the monthly values, so sums add monthly
    modes and maxima (they are not revenue) and trans_count counts billed
    months, not events.  The earliest month wins a tie of x and -x.  A user has few
    months, and their rows are smaller than partial modes, so the rows themselves travel.
    """
    earliest_first = F.negative(F.unix_date("transaction_month")).alias("earlier")
    return monthly.repartition(*keys).groupBy(*keys).agg(
        mode_of("payment_method_most_common_agg_mode").alias("payment_method_most_common_mode"),
        mode_of("payment_plan_days_agg_mode").alias("payment_plan_days_mode"),
        F.sum("payment_plan_days_agg_mode").alias("payment_plan_days_sum"),
        mode_of("plan_list_price_agg_mode").alias("plan_list_price_mode"),
        F.sum("plan_list_price_agg_mode").alias("plan_list_price_sum"),
        mode_of("actual_amount_paid_agg_mode").alias("actual_amount_paid_mode"),
        F.sum("actual_amount_paid_agg_mode").alias("actual_amount_paid_sum"),
        mode_of("is_auto_renew_max").alias("is_auto_renew_mode"),
        F.sum("is_auto_renew_max").alias("is_auto_renew_sum"),
        mode_of("is_cancel_max").alias("is_cancel_mode"),
        F.sum("is_cancel_max").alias("is_cancel_sum"),
        F.count(F.lit(1)).alias("trans_count"),
        signed_abs_max("plan_actual_diff_abs_max", earliest_first).alias("plan_actual_diff_abs_max"),
        mode_of("plan_actual_diff_agg_mode").alias("plan_actual_diff_mode"),
    ).select(*keys, *BILLING_BLOCK)


def monthly_billing_summary(transactions: DataFrame) -> DataFrame:
    """Billing activity per calendar month over all events, repeats counted."""
    month = month_start(parse_yyyymmdd("transaction_date", strict=True, name="transaction_date"))
    return transactions.groupBy(month.alias("transaction_month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("msno").alias("users"),
        F.sum("plan_list_price").alias("list_price_sum"),
        F.sum("actual_amount_paid").alias("amount_paid_sum"),
        F.count_if(F.col("is_cancel") == 1).alias("cancels"),
        F.try_divide(F.count_if(F.col("is_auto_renew") == 1).cast("double"),
                     F.count("is_auto_renew").cast("double")).alias("auto_renew_share"),
    )


# Billing events with derived fields, as a SQL subquery over transactions.
BILLING_EVENTS_SQL = f"""
SELECT msno, tdate, CAST(date_trunc('month', tdate) AS DATE) AS transaction_month,
       pm, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, is_cancel, diff
FROM (SELECT msno, {sq.ymd('transaction_date')} AS tdate,
             CASE WHEN payment_method_id = 41 THEN 1 ELSE 0 END AS pm,
             payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, is_cancel,
             plan_list_price - actual_amount_paid AS diff
      FROM transactions) e
"""

MONTHLY_BILLING_SQL = f"""
SELECT msno, transaction_month,
       CAST({sq.mode('pm')} AS INTEGER) AS payment_method_most_common_agg_mode,
       CAST({sq.mode('payment_plan_days')} AS INTEGER) AS payment_plan_days_agg_mode,
       CAST({sq.mode('plan_list_price')} AS INTEGER) AS plan_list_price_agg_mode,
       CAST({sq.mode('actual_amount_paid')} AS INTEGER) AS actual_amount_paid_agg_mode,
       max(is_auto_renew) AS is_auto_renew_max, max(is_cancel) AS is_cancel_max,
       {sq.signed_abs_max('diff', 'tdate ASC')} AS plan_actual_diff_abs_max,
       CAST({sq.mode('diff')} AS INTEGER) AS plan_actual_diff_agg_mode
FROM ({BILLING_EVENTS_SQL}) ev
GROUP BY msno, transaction_month
"""

BILLING_ROLLUP_SQL = f"""
SELECT msno,
       CAST({sq.mode('payment_method_most_common_agg_mode')} AS INTEGER) AS payment_method_most_common_mode,
       CAST({sq.mode('payment_plan_days_agg_mode')} AS INTEGER) AS payment_plan_days_mode,
       CAST(sum(payment_plan_days_agg_mode) AS BIGINT) AS payment_plan_days_sum,
       CAST({sq.mode('plan_list_price_agg_mode')} AS INTEGER) AS plan_list_price_mode,
       CAST(sum(plan_list_price_agg_mode) AS BIGINT) AS plan_list_price_sum,
       CAST({sq.mode('actual_amount_paid_agg_mode')} AS INTEGER) AS actual_amount_paid_mode,
       CAST(sum(actual_amount_paid_agg_mode) AS BIGINT) AS actual_amount_paid_sum,
       CAST({sq.mode('is_auto_renew_max')} AS INTEGER) AS is_auto_renew_mode,
       CAST(sum(is_auto_renew_max) AS BIGINT) AS is_auto_renew_sum,
       CAST({sq.mode('is_cancel_max')} AS INTEGER) AS is_cancel_mode,
       CAST(sum(is_cancel_max) AS BIGINT) AS is_cancel_sum,
       count(*) AS trans_count,
       {sq.signed_abs_max('plan_actual_diff_abs_max', 'transaction_month ASC')} AS plan_actual_diff_abs_max,
       CAST({sq.mode('plan_actual_diff_agg_mode')} AS INTEGER) AS plan_actual_diff_mode
FROM ({MONTHLY_BILLING_SQL}) mb
GROUP BY msno
"""

MONTHLY_BILLING_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', {sq.ymd('transaction_date')}) AS DATE) AS transaction_month,
       count(*) AS events, count(DISTINCT msno) AS users,
       CAST(sum(plan_list_price) AS BIGINT) AS list_price_sum,
       CAST(sum(actual_amount_paid) AS BIGINT) AS amount_paid_sum,
       count(*) FILTER (WHERE is_cancel = 1) AS cancels,
       CAST(count(*) FILTER (WHERE is_auto_renew = 1) AS DOUBLE) / NULLIF(count(is_auto_renew), 0)
           AS auto_renew_share
FROM transactions GROUP BY 1
"""
