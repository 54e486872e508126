"""One clean listening history from the log files of several periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.aggregates import exact_sum
from churnkit.functions.dates import month_start, parse_yyyymmdd
from churnkit.operators.usage import SECONDS_PER_DAY
from churnkit.schemas import PLAY_BUCKETS


def _reason() -> Column:
    """Why a log row can't be used; NULL for a good one."""
    return (F.when(parse_yyyymmdd("date", strict=False).isNull(), "bad_date")
            .when(F.col("total_secs").isNull(), "no_seconds")
            .when(F.col("total_secs") >= SECONDS_PER_DAY, "impossible_seconds"))


def daily_history(*logs: DataFrame) -> DataFrame:
    """One row per user and day over all tables in ``logs``.

    A row that repeats another one of its own table counts once; equal rows of different
    tables are different plays.  Counts and seconds are added up over the day's rows,
    ``log_rows`` tells how many.  Distinct songs can't be added up: ``num_unq`` is the largest
    of the rows' numbers, the least that the day can have had.  Rows without a calendar
    date or with impossible seconds are left out (see :func:`rejected_rows`).
    """
    kept = [table.where(_reason().isNull()).withColumn("_table", F.lit(k)) for k, table in enumerate(logs)]
    rows = (reduce(DataFrame.unionByName, kept).withColumn("day", parse_yyyymmdd("date", strict=False)).drop("date")
            .withColumn("_month", month_start("day")))
    # A user's month meets in one task: repeats go and days add up there, so rows travel once.
    return rows.repartition("msno", "_month").distinct().groupBy("msno", "_month", "day").agg(
        F.count(F.lit(1)).alias("log_rows"), *[F.sum(F.col(c).cast("long")).alias(c) for c in PLAY_BUCKETS],
        F.max("num_unq").cast("long").alias("num_unq"), exact_sum("total_secs").alias("total_secs")).drop("_month")


def rejected_rows(**logs: DataFrame) -> DataFrame:
    """The rows that :func:`daily_history` leaves out, each with its table and the reason."""
    rows = None
    for name, table in logs.items():
        bad = table.select(F.lit(name).alias("table_name"), "*", _reason().alias("reason")).where("reason is not null")
        rows = bad if rows is None else rows.unionByName(bad)
    return rows


DAILY_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM user_logs UNION ALL SELECT DISTINCT * FROM user_logs_history)
SELECT msno, {sq.try_ymd('date')} AS day, count(*) AS log_rows,
       {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in PLAY_BUCKETS)},
       CAST(max(num_unq) AS BIGINT) AS num_unq, {sq.exact_sum('total_secs')} AS total_secs
FROM r WHERE total_secs < 86400 AND {sq.try_ymd('date')} IS NOT NULL
GROUP BY msno, day
"""
