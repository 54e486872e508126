"""Daily listening logs: per-row measures and the per-user usage rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.plays import full_pct, num_songs, short_pct
from churnkit.schemas import PLAY_BUCKETS, USAGE_BLOCK

# A day has 86,400 seconds; rows at or above it are impossible and dropped.
SECONDS_PER_DAY = 86400


def with_play_measures(logs: DataFrame) -> DataFrame:
    """Add num_songs, full_pct and short_pct to every log row."""
    return (logs.withColumn("num_songs", num_songs())
            .withColumn("full_pct", full_pct(F.col("num_songs")))
            .withColumn("short_pct", short_pct(F.col("num_songs"))))


def plausible_days(logs: DataFrame, max_secs: float = SECONDS_PER_DAY) -> DataFrame:
    """Keep rows with total_secs below a day: NULL and >= 86400 go, negatives stay."""
    return logs.where(F.col("total_secs") < F.lit(float(max_secs)))


def log_day_metrics(user_logs: DataFrame) -> DataFrame:
    """Per log row: play total, completion ratios and whether the day is plausible."""
    songs = num_songs()
    return user_logs.select(
        "msno", "date", "total_secs",
        songs.cast("int").alias("num_songs"),
        full_pct(songs).alias("full_pct"),
        short_pct(songs).alias("short_pct"),
        F.coalesce(F.col("total_secs") < F.lit(float(SECONDS_PER_DAY)), F.lit(False)).alias("valid_day"),
    )


def usage_partials(kept: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable per-key sums and counts behind the usage means.

    Everything here is a sum or a count, so partial results from different
    batches or tasks combine by addition (used by the streaming rollup).
    """
    aggs = []
    for c in PLAY_BUCKETS + ["num_unq", "num_songs"]:
        aggs += [F.sum(F.col(c).cast("long")).alias(f"{c}_s"), F.count(c).alias(f"{c}_n")]
    for c, scale in (("total_secs", "decimal(38,9)"), ("full_pct", "decimal(38,18)"),
                     ("short_pct", "decimal(38,18)")):
        val = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.sum(val.cast(scale)).alias(f"{c}_s"), F.count(val).alias(f"{c}_n")]
    aggs.append(F.count(F.lit(1)).alias("num_log_entries"))
    return kept.groupBy(*keys).agg(*aggs)


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Add up rows of :func:`usage_partials` that share ``keys``."""
    values = [c for c in partials.columns if c.endswith(("_s", "_n")) or c == "num_log_entries"]
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def usage_from_partials(partials: DataFrame, keys: tuple[str, ...] = ("msno",)) -> DataFrame:
    """The 13 usage measures from :func:`usage_partials` columns."""
    def mean(c):
        return F.try_divide(F.col(f"{c}_s").cast("double"), F.col(f"{c}_n").cast("double"))
    return partials.select(
        *keys, *[mean(c).alias(f"{c}_mean") for c in PLAY_BUCKETS + ["num_unq", "num_songs"]],
        F.col("num_songs_s").alias("num_songs_sum"), mean("total_secs").alias("total_secs_mean"),
        F.col("total_secs_s").cast("double").alias("total_secs_sum"),
        "num_log_entries", mean("full_pct").alias("full_pct_mean"),
        mean("short_pct").alias("short_pct_mean")).select(*keys, *USAGE_BLOCK)


def usage_sums(user_logs: DataFrame) -> DataFrame:
    """Mergeable sums and counts per user over plausible days."""
    return usage_partials(with_play_measures(plausible_days(user_logs)), ["msno"])


def usage_rollup(user_logs: DataFrame) -> DataFrame:
    """The 13 usage measures per user over plausible days.

    Means skip NULLs; ratios are averaged per row, never recomputed from sums.
    Repeated rows and several rows for a day all count.  The aggregation is
    partial before the shuffle on msno, so a user who owns a large share of
    the rows costs one pre-aggregated row per map task, not a hot reducer.
    """
    return usage_from_partials(usage_sums(user_logs))


def heavy_listening_days(user_logs: DataFrame, min_songs: int = 100) -> DataFrame:
    """Plausible log rows with more than ``min_songs`` songs played."""
    songs = num_songs()
    return (plausible_days(user_logs)
            .where(songs > min_songs)
            .select("msno", "date", songs.cast("int").alias("num_songs"), "total_secs"))


def top_listening_days(user_logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plausible rows with the most songs, ranked 1..k.

    Ties are broken by msno (code point), date and total_secs.  ``orderBy`` +
    ``limit`` plans as a TakeOrderedAndProject: each task keeps its own top k
    and only k rows per task reach the final merge.
    """
    songs = num_songs()
    top = (plausible_days(user_logs)
           .where(songs.isNotNull())
           .select("msno", "date", songs.cast("int").alias("num_songs"), "total_secs")
           .orderBy(F.col("num_songs").desc(), "msno", "date", "total_secs")
           .limit(k))
    # The window runs over at most k rows.
    w = Window.orderBy(F.col("num_songs").desc(), "msno", "date", "total_secs")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "msno", "date", "num_songs", "total_secs")


_SONGS = "(CAST(num_25 AS BIGINT) + num_50 + num_75 + num_985 + num_100)"

# Plausible log rows with their play measures, as a SQL subquery.
KEPT_LOGS_SQL = f"""
SELECT *, {_SONGS} AS num_songs,
       CAST(num_100 AS DOUBLE) / NULLIF({_SONGS}, 0) AS full_pct,
       CAST(num_25 AS DOUBLE) / NULLIF({_SONGS}, 0) AS short_pct
FROM user_logs WHERE total_secs < 86400
"""

# The usage rollup in SQL over user_logs.
USAGE_ROLLUP_SQL = f"""
SELECT msno,
       {sq.int_mean('num_25')} AS num_25_mean, {sq.int_mean('num_50')} AS num_50_mean,
       {sq.int_mean('num_75')} AS num_75_mean, {sq.int_mean('num_985')} AS num_985_mean,
       {sq.int_mean('num_100')} AS num_100_mean, {sq.int_mean('num_unq')} AS num_unq_mean,
       {sq.int_mean('num_songs')} AS num_songs_mean, CAST(sum(num_songs) AS BIGINT) AS num_songs_sum,
       {sq.exact_mean('total_secs')} AS total_secs_mean, {sq.exact_sum('total_secs')} AS total_secs_sum,
       count(*) AS num_log_entries,
       {sq.exact_mean('full_pct', 18)} AS full_pct_mean, {sq.exact_mean('short_pct', 18)} AS short_pct_mean
FROM ({KEPT_LOGS_SQL}) k
GROUP BY msno
"""

LOG_DAY_METRICS_SQL = f"""
SELECT msno, date, total_secs, CAST({_SONGS} AS INTEGER) AS num_songs,
       CAST(num_100 AS DOUBLE) / NULLIF({_SONGS}, 0) AS full_pct,
       CAST(num_25 AS DOUBLE) / NULLIF({_SONGS}, 0) AS short_pct,
       coalesce(total_secs < 86400, false) AS valid_day
FROM user_logs
"""

HEAVY_LISTENING_DAYS_SQL = f"""
SELECT msno, date, CAST({_SONGS} AS INTEGER) AS num_songs, total_secs
FROM user_logs WHERE total_secs < 86400 AND {_SONGS} > 100
"""

TOP_LISTENING_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_songs DESC, msno, date, total_secs) AS INTEGER) AS rank,
       msno, date, num_songs, total_secs
FROM (SELECT msno, date, CAST({_SONGS} AS INTEGER) AS num_songs, total_secs
      FROM user_logs WHERE total_secs < 86400 AND {_SONGS} IS NOT NULL
      ORDER BY num_songs DESC, msno, date, total_secs LIMIT 10) t
"""
