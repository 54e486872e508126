"""Streaming rollups that end equal to their batch counterparts.

Every row counts however late it arrives, so no watermark is set.  Usage and daily
listening are sums: each micro-batch writes its own through :class:`PartialSums`, and
the stream keeps no state.  Monthly billing has modes, which don't add up; its state
per user-month is kept by RocksDB, on disk, and changed rows go through
:class:`Changelog`.  Progress lives in the checkpoint folder, so a restart neither
repeats nor loses rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit import sqlref as sq
from churnkit.functions.dates import parse_yyyymmdd
from churnkit.functions.plays import num_songs
from churnkit.operators.billing import billing_events, monthly_aggregates
from churnkit.operators.usage import plausible_days, usage_from_partials, usage_partials, with_play_measures
from churnkit.schemas import MONTHLY_BILLING, TRANSACTIONS, USER_LOGS
from churnkit.streaming.changelog import Changelog, PartialSums, stream_path


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet files arriving under ``source`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, source))


def _sums(rows: DataFrame, summed: Callable[[DataFrame], DataFrame], log: PartialSums, checkpoint: str,
          available_now: bool) -> StreamingQuery:
    """Write the sums of every micro-batch of ``rows``."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: log.write_batch(summed(batch), batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(agg: DataFrame, log: Changelog, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(log.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def usage_rollup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep per-user usage sums and counts current; means are formed when reading."""
    logs = read_stream(spark, source, USER_LOGS, files_per_batch)
    return _sums(with_play_measures(plausible_days(logs)), lambda batch: usage_partials(batch, ["msno"]),
                 PartialSums(output, ["msno"]), checkpoint, available_now)


def usage_rollup_result(spark: SparkSession, output: str) -> DataFrame:
    return usage_from_partials(PartialSums(output, ["msno"]).current(spark))


def monthly_billing_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the user-month billing rollup current as events arrive in any order."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    events = billing_events(read_stream(spark, source, TRANSACTIONS, files_per_batch))
    agg = events.groupBy("msno", "transaction_month").agg(*monthly_aggregates())
    return _run(agg, Changelog(output, ["msno", "transaction_month"]), checkpoint, available_now)


def monthly_billing_result(spark: SparkSession, output: str) -> DataFrame:
    return Changelog(output, ["msno", "transaction_month"]).current(spark).select(*MONTHLY_BILLING)


def daily_listening_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep rows, plays and seconds per day and user current; days are summed when reading."""
    logs = read_stream(spark, source, USER_LOGS, files_per_batch)
    kept = (logs.withColumn("day", parse_yyyymmdd("date", strict=False))
            .where(F.col("day").isNotNull() & (F.col("total_secs") < 86400.0)))

    def summed(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day", "msno").agg(
            F.count(F.lit(1)).alias("log_rows"), F.sum(num_songs()).alias("plays"),
            F.sum(F.col("total_secs").cast("decimal(38,9)")).alias("seconds"))

    return _sums(kept, summed, PartialSums(output, ["day", "msno"]), checkpoint, available_now)


def daily_listening_result(spark: SparkSession, output: str) -> DataFrame:
    state = PartialSums(output, ["day", "msno"]).current(spark)
    return state.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("log_rows").alias("log_rows"),
        F.sum("plays").alias("plays"), F.sum("seconds").cast("double").alias("seconds"))


DAILY_LISTENING_SQL = f"""
SELECT day, count(DISTINCT msno) AS active_users, count(*) AS log_rows,
       CAST(sum(CAST(num_25 AS BIGINT) + num_50 + num_75 + num_985 + num_100) AS BIGINT) AS plays,
       {sq.exact_sum('total_secs')} AS seconds
FROM (SELECT *, {sq.try_ymd('date')} AS day FROM user_logs) l
WHERE day IS NOT NULL AND total_secs < 86400
GROUP BY day
"""
