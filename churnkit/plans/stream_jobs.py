"""Streaming jobs over the raw tables: run to completion, return the result table.

Each job streams a raw table (a folder of arriving files, or one file), keeps
its checkpoint and changelog under the shared folder, and returns the current
result once every available row has been processed.  The checkpoint belongs to
the source folder: a job that was stopped goes on where it was, and a later run
reads only files that have arrived since.  If a file that was read has changed or is
gone, its rows can't be taken back, so the job starts afresh with the table as it is.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from churnkit.session import input_key, work_path
from churnkit.sources.storage import file_states, newest_run
from churnkit.sources.tables import table_path
from churnkit.streaming import rollups

# Source files that one micro-batch takes at most.
FILES_PER_BATCH = 200


def _locations(spark: SparkSession, name: str, base_dir: str, table: str) -> tuple[str, str, str]:
    """Source, output and checkpoint of a job, after noting which files it is about to read."""
    source = table_path(base_dir, table)
    files = file_states(spark, source)
    root = work_path(spark, "streams", name, input_key(base_dir))
    run = newest_run(spark, root, "files")
    if run:
        read = spark.read.parquet(f"{run}/files").distinct().collect()      # names only, as the file source keeps them
        if any(files.get(r["file"]) != r["state"] for r in read):
            run = None
    run = run or f"{root}/{time.time_ns():020d}"
    spark.createDataFrame(list(files.items()), "file string, state string").write.mode("append").parquet(f"{run}/files")
    return source, f"{run}/output", f"{run}/checkpoint"


def streaming_usage_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    source, output, checkpoint = _locations(spark, "usage_rollup", base_dir, "user_logs")
    rollups.usage_rollup_stream(spark, source, output, checkpoint,
                                files_per_batch=FILES_PER_BATCH).awaitTermination()
    return rollups.usage_rollup_result(spark, output)


def streaming_monthly_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    source, output, checkpoint = _locations(spark, "monthly_billing", base_dir, "transactions")
    rollups.monthly_billing_stream(spark, source, output, checkpoint,
                                   files_per_batch=FILES_PER_BATCH).awaitTermination()
    return rollups.monthly_billing_result(spark, output)


def streaming_daily_listening(spark: SparkSession, base_dir: str) -> DataFrame:
    source, output, checkpoint = _locations(spark, "daily_listening", base_dir, "user_logs")
    rollups.daily_listening_stream(spark, source, output, checkpoint,
                                   files_per_batch=FILES_PER_BATCH).awaitTermination()
    return rollups.daily_listening_result(spark, output)
