"""A result table kept current by micro-batches: an idempotent changelog.

Each micro-batch writes the rows whose aggregate changed to its own
``batch_id=<n>`` folder.  A batch that is replayed after a failure adds another
attempt there, and only the last attempt of a batch counts; together with the stream's checkpoint (offsets and state)
this gives exactly-once results.  The current table is the latest row per
key across batches, found with a distributed ``max_by`` aggregation.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Changelog:
    def __init__(self, path: str, keys: list[str]):
        self.path, self.keys = path.rstrip("/"), keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{self.path}/batch_id={batch_id}/attempt={time.time_ns()}")

    def rows(self, spark: SparkSession) -> DataFrame:
        """The rows that the last attempt of every batch wrote."""
        log = spark.read.parquet(self.path)
        # One small row for each micro-batch.
        last = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        return log.join(F.broadcast(last), ["batch_id", "attempt"], "left_semi").drop("attempt")

    def current(self, spark: SparkSession) -> DataFrame:
        log = self.rows(spark)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


class PartialSums(Changelog):
    """Sums and counts per key, one part for each micro-batch, added up on reading.

    The stream keeps no state: a batch only writes the sums of its own rows.
    """

    def current(self, spark: SparkSession) -> DataFrame:
        parts = self.rows(spark)
        values = [c for c in parts.columns if c not in self.keys and c != "batch_id"]
        return parts.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path: a folder as is, a single file as a glob of itself.

    File sources watch folders; for one file the last character of its name
    becomes a one-character class, a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
