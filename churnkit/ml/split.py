"""Reproducible splits and stratified folds keyed by user id.

A seeded randomSplit changes with the partition count, so a user's side is
decided by a hash of (seed, msno) instead: the same user always lands on the
same side, whatever the partitioning or the other users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.features import COMPLETE_CASE_FEATURES_SQL

TEST_SHARE = 0.3
SPLIT_SEED = 12
N_FOLDS = 5
FOLD_SEED = 5
ROWS_PER_BUCKET = 20_000        # users that one task ranks at a time
ROWS_PER_TASK = 100_000         # training rows in one task, unless all tasks at a time hold fewer


def unit_hash(seed: int, key: str = "msno") -> Column:
    """A uniform value in [0, 1) from the first 32 bits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def train_test_split(df: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_share`` of users, else 'train' (unstratified)."""
    return df.withColumn("split", F.when(unit_hash(seed) < test_share, "test").otherwise("train"))


def stratified_folds(df: DataFrame, label: str = "is_churn", k: int = N_FOLDS,
                     seed: int = FOLD_SEED, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that fold sizes within each label class differ by at most one.

    Users are ranked within their class by a seeded hash and dealt round-robin.
    The global rank is computed without sending a class to one task: users
    fall into hash buckets, each bucket is ranked on its own, and a bucket's
    offset is the number of users of its class in earlier buckets (a table of
    classes x buckets).  ``rows_per_bucket`` bounds a bucket's size.
    """
    h = unit_hash(seed)
    n = df.count()
    buckets = max(1, -(-n // rows_per_bucket))
    keyed = df.withColumn("_h", h).withColumn("_b", F.floor(F.col("_h") * buckets).cast("int"))
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # Offsets over the small (class, bucket) table.
    before = F.sum("_n").over(Window.partitionBy(label).orderBy("_b")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(label, "_b", F.coalesce(before, F.lit(0)).alias("_off"))
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", "msno")) - 1
    ranked = keyed.withColumn("_r", rank).join(offsets, [label, "_b"])
    return (ranked.withColumn("fold", ((F.col("_off") + F.col("_r")) % k).cast("int"))
            .drop("_h", "_b", "_r", "_off"))


def dealt_evenly(train: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows of ``train``, dealt by user to as many tasks as run at a time, or more if there are many rows.

    A fit passes over its rows hundreds of times, so a few large parts would leave most of
    a cluster idle, and hundreds of small ones would cost more than the work in them.
    Rows are sorted within a task, so that every run samples the same ones.  Up to
    ``ROWS_PER_BUCKET`` rows stay as they are.
    """
    if size <= ROWS_PER_BUCKET:
        return train
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, -(-size // ROWS_PER_TASK))
    return train.repartition(tasks, "msno").sortWithinPartitions("msno")


def _unit_hash_sql(seed: int) -> str:
    return f"(CAST(('0x' || substr(md5('{seed}:' || msno), 1, 8)) AS BIGINT) / 4294967296.0)"


# The split in SQL over the raw tables (complete-case users).
TRAIN_TEST_SPLIT_SQL = f"""
SELECT msno, is_churn,
       CASE WHEN {_unit_hash_sql(SPLIT_SEED)} < {TEST_SHARE} THEN 'test' ELSE 'train' END AS split
FROM ({COMPLETE_CASE_FEATURES_SQL}) c
"""

# Folds of the training users.
STRATIFIED_FOLDS_SQL = f"""
SELECT msno, is_churn,
       CAST((row_number() OVER (PARTITION BY is_churn ORDER BY {_unit_hash_sql(FOLD_SEED)}, msno) - 1) % {N_FOLDS}
            AS INTEGER) AS fold
FROM ({TRAIN_TEST_SPLIT_SQL}) s WHERE split = 'train'
"""
