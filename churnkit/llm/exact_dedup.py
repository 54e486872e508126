"""Exact duplicates by a tree-merge of sorted digest runs.

Every input partition forms a run: one record per distinct text, holding the best
identifier and the number of copies.  Runs then meet in rounds, ``2 ** ROUND_BITS``
neighbours at a time.  A merge reads its runs in the order of their digests and keeps the
best record of each text.  It is split by digest range, so tasks share even the last merge,
in which all runs have become one.  A text that fills a third of the table reaches any one
task as at most ``2 ** ROUND_BITS`` records, and the number of rounds is logarithmic in the
number of partitions.

Only DataFrame functions are used; texts themselves never leave their partition.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.common import read_table, stored

ROUND_BITS = 4          # sixteen runs meet in each merge
RANGE_BYTES = 2         # digests with the same first bytes are merged together
TEXT_KEY = ["digest", "n_bytes", "check"]


def fold_ascii_case(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; NULL becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_key(text: Column) -> list[Column]:
    """The columns that identify a normalised text.

    The SHA-256 digest decides; the byte length and an independent 64-bit hash
    verify it, so that two texts count as copies only if all three agree.
    """
    folded = fold_ascii_case(text)
    return [F.unhex(F.sha2(folded, 256)).alias("digest"),
            F.octet_length(folded).alias("n_bytes"),
            F.xxhash64(folded).alias("check")]


def merge_runs(digests: DataFrame, keep: str = "smallest") -> DataFrame:
    """One record per distinct text: its key, ``keep_id`` and ``group_size``.

    ``digests`` holds the text key, ``doc_id`` and ``run``, the number of the
    partition that made the record.  ``keep_id`` is NULL only if no copy has an id.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    best_first = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]
    last_run = digests.agg(F.max("run")).first()[0] or 0
    place = ["run", "range"]
    # Copies within a partition become one record before anything moves.
    runs = digests.withColumn("range", F.substring("digest", 1, RANGE_BYTES)).groupBy(*place, *TEXT_KEY).agg(
        best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    in_order = Window.partitionBy(*place, *TEXT_KEY).orderBy(best_first("keep_id"))
    copies = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    while last_run:
        last_run >>= ROUND_BITS
        met = runs.withColumn("run", F.shiftright("run", ROUND_BITS)).repartition(*place)
        runs = (met.select(*place, *TEXT_KEY, "keep_id", F.sum("group_size").over(copies).alias("group_size"),
                           F.row_number().over(in_order).alias("nth"))
                .where("nth = 1").drop("nth"))
    return runs.drop(*place)


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with the copy that stays.

    Texts are equal when identical after lower-casing A-Z only; NULL counts as the
    empty text.  Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Rows
    without an id lose to any row with one; repeated rows of one id and text are all
    marked as kept, since their id stays.  An empty table gives no rows; other
    columns of ``docs`` are ignored.
    """
    digests = stored(docs.select("doc_id", *text_key(F.col("text")),
                                 F.spark_partition_id().alias("run")), "digests")
    merged = stored(merge_runs(digests, keep), "distinct-texts")
    return digests.join(merged, TEXT_KEY).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of every distinct text, all columns as they were.

    The row that stays is chosen as in :func:`mark_copies`; of repeated rows with
    the same id and text, one stays.
    """
    row = F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("row")
    rows = docs.select(row, "doc_id", *text_key(F.col("text")))
    digests = stored(rows.select("doc_id", *TEXT_KEY, F.spark_partition_id().alias("run")), "digests")
    own_id = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")]
    names = ["id", "no_id", *TEXT_KEY]
    kept = stored(merge_runs(digests, keep).withColumnRenamed("keep_id", "doc_id").select(*own_id, *TEXT_KEY), "distinct-texts")
    # The join finds the rows where the grouping has put them, so texts move once.
    once = rows.select(*own_id, *TEXT_KEY, "row").groupBy(*names).agg(F.first("row").alias("row"))
    return once.join(kept, names, "left_semi").select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all documents; the largest id of equal texts stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"), keep="largest")
