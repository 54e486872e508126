"""Table access and intermediate storage shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnkit.session import work_path
from churnkit.sources.tables import table_path

# Rows an Arrow batch holds while whole texts pass through Python: small enough
# that a batch of very long texts still fits beside the executor's heap.
TEXT_BATCH_ROWS = "500"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, ready for text operators.

    Also bounds the session's Arrow batches, because texts can be very long.
    """
    bound_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of whole texts small enough for a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_BATCH_ROWS)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Later steps then read finished files: a lost executor costs a re-read, not a
    rebuild, and the planner knows the table's real size.
    """
    path = work_path(df.sparkSession, "llm", label, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR).

    It is read once by the calling process and travels to the tasks, so the
    executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
