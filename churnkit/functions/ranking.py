"""Numbering all rows of a table in order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import checkpointed

_ROW_BITS = 33      # monotonically_increasing_id: partition number above, row number below


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with the column ``name``: every row's number from 1 in the given order.

    Rows are dealt to tasks by ranges of the order and sorted there.  A row's number is its
    place within its range plus the rows of all ranges before, one count per task.
    """
    placed = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_place", F.monotonically_increasing_id())
                          .withColumn("_range", F.shiftright("_place", _ROW_BITS)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = placed.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ahead"))
    within = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return (placed.join(F.broadcast(ahead), "_range")
            .withColumn(name, F.col("_ahead") + within + 1).select(*df.columns, name))
