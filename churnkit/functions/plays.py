"""Per-row listening measures derived from the play-count buckets."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.schemas import PLAY_BUCKETS


def num_songs() -> Column:
    """Songs played that day: the sum of the five completion buckets.

    NULL when any bucket is NULL; ``num_unq`` is not part of it.  Computed as
    BIGINT so that very large counts cannot overflow.
    """
    return reduce(add, [F.col(c).cast("long") for c in PLAY_BUCKETS])


def full_pct(songs: Column | None = None) -> Column:
    """Share of plays completed past 98.5%; NULL when no songs were played."""
    return F.try_divide(F.col("num_100").cast("double"), songs if songs is not None else num_songs())


def short_pct(songs: Column | None = None) -> Column:
    """Share of plays stopped before 25%; NULL when no songs were played."""
    return F.try_divide(F.col("num_25").cast("double"), songs if songs is not None else num_songs())
