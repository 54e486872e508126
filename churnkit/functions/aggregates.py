"""Aggregate expressions with fixed, order-independent results.

Spark tables have no row order, so every tie rule here is stated in terms of
values, never of arrival order, and every sum over doubles is exact so a
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact accumulation of doubles: each value is rounded once to a fixed scale,
# summed without loss, and turned back into a double at the end.
_SECS_DECIMAL = "decimal(38,9)"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mode_of(c: str | Column) -> Column:
    """Most frequent non-NULL value; the smallest value wins a tie.

    Partial (map-side) aggregation keeps one value->count map per group, so a
    hot group costs memory in its number of distinct values only.
    """
    return F.mode(_as_col(c), deterministic=True)


def signed_abs_max(c: str | Column, *tie_breakers: Column) -> Column:
    """Value of largest magnitude with its sign kept.

    When x and -x tie, ``tie_breakers`` decide (the largest struct wins), then
    the positive value.  NULL values are skipped.
    """
    c = _as_col(c)
    order = F.struct(F.abs(c.cast("long")).alias("magnitude"), *tie_breakers, c.alias("value"))
    return F.max_by(c, F.when(c.isNotNull(), order))


def exact_sum(c: str | Column, scale: str = _SECS_DECIMAL) -> Column:
    """Sum of a double column, computed exactly in decimal and returned as double."""
    c = _as_col(c)
    return F.sum(F.when(~F.isnan(c), c).cast(scale)).cast("double")


def exact_mean(c: str | Column, integral: bool = False, scale: str = _SECS_DECIMAL) -> Column:
    """Mean of the non-NULL values, independent of summation order.

    Integer columns are summed as BIGINT; doubles exactly as decimals.  The
    mean is the double quotient of that sum and the non-NULL count.
    """
    c = _as_col(c)
    if not integral:
        c = F.when(~F.isnan(c), c)
    total = F.sum(c.cast("long")) if integral else F.sum(c.cast(scale))
    return F.try_divide(total.cast("double"), F.count(c).cast("double"))
