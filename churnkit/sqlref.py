"""Building blocks for the DuckDB statements that restate a query's result.

Each query module keeps, beside its Spark code, a SQL constant that states the
same result in plain SQL over tables registered under their own names.  The
tests run those statements in DuckDB and compare them with the Spark jobs.
These helpers keep the SQL's numeric conventions equal to the Spark side:
doubles are summed exactly as decimals (parsed from their shortest text form,
as Spark casts them) and turned back into correctly rounded doubles.
"""

from __future__ import annotations


def dec(expr: str, scale: int = 9) -> str:
    """A double as an exact decimal, via its text form."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,{scale}))"


def to_double(expr: str) -> str:
    """A decimal as the correctly rounded double."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DOUBLE)"


def exact_sum(expr: str, scale: int = 9) -> str:
    return to_double(f"sum({dec(expr, scale)})")


def exact_mean(expr: str, scale: int = 9) -> str:
    return f"({exact_sum(expr, scale)} / CAST(count({expr}) AS DOUBLE))"


def int_mean(expr: str) -> str:
    return f"(CAST(sum(CAST({expr} AS BIGINT)) AS DOUBLE) / CAST(count({expr}) AS DOUBLE))"


def ymd(expr: str) -> str:
    """Strict yyyyMMdd parse: NULL stays NULL, a non-date raises."""
    return (f"CAST(strptime(CASE WHEN {expr} IS NULL THEN NULL "
            f"WHEN {expr} BETWEEN 10000101 AND 99991231 THEN CAST({expr} AS VARCHAR) "
            f"ELSE 'invalid' END, '%Y%m%d') AS DATE)")


def try_ymd(expr: str) -> str:
    """Lenient yyyyMMdd parse: NULL for a non-date."""
    return (f"CASE WHEN {expr} BETWEEN 10000101 AND 99991231 THEN "
            f"CAST(try_strptime(CAST({expr} AS VARCHAR), '%Y%m%d') AS DATE) END")


def mode(expr: str) -> str:
    """Most frequent non-NULL value, the smallest winning a tie (as BIGINT)."""
    return (f"list_min(list_transform(map_entries(histogram({expr})), "
            f"lambda e: [-CAST(e.value AS BIGINT), CAST(e.key AS BIGINT)]))[2]")


def signed_abs_max(expr: str, *tie_breakers: str) -> str:
    """Value of largest magnitude, sign kept; ties by ``tie_breakers`` then positive first."""
    order = ", ".join([f"abs(CAST({expr} AS BIGINT)) DESC", *tie_breakers, f"{expr} DESC"])
    return f"first({expr} ORDER BY {order}) FILTER (WHERE {expr} IS NOT NULL)"
