"""Lookups, previews and samples: following one user, peeking at a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_history(transactions: DataFrame, msno: str) -> DataFrame:
    """All billing events of one user, matched exactly (the id is a literal, never a pattern)."""
    return transactions.where(F.col("msno") == F.lit(msno))


# Order of a user's billing events: by date, subscription before cancellation,
# then the remaining fields so that the order is total.
TIMELINE_ORDER = ["transaction_date", "is_cancel", "membership_expire_date", "payment_plan_days",
                  "plan_list_price", "actual_amount_paid", "payment_method_id", "is_auto_renew"]


def user_first_transactions(transactions: DataFrame, msno: str, k: int = 10) -> DataFrame:
    """One user's first ``k`` billing events in date order, numbered from 1."""
    first = user_history(transactions, msno).orderBy(*TIMELINE_ORDER).limit(k)
    # The window runs over at most k rows.
    seq = F.row_number().over(Window.orderBy(*TIMELINE_ORDER)).cast("int")
    return first.select(seq.alias("seq"), *transactions.columns)


def busiest_user(transactions: DataFrame) -> str | None:
    """The user with the most billing events (smallest id on a tie), as a default to follow."""
    row = (transactions.groupBy("msno").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "msno").select("msno").first())
    return row["msno"] if row else None


def pattern_search(members: DataFrame, pattern: str = "[+/]{2}") -> DataFrame:
    """Member rows whose msno contains a match of a case-sensitive regular expression."""
    return members.where(F.col("msno").rlike(pattern))


def preview(features: DataFrame, n: int = 5, key: str = "msno") -> DataFrame:
    """The ``n`` rows with the smallest key (code-point order)."""
    return features.orderBy(key).limit(n)


def sample_rows(features: DataFrame, n: int = 10, seed: int = 0, key: str = "msno") -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement.

    Each row gets a seeded 64-bit hash of its key and the ``n`` smallest
    hashes win, so the draw depends only on the seed and the keys (not on
    partitioning or row order).  ``orderBy`` + ``limit`` keeps only ``n``
    candidates per task.
    """
    return features.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def busiest_user_sql() -> str:
    return "(SELECT msno FROM transactions GROUP BY msno ORDER BY count(*) DESC, msno LIMIT 1)"


USER_HISTORY_LOOKUP_SQL = f"SELECT * FROM transactions WHERE msno = {busiest_user_sql()}"

USER_FIRST_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(TIMELINE_ORDER)}) AS INTEGER) AS seq, *
FROM (SELECT * FROM transactions WHERE msno = {busiest_user_sql()}
      ORDER BY {', '.join(TIMELINE_ORDER)} LIMIT 10) t
"""

MSNO_PATTERN_SEARCH_SQL = "SELECT * FROM members WHERE regexp_matches(msno, '[+/]{2}')"
