"""The user feature table: one row of 32 columns per labelled user.

Blocks are aggregated before they are joined: the usage rollup and the billing
rollup each end hash-partitioned on msno, so the left joins onto the label
population reuse that partitioning and only the labels and members shuffle.
Adaptive execution turns a join into a broadcast only when the runtime size
of a side is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import sqlref as sq
from churnkit.functions.dates import to_yyyymmdd, valid_yyyymmdd
from churnkit.operators.billing import BILLING_ROLLUP_SQL, billing_rollup, monthly_billing
from churnkit.operators.members import DEFAULT_AS_OF, MEMBER_BLOCK_SQL, member_block
from churnkit.operators.usage import USAGE_ROLLUP_SQL, usage_rollup
from churnkit.schemas import FEATURE_COLUMNS


def assemble_features(keys: DataFrame, members: DataFrame, usage: DataFrame,
                      billing: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Join the member, usage and billing blocks onto ``keys`` by exact msno.

    Each block is NULL as a whole when the user has no row for it.
    """
    return (member_block(keys, members, as_of)
            .join(usage, "msno", "left")
            .join(billing, "msno", "left"))


def user_features(churn_labels: DataFrame, members: DataFrame, user_logs: DataFrame,
                  transactions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The 32-column feature table, one row per churn_labels row."""
    keys = churn_labels.select("msno", "is_churn")
    features = assemble_features(keys, members, usage_rollup(user_logs),
                                 billing_rollup(monthly_billing(transactions)), as_of)
    return features.select(*FEATURE_COLUMNS)


def complete_cases(features: DataFrame) -> DataFrame:
    """Rows with no NULL and no NaN in any column, values unchanged."""
    return features.na.drop(how="any")


def submission_features(submission: DataFrame, members: DataFrame, user_logs: DataFrame,
                        transactions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The 30 feature columns (no label) for every user in the submission list."""
    keys = submission.select("msno")
    features = assemble_features(keys, members, usage_rollup(user_logs),
                                 billing_rollup(monthly_billing(transactions)), as_of)
    return features.select(*[c for c in FEATURE_COLUMNS if c != "is_churn"])


def features_of_both_lists(churn_labels: DataFrame, submission: DataFrame, members: DataFrame, user_logs: DataFrame,
                           transactions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The feature rows of :func:`user_features`, and those of the submission list with ``to_score`` set and no label.

    The logs and billing events are summed up once for both lists.
    """
    keys = churn_labels.select("msno", "is_churn", F.lit(False).alias("to_score")).unionByName(
        submission.select("msno", F.lit(None).cast("int").alias("is_churn"), F.lit(True).alias("to_score")))
    features = assemble_features(keys, members, usage_rollup(user_logs),
                                 billing_rollup(monthly_billing(transactions)), as_of)
    return features.select(*FEATURE_COLUMNS, "to_score")


def features_as_of(churn_labels: DataFrame, members: DataFrame, user_logs: DataFrame,
                   transactions: DataFrame, cutoff: dt.date = dt.date(2017, 2, 28)) -> DataFrame:
    """Feature table built only from events on or before ``cutoff``.

    Log rows count only when their date is a valid yyyyMMdd date on or before
    the cutoff; billing events when their transaction_date is on or before it.
    Tenure is measured up to the cutoff.  The date filters are plain integer
    comparisons on the raw columns, so they are pushed into the Parquet scans.
    """
    limit = to_yyyymmdd(cutoff)
    logs = user_logs.where((F.col("date") <= limit) & valid_yyyymmdd("date"))
    events = transactions.where(F.col("transaction_date") <= limit)
    return user_features(churn_labels, members, logs, events, as_of=cutoff)


_FEATURE_LIST = ", ".join(FEATURE_COLUMNS)

# The feature table in SQL over churn_labels, members, user_logs and transactions.
USER_FEATURES_SQL = f"""
SELECT {_FEATURE_LIST}
FROM ({MEMBER_BLOCK_SQL}) mb
LEFT JOIN ({USAGE_ROLLUP_SQL}) u USING (msno)
LEFT JOIN ({BILLING_ROLLUP_SQL}) b USING (msno)
"""

COMPLETE_CASE_FEATURES_SQL = f"""
SELECT * FROM ({USER_FEATURES_SQL}) f WHERE COLUMNS(*) IS NOT NULL
"""

SUBMISSION_FEATURES_SQL = f"""
SELECT {", ".join(c for c in FEATURE_COLUMNS if c != "is_churn")}
FROM ({MEMBER_BLOCK_SQL.replace("churn_labels", "submission")}) mb
LEFT JOIN ({USAGE_ROLLUP_SQL}) u USING (msno)
LEFT JOIN ({BILLING_ROLLUP_SQL}) b USING (msno)
"""

# Features from events up to 2017-02-28 only, tenure measured to that date.
FEATURES_AS_OF_CUTOFF_SQL = f"""
WITH user_logs AS (SELECT * FROM user_logs WHERE date <= 20170228 AND {sq.try_ymd('date')} IS NOT NULL),
transactions AS (SELECT * FROM transactions WHERE transaction_date <= 20170228)
SELECT {_FEATURE_LIST}
FROM ({MEMBER_BLOCK_SQL.replace("DATE '2017-04-30'", "DATE '2017-02-28'")}) mb
LEFT JOIN ({USAGE_ROLLUP_SQL}) u USING (msno)
LEFT JOIN ({BILLING_ROLLUP_SQL}) b USING (msno)
"""
