"""Declared schemas of the raw inputs and the column layout of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs.  Dates arrive as yyyyMMdd integers, flags as 0/1 integers.
MEMBERS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("bd", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.IntegerType()),
    T.StructField("registration_init_time", T.IntegerType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("payment_method_id", T.IntegerType()),
    T.StructField("payment_plan_days", T.IntegerType()),
    T.StructField("plan_list_price", T.IntegerType()),
    T.StructField("actual_amount_paid", T.IntegerType()),
    T.StructField("is_auto_renew", T.IntegerType()),
    T.StructField("transaction_date", T.IntegerType()),
    T.StructField("membership_expire_date", T.IntegerType()),
    T.StructField("is_cancel", T.IntegerType()),
])

USER_LOGS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("num_25", T.IntegerType()),
    T.StructField("num_50", T.IntegerType()),
    T.StructField("num_75", T.IntegerType()),
    T.StructField("num_985", T.IntegerType()),
    T.StructField("num_100", T.IntegerType()),
    T.StructField("num_unq", T.IntegerType()),
    T.StructField("total_secs", T.DoubleType()),
])

CHURN_LABELS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
])

SUBMISSION = CHURN_LABELS

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "members": MEMBERS,
    "transactions": TRANSACTIONS,
    "user_logs": USER_LOGS,
    "user_logs_history": USER_LOGS,
    "churn_labels": CHURN_LABELS,
    "submission": SUBMISSION,
}

# Play-count buckets of a log row, by share of the song played.
PLAY_BUCKETS = ["num_25", "num_50", "num_75", "num_985", "num_100"]

MEMBER_BLOCK = ["registered_via", "registration_init_time", "time_since_registration"]

USAGE_BLOCK = [
    "num_25_mean", "num_50_mean", "num_75_mean", "num_985_mean", "num_100_mean",
    "num_unq_mean", "num_songs_mean", "num_songs_sum", "total_secs_mean",
    "total_secs_sum", "num_log_entries", "full_pct_mean", "short_pct_mean",
]

BILLING_BLOCK = [
    "payment_method_most_common_mode", "payment_plan_days_mode", "payment_plan_days_sum",
    "plan_list_price_mode", "plan_list_price_sum", "actual_amount_paid_mode",
    "actual_amount_paid_sum", "is_auto_renew_mode", "is_auto_renew_sum",
    "is_cancel_mode", "is_cancel_sum", "trans_count", "plan_actual_diff_abs_max",
    "plan_actual_diff_mode",
]

MONTHLY_BILLING = [
    "msno", "transaction_month", "payment_method_most_common_agg_mode",
    "payment_plan_days_agg_mode", "plan_list_price_agg_mode", "actual_amount_paid_agg_mode",
    "is_auto_renew_max", "is_cancel_max", "plan_actual_diff_abs_max",
    "plan_actual_diff_agg_mode",
]

# The 32-column user feature table, in order.
FEATURE_COLUMNS = ["msno", "is_churn"] + MEMBER_BLOCK + USAGE_BLOCK + BILLING_BLOCK

# Columns that are not numeric measures (excluded from numeric profiles).
NON_NUMERIC_FEATURES = ["msno", "registration_init_time"]

# Feature sets compared by the model study: eight shared columns plus either
# the two principal-component scores (set 1) or two raw columns (set 2).
SHARED_FEATURES = [
    "registered_via", "short_pct_mean", "payment_method_most_common_mode",
    "plan_actual_diff_abs_max", "is_auto_renew_mode", "is_cancel_mode", "trans_count",
    "time_since_registration",
]
FS1_EXTRA = ["song_pca", "transactions_pca"]
FS2_EXTRA = ["num_songs_mean", "actual_amount_paid_mode"]

# Blocks reduced to one principal component each.
SONG_PCA_INPUTS = [
    "num_100_mean", "num_unq_mean", "num_songs_mean", "num_songs_sum",
    "total_secs_mean", "total_secs_sum",
]
BILLING_PCA_INPUTS = [
    "payment_plan_days_mode", "payment_plan_days_sum", "plan_list_price_mode",
    "plan_list_price_sum", "actual_amount_paid_mode", "actual_amount_paid_sum",
]

# Preprocessing layout: the scaled numerics and the passed-through flags.
SCALED_NUMERICS = [
    "short_pct_mean", "plan_actual_diff_abs_max", "trans_count",
    "time_since_registration", "song_pca", "transactions_pca",
]
PASSTHROUGH_FLAGS = ["payment_method_most_common_mode", "is_auto_renew_mode", "is_cancel_mode"]


def sql_type_name(dtype: T.DataType) -> str:
    """SQL type name used in reports (INT, BIGINT, DOUBLE, STRING, DATE, ...)."""
    names = {
        T.IntegerType: "INT", T.LongType: "BIGINT", T.DoubleType: "DOUBLE",
        T.StringType: "STRING", T.DateType: "DATE", T.BooleanType: "BOOLEAN",
        T.FloatType: "FLOAT", T.ShortType: "SMALLINT", T.ByteType: "TINYINT",
        T.TimestampType: "TIMESTAMP",
    }
    for cls, name in names.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString().upper()


# SQL type of each feature column, in table order.
FEATURE_TYPES = dict(zip(FEATURE_COLUMNS, [
    "STRING", "INT", "INT", "DATE", "DOUBLE",
    "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "BIGINT", "DOUBLE",
    "DOUBLE", "BIGINT", "DOUBLE", "DOUBLE",
    "INT", "INT", "BIGINT", "INT", "BIGINT", "INT", "BIGINT", "INT", "BIGINT", "INT", "BIGINT",
    "BIGINT", "INT", "INT",
]))
