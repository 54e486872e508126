"""Incremental refresh of a saved feature table.

A saved table is a list of parts, oldest first: a full build, then what each arrival of
new events changed.  Parts are only ever added, so the rows of other users stay as they
were written, and an arrival that failed half way leaves a folder that no list names.

* ``usage`` holds sums and counts per user, which add up over the parts;
* ``billing`` holds monthly rows, of which the last part with a user's month counts;
* ``features`` holds the finished rows, of which the last part with a user counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.operators import billing, features, usage
from churnkit.schemas import FEATURE_COLUMNS
from churnkit.session import checkpointed
from churnkit.sources.tables import ChurnInputs


def save_features(inputs: ChurnInputs, part: str) -> list[str]:
    """Build the feature table of all labelled users as the first part, a new folder."""
    return _save([], part, inputs.churn_labels, inputs.members, usage.usage_sums(inputs.user_logs),
                 billing.monthly_billing(inputs.transactions))


def add_arrival(parts: list[str], part: str, churn_labels: DataFrame, members: DataFrame,
                transactions: DataFrame, new_logs: DataFrame, new_transactions: DataFrame) -> list[str]:
    """Merge newly arrived rows into the table ``parts`` by adding the folder ``part``.

    Usage only needs the new log rows.  Modes do not merge, so the billing months with a new
    event are computed again from ``transactions``, which holds all events, the new ones
    included.  Returns the parts of the merged table.
    """
    return _save(parts, part, churn_labels, members, usage.usage_sums(new_logs),
                 _changed_months(transactions, new_transactions))


def read_features(spark: SparkSession, parts: list[str]) -> DataFrame:
    """The current rows of a saved feature table."""
    return _newest(_rows(spark, parts, "features"), "msno").select(*FEATURE_COLUMNS)


def _save(earlier: list[str], part: str, churn_labels: DataFrame, members: DataFrame,
          sums: DataFrame, months: DataFrame) -> list[str]:
    spark, parts = sums.sparkSession, [*earlier, part]
    sums.write.parquet(f"{part}/usage")
    months.write.parquet(f"{part}/billing")
    keys = churn_labels.select("msno", "is_churn")
    sums, months = _rows(spark, parts, "usage"), _rows(spark, parts, "billing")
    if earlier:
        changed = _rows(spark, [part], "usage").select("msno").union(_rows(spark, [part], "billing").select("msno"))
        keys = checkpointed(keys.join(changed, "msno", "left_semi"))
        months = months.join(keys, "msno", "left_semi")
    rows = features.assemble_features(
        keys, members, usage.usage_from_partials(usage.merge_partials(sums, ["msno"])),
        billing.billing_rollup(_newest(months, "msno", "transaction_month") if earlier else months))
    rows.select(*FEATURE_COLUMNS).write.parquet(f"{part}/features")
    return parts


def _changed_months(transactions: DataFrame, new_transactions: DataFrame) -> DataFrame:
    """Monthly billing of every user and month with a new event.

    Events are summed up by month before the join, so a user with very many of them is
    reduced in the scanning tasks.  Only the span of changed months is read.
    """
    changed = checkpointed(billing.billing_events(new_transactions).select(
        F.col("msno").alias("user"), F.col("transaction_month").alias("month")).distinct())
    first, last = changed.agg(F.min("month"), F.max("month")).first()
    within = F.col("transaction_date").isNull()
    if first:
        within = within | F.col("transaction_date").between(int(f"{first:%Y%m}01"), int(f"{last:%Y%m}31"))
    monthly = billing.monthly_billing(transactions.where(within))
    return monthly.join(changed, (F.col("msno") == F.col("user"))
                        & F.col("transaction_month").eqNullSafe(F.col("month")), "left_semi")


def _rows(spark: SparkSession, parts: list[str], table: str) -> DataFrame:
    """One table of all parts, with the position of the part each row is from."""
    rows = [spark.read.parquet(f"{part}/{table}").withColumn("part", F.lit(k)) for k, part in enumerate(parts)]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def _newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows of the last part that has their keys; repeats within that part stay."""
    last = F.max("part").over(Window.partitionBy(*keys))
    return rows.withColumn("last", last).where("part = last").drop("part", "last")
