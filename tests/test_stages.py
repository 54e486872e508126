"""Restartable stages, incremental refresh and validated ingestion."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from churnkit.operators import features
from churnkit.plans import refresh
from churnkit.sources.tables import load_inputs
from tests.compare import rows_of


def _same(a, b):
    assert rows_of(a.toPandas()) == rows_of(b.toPandas())


def test_refresh_adds_only_users_with_new_events(spark, small_dir, scratch):
    t = load_inputs(spark, small_dir)
    few = [r["msno"] for r in t.churn_labels.join(t.transactions, "msno", "left_semi").orderBy("msno").limit(3).collect()]
    late = F.coalesce(F.col("msno").isin(few) & (F.col("transaction_date") > 20170101), F.lit(False))
    heard = F.coalesce(F.col("msno") == few[0], F.lit(False))
    first = replace(t, transactions=t.transactions.where(~late), user_logs=t.user_logs.where(~heard))
    parts = refresh.save_features(first, f"{scratch}/first")
    parts = refresh.add_arrival(parts, f"{scratch}/second", t.churn_labels, t.members, t.transactions,
                                t.user_logs.where(heard), t.transactions.where(late))
    added = {r["msno"] for r in spark.read.parquet(f"{scratch}/second/features").collect()}
    assert added and added <= set(few)
    # An arrival without events changes nothing.
    parts = refresh.add_arrival(parts, f"{scratch}/third", t.churn_labels, t.members, t.transactions,
                                t.user_logs.limit(0), t.transactions.limit(0))
    _same(refresh.read_features(spark, parts),
          features.user_features(t.churn_labels, t.members, t.user_logs, t.transactions))


def test_refresh_computes_new_events_once(spark, small_dir, scratch):
    t = load_inputs(spark, small_dir)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    late = F.coalesce(F.col("transaction_date") > 20170301, F.lit(False))
    parts = refresh.save_features(replace(t, transactions=t.transactions.where(~late)), f"{scratch}/first")
    new = t.transactions.where(late)
    refresh.add_arrival(parts, f"{scratch}/second", t.churn_labels, t.members, t.transactions,
                        t.user_logs.limit(0), new.mapInPandas(count, new.schema))
    assert seen.value == new.count() > 0


def test_refresh_keeps_users_without_id_or_repeated(spark, small_dir, scratch):
    t = load_inputs(spark, small_dir)
    # Made up for the test: events and logs without a user, and a labelled user listed twice.
    blank = lambda rows: rows.unionByName(rows.limit(5).withColumn("msno", F.lit(None).cast("string")))
    heard = t.churn_labels.join(t.user_logs, "msno", "left_semi").orderBy("msno").limit(1)
    labels = t.churn_labels.unionByName(heard).unionByName(heard.withColumn("msno", F.lit(None).cast("string")))
    t = replace(t, churn_labels=labels, transactions=blank(t.transactions), user_logs=blank(t.user_logs))
    parts = refresh.save_features(replace(t, user_logs=t.user_logs.limit(0)), f"{scratch}/first")
    parts = refresh.add_arrival(parts, f"{scratch}/second", t.churn_labels, t.members, t.transactions,
                                t.user_logs, t.transactions.limit(0))
    _same(refresh.read_features(spark, parts),
          features.user_features(t.churn_labels, t.members, t.user_logs, t.transactions))


def test_partitioning_does_not_change_features(spark, small_dir):
    t = load_inputs(spark, small_dir)
    a = features.user_features(t.churn_labels, t.members, t.user_logs, t.transactions)
    shuffled = t.user_logs.repartition(9).orderBy(F.rand(1))
    b = features.user_features(t.churn_labels.repartition(3), t.members, shuffled,
                               t.transactions.repartition(5).orderBy(F.rand(2)))
    assert rows_of(a.toPandas()) == rows_of(b.toPandas())
