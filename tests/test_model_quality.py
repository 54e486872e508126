"""Held-out quality and laws of the model jobs (values themselves are open)."""

import pytest
from pyspark.sql import functions as F

from churnkit.ml import models
from churnkit.plans import feature_jobs, model_jobs
from churnkit.schemas import SCALED_NUMERICS


@pytest.fixture(scope="module")
def labels(spark, mid_dir):
    return feature_jobs.complete_feature_table(spark, mid_dir).select("msno", "is_churn").checkpoint()


def _test_rows(scored, labels):
    return scored.where("split = 'test'").join(labels, "msno")


@pytest.fixture(scope="module")
def forest_rows(spark, mid_dir, labels):
    return _test_rows(model_jobs.random_forest_churn(spark, mid_dir), labels).checkpoint()


@pytest.fixture(scope="module")
def bagged_rows(spark, mid_dir, labels):
    return _test_rows(model_jobs.bagged_trees_churn(spark, mid_dir), labels).checkpoint()


def _ranks_churners_higher(test):
    means = {r["is_churn"]: r["p"] for r in test.groupBy("is_churn").agg(F.avg("probability").alias("p")).collect()}
    return test.count() >= 300 and means[1] > means[0]


def test_forests_rank_churners_higher(forest_rows, bagged_rows):
    assert _ranks_churners_higher(forest_rows)
    assert _ranks_churners_higher(bagged_rows)


def test_forests_are_ten_bootstrapped_trees():
    for forest, tried in ((models.random_forest(), "sqrt"), (models.bagged_trees(), "all")):
        assert forest.getNumTrees() == 10 and forest.getBootstrap()
        assert forest.getFeatureSubsetStrategy() == tried
        assert forest.getMaxDepth() == models.FULL_DEPTH


def test_tuned_model_scores_both_lists_alike(spark, small_dir):
    scores = model_jobs.tuned_model_scoring(spark, small_dir)
    lists = {r["scored_list"]: r["count"] for r in scores.groupBy("scored_list").count().collect()}
    assert lists["submission"] == spark.read.parquet(f"{small_dir}/submission.parquet").count() and lists["holdout"] > 0
    assert scores.groupBy("msno").agg(F.count_distinct("probability").alias("n")).where("n > 1").count() == 0


def test_submission_scores_every_user_once(spark, mid_dir):
    out = model_jobs.submission_scoring(spark, mid_dir)
    sub = spark.read.parquet(f"{mid_dir}/submission.parquet")
    assert out.count() == sub.count() == out.select("msno").distinct().count()
    assert out.join(sub, "msno", "left_anti").count() == 0
    assert out.where((F.col("is_churn") < 0) | (F.col("is_churn") > 1) | F.col("is_churn").isNull()).count() == 0


def test_holdout_components_fitted_on_training_only(spark, mid_dir):
    from churnkit.ml import design
    proj = model_jobs.pca_holdout_projection(spark, mid_dir)
    train = model_jobs.split_users(spark, mid_dir).where("split = 'train'")
    alone = design.fit_components(train).transform(train).select(
        "msno", F.col("song_pca").alias("s"), F.col("transactions_pca").alias("t"))
    joined = proj.where("split = 'train'").join(alone, "msno")
    assert joined.count() == alone.count()
    worst = joined.agg(F.max(F.abs(F.col("song_pca") - F.col("s"))),
                       F.max(F.abs(F.col("transactions_pca") - F.col("t")))).first()
    assert worst[0] < 1e-6 and worst[1] < 1e-6


def test_standard_scale_moments(spark, mid_dir):
    scaled = model_jobs.standard_scale(spark, mid_dir)
    for c in SCALED_NUMERICS:
        m, s = scaled.agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(m) < 1e-9 and (abs(s - 1) < 1e-9 or s == 0)


def test_preprocess_audit_for_chosen_users(spark, mid_dir, labels):
    chosen = [r["msno"] for r in labels.orderBy("msno").limit(2).collect()] + ["not-a-user"]
    audit = model_jobs.preprocess_audit(spark, mid_dir, chosen)
    assert audit.select("msno").distinct().count() == 2
    numerics = audit.where(F.col("raw").isNotNull())
    assert numerics.where(F.abs(F.col("raw") - F.col("unscaled")) > 0).count() == 0
    assert audit.where(F.col("feature").startswith("reg_via_") & F.col("raw").isNotNull()).count() == 0
