"""Splits, folds, components, scaling, encodings and classifier quality."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.ml import design, models, split
from churnkit.ml.stages import CenteredPCA, ChannelIndicators, PopulationScaler
from churnkit.operators import features
from churnkit.plans import feature_jobs, model_jobs
from churnkit.sources.tables import load_inputs


@pytest.fixture(scope="module")
def complete(spark, mid_dir):
    return feature_jobs.complete_feature_table(spark, mid_dir).checkpoint()


def test_pca_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "a double, b double")
    model = CenteredPCA(inputCols=["a", "b"], outputCol="s").fit(df)
    assert np.allclose(model.getOrDefault(model.loading), [0.447214, 0.894427], atol=1e-6)
    scores = sorted(r["s"] for r in model.transform(df).collect())
    assert np.allclose(scores, [-2.236068, 0.0, 2.236068], atol=1e-6)


def test_pca_matches_numpy(complete):
    from churnkit.schemas import SONG_PCA_INPUTS
    pdf = complete.select(*SONG_PCA_INPUTS).toPandas().astype(float).to_numpy()
    cov = np.cov(pdf - pdf.mean(axis=0), rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    w = vecs[:, np.argmax(vals)]
    w = w if w[np.argmax(np.abs(w))] > 0 else -w
    model = CenteredPCA(inputCols=SONG_PCA_INPUTS, outputCol="s").fit(complete)
    assert np.allclose(model.getOrDefault(model.loading), w, atol=1e-8)


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = PopulationScaler(inputCols=["x", "c"]).fit(df).transform(df).orderBy("x").collect()
    assert np.allclose([r["x"] for r in out], [-1.224745, 0.0, 1.224745], atol=1e-6)
    assert [r["c"] for r in out] == [0.0, 0.0, 0.0]


def test_indicator_names_sorted_by_value(spark):
    df = spark.createDataFrame([(13,), (3,), (10,), (-1,)], "registered_via int")
    model = ChannelIndicators(inputCols=["registered_via"]).fit(df)
    assert model.names() == ["reg_via_neg1", "reg_via_3", "reg_via_10", "reg_via_13"]


def test_split_is_stable_and_near_thirty_percent(complete):
    a = split.train_test_split(complete).select("msno", "split")
    b = split.train_test_split(complete.repartition(7).orderBy(F.rand(3))).select("msno", "split")
    assert a.exceptAll(b).count() == 0
    share = a.where("split = 'test'").count() / a.count()
    assert abs(share - 0.3) < 0.04


def test_folds_balanced_within_class(complete):
    folds = split.stratified_folds(complete, rows_per_bucket=100)
    sizes = folds.groupBy("is_churn", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["is_churn"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert folds.count() == complete.count()


def test_out_of_fold_rate_ignores_own_label(complete):
    folds = split.stratified_folds(complete).select("msno", "is_churn", "registered_via", "fold")
    victim = folds.first()["msno"]
    flipped = folds.withColumn("is_churn", F.when(F.col("msno") == victim, 1 - F.col("is_churn"))
                               .otherwise(F.col("is_churn")))
    before = models.out_of_fold_rates(folds).where(F.col("msno") == victim).first()["channel_rate"]
    after = models.out_of_fold_rates(flipped).where(F.col("msno") == victim).first()["channel_rate"]
    assert before == after


def test_bundle_round_trip(spark, mid_dir):
    out = model_jobs.model_bundle_roundtrip(spark, mid_dir)
    worst = out.agg(F.max(F.abs(F.col("probability_before") - F.col("probability_after")))).first()[0]
    assert out.count() > 0 and worst <= 1e-12


def test_design_matrix_layout(spark, mid_dir):
    long = model_jobs.design_matrix(spark, mid_dir)
    names = long.where("variant = 'scaled'").select("position", "feature").distinct().orderBy("position")
    feats = [r["feature"] for r in names.collect()]
    assert feats[-3:] == ["payment_method_most_common_mode", "is_auto_renew_mode", "is_cancel_mode"]
    assert feats[0].startswith("reg_via_")
    assert design.SCALED_NUMERICS == feats[-9:-3] if hasattr(design, "SCALED_NUMERICS") else True


def test_training_rows_are_spread_evenly(spark):
    """Made-up users: a fit passes over them many times, so no task may hold most of them, and none may be empty."""
    users = spark.range(40_000).select(
        F.concat(F.lit("user"), "id").alias("msno"), F.when(F.col("id") % 20 == 0, 1).otherwise(0).alias("is_churn"))
    tasks = spark.sparkContext.defaultParallelism
    for rows in (split.dealt_evenly(users, 40_000), split.stratified_folds(users, rows_per_bucket=1_000)):
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == tasks and max(sizes) < 1.7 * 40_000 / tasks
    assert split.dealt_evenly(users, 100 * split.ROWS_PER_TASK).rdd.getNumPartitions() == 100


def test_both_lists_share_one_pass_over_the_events(spark, small_dir):
    t = load_inputs(spark, small_dir)
    events = t.members, t.user_logs, t.transactions
    both = features.features_of_both_lists(t.churn_labels, t.submission, *events)
    assert both._jdf.queryExecution().optimizedPlan().toString().count("total_secs#") == features.user_features(
        t.churn_labels, *events)._jdf.queryExecution().optimizedPlan().toString().count("total_secs#")
    for rows, expected in ((both.where("not to_score").drop("to_score"), features.user_features(t.churn_labels, *events)),
                           (both.where("to_score").drop("to_score", "is_churn"), features.submission_features(t.submission, *events))):
        assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))
