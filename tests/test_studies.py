"""Result tests of feature set 1, component scores and the model comparisons."""

import pytest
from pyspark.sql import functions as F

from churnkit.ml import design
from churnkit.plans import feature_jobs, model_jobs


@pytest.fixture(scope="module")
def complete(spark, small_dir):
    return feature_jobs.complete_feature_table(spark, small_dir).checkpoint()


def test_feature_set_one_holds_the_selected_columns_and_both_scores(spark, small_dir, complete):
    found = model_jobs.feature_set_one(spark, small_dir).checkpoint()
    assert found.columns == design.FS1_COLUMNS
    own = [c for c in found.columns if c in complete.columns]
    assert found.select(own).exceptAll(complete.select(own)).count() == 0 and found.count() == complete.count()
    scores = model_jobs.pca_scores(spark, small_dir)
    apart = found.join(scores.toDF("msno", "a", "b"), "msno").select(
        F.max(F.abs(F.col("song_pca") - F.col("a"))), F.max(F.abs(F.col("transactions_pca") - F.col("b"))), F.count("*")).first()
    assert apart[0] < 1e-6 and apart[1] < 1e-6 and apart[2] == complete.count()
    means = scores.agg(F.avg("song_pca"), F.avg("transactions_pca"), F.stddev("song_pca")).first()
    assert abs(means[0]) < 1e-6 * means[2] and abs(means[1]) < 1e-6      # components are centred
