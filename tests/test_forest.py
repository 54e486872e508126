"""Fully grown trees, split by counts above and grown in single tasks below."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnkit.ml import models


@pytest.fixture(scope="module")
def users(spark):
    """Made-up users: those with a high second value churn, apart from one in ten."""
    rng = random.Random(4)
    rows = []
    for k in range(3000):
        x = [float(rng.randrange(3)), rng.random(), rng.gauss(0, 5), 7.0]
        rows.append((f"user{k}", int((x[1] > 0.7) != (rng.random() < 0.1)), Vectors.dense(x)))
    return spark.createDataFrame(rows, ["msno", "is_churn", "features"]).withColumn("is_churn", F.col("is_churn").cast("int")).checkpoint()


@pytest.mark.parametrize("rows_at_once", [100, 5000])
def test_large_trees_are_grown_in_parts(users, rows_at_once):
    trees = models.bagged_trees()
    trees.rows_at_once = rows_at_once
    model = trees.fit(users)
    # The calling process knows the upper nodes only; each part below has few rows.
    assert sum(len(top.kind) for top in model.tops) <= 10 * 6 * 3000 / rows_at_once + 10
    assert (model.parts.count() > 100) == (rows_at_once == 100)
    scored = models.churn_probability(model.transform(users))
    assert scored.count() == users.count() and scored.columns == [*users.columns, "probability", "prediction"]
    # Every tree knows the rows of its own sample, about two thirds of all.
    assert scored.where("prediction = is_churn").count() > 0.97 * users.count()
    assert scored.exceptAll(models.churn_probability(trees.fit(users.repartition(5)).transform(users))).count() == 0
