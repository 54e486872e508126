"""The command-line runner and the shared work folder."""

import os

import pytest

from churnkit.__main__ import main
from churnkit.session import shared_root, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    assert work_path(spark, "tables", "x").startswith(root.rstrip("/") + "/churnkit/")
    assert work_path(spark, "a", unique=True) != work_path(spark, "a", unique=True)


def test_runner_writes_the_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "out")
    main(["feature_jobs.churn_by_auto_renew", small_dir, out])
    got = spark.read.parquet(out)
    assert got.columns == ["is_auto_renew_mode", "users", "churners", "churn_rate", "mean_total_secs"]
    assert got.count() >= 1


def test_runner_rejects_unknown_modules(small_dir, scratch):
    with pytest.raises(SystemExit):
        main(["os.remove", small_dir, os.path.join(scratch, "out")])
