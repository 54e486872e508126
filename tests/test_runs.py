"""Jobs on several inputs, repeated runs, and inputs at the edge of a rule."""

import datetime as dt
import math
import os
import shutil
from churnkit.plans import build_jobs, feature_jobs, model_jobs, profile_jobs, stream_jobs
from churnkit.sources.tables import read_input

INPUTS = ["members", "transactions", "user_logs", "churn_labels", "submission"]


def rows(df):
    return sorted(map(str, df.collect()))


def copy_of(folder, target):
    """A folder of its own with the same raw tables."""
    os.makedirs(target)
    for name in INPUTS:
        # Without the permissions: the original may be read-only, and tests write over the copy.
        shutil.copyfile(os.path.join(folder, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return str(target)


def test_saved_results_outlive_later_runs(spark, small_dir, odd_dir):
    first = feature_jobs.user_features(spark, small_dir)
    expected = rows(first)
    other = feature_jobs.user_features(spark, odd_dir)
    again = feature_jobs.user_features(spark, small_dir)
    assert rows(first) == rows(again) == expected != rows(other)
    assert feature_jobs.newest_saved(spark, "user_features", small_dir).inputFiles() == again.inputFiles()
    assert feature_jobs.newest_saved(spark, "user_features", "/no/such/folder") is None


def test_csv_inputs_give_the_same_features(spark, small_dir, tmp_path):
    for name in INPUTS:
        read_input(spark, small_dir, name).coalesce(1).write.option("header", True).csv(str(tmp_path / f"{name}.csv"))
    assert rows(feature_jobs.feature_table(spark, str(tmp_path))) == rows(feature_jobs.feature_table(spark, small_dir))


def test_an_id_of_white_space_is_missing(spark, small_dir, tmp_path):
    folder = copy_of(small_dir, tmp_path / "in")
    submission = read_input(spark, small_dir, "submission")
    blank = spark.createDataFrame([("\t", 0), (" \n", 0), ("", 0), ("x", 0)], submission.schema)
    os.remove(os.path.join(folder, "submission.parquet"))
    blank.write.parquet(os.path.join(folder, "submission.parquet"))
    found = build_jobs.raw_ingest_validation(spark, folder).where("table_name = 'submission' AND rule = 'missing_msno'")
    assert [r.bad_rows for r in found.collect()] == [3]


def test_an_empty_id_is_nobody(spark, small_dir):
    assert profile_jobs.user_history_lookup(spark, small_dir, "").count() == 0
    assert profile_jobs.user_first_transactions(spark, small_dir, "").count() == 0


def test_previews_and_samples_equal_those_of_the_whole_table(spark, small_dir):
    whole = {r.msno: str(r) for r in feature_jobs.feature_table(spark, small_dir).collect()}
    preview = profile_jobs.preview_rows(spark, small_dir).collect()
    assert [r.msno for r in preview] == sorted(whole)[:5]
    sample = profile_jobs.sample_users(spark, small_dir, n=7, seed=3).collect()
    assert len({r.msno for r in sample}) == 7
    assert all(str(r) == whole[r.msno] for r in preview + sample)


def test_stream_jobs_go_on_where_they_were(spark, small_dir, tmp_path):
    """Files that arrive between two runs of a job are added to what it had counted."""
    logs = read_input(spark, small_dir, "user_logs").repartition(4)
    folder, landing = str(tmp_path), str(tmp_path / "user_logs.parquet")
    early, late = logs.where("date % 2 = 0"), logs.where("date % 2 = 1")
    early.write.parquet(landing)
    assert rows(stream_jobs.streaming_usage_rollup(spark, folder)) == rows(feature_jobs.usage_rollup(spark, folder))
    stream_jobs.streaming_daily_listening(spark, folder)
    late.write.mode("append").parquet(landing)
    assert rows(stream_jobs.streaming_usage_rollup(spark, folder)) == rows(feature_jobs.usage_rollup(spark, folder))
    days = stream_jobs.streaming_daily_listening(spark, folder).agg({"log_rows": "sum"}).first()[0]
    again = stream_jobs.streaming_daily_listening(spark, folder).agg({"log_rows": "sum"}).first()[0]
    kept = stream_jobs.streaming_daily_listening(spark, small_dir).agg({"log_rows": "sum"}).first()[0]
    assert days == again == kept


def test_a_stream_job_starts_afresh_when_a_file_it_read_has_changed(spark, small_dir, tmp_path):
    logs, landing = read_input(spark, small_dir, "user_logs"), str(tmp_path / "user_logs.parquet")
    logs.limit(100).coalesce(1).write.parquet(landing)
    stream_jobs.streaming_daily_listening(spark, str(tmp_path))
    spark.read.parquet(small_dir + "/user_logs.parquet").write.mode("overwrite").parquet(landing)
    days = stream_jobs.streaming_daily_listening(spark, str(tmp_path)).agg({"log_rows": "sum"}).first()[0]
    assert days == stream_jobs.streaming_daily_listening(spark, small_dir).agg({"log_rows": "sum"}).first()[0]


def test_a_study_is_reused_for_the_same_tables_only(spark, small_dir, tmp_path):
    folder = copy_of(small_dir, tmp_path / "in")
    before = model_jobs.study_runs(spark, folder)
    assert model_jobs.study_runs(spark, folder) == before
    labels = read_input(spark, small_dir, "churn_labels").limit(500).toPandas()
    labels.astype({"is_churn": "int32"}).to_parquet(os.path.join(folder, "churn_labels.parquet"), index=False)
    assert model_jobs.study_runs(spark, folder) != before
