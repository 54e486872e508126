"""Run one job from the command line and save its result.

    python -m churnkit <module>.<job> <tables_folder> <output_folder> [--master local[8]]

``<module>`` is one of the job modules in ``churnkit.plans`` (feature_jobs,
label_jobs, profile_jobs, model_jobs, build_jobs, stream_jobs, cohort_jobs, campaign_jobs), for example
``python -m churnkit feature_jobs.user_features /data/churn /data/out/features``.
The result is written as Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from churnkit.session import build_session

MODULES = ["feature_jobs", "label_jobs", "profile_jobs", "model_jobs", "build_jobs", "stream_jobs", "cohort_jobs",
           "campaign_jobs"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, e.g. feature_jobs.user_features")
    parser.add_argument("tables", help="folder holding <name>.parquet raw tables")
    parser.add_argument("output", help="folder for the result (Parquet); must not exist yet")
    parser.add_argument("--master", default=None, help="Spark master; spark-submit sets it otherwise")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.partition(".")
    if module_name not in MODULES or not job_name:
        parser.error(f"job must be <module>.<job> with module in {', '.join(MODULES)}")
    job = getattr(importlib.import_module(f"churnkit.plans.{module_name}"), job_name)
    spark = build_session(args.master)
    job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
