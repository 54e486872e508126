"""Jobs for restartable builds and validated ingestion."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from churnkit.plans import stages
from churnkit.session import work_path
from churnkit.sources.tables import load_inputs, table_path

log = logging.getLogger(__name__)

FEATURE_INPUTS = ["churn_labels", "members", "user_logs", "transactions"]
# Raise this when a stage computes something else: stored stages are then built anew.
STAGE_LOGIC = 3


def feature_stage_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run (or resume) the staged feature build for these inputs and return the feature table.

    Stage outputs live under a folder named by a fingerprint of the input
    files, so a later run over the same inputs resumes from whatever stages
    finished, and a run over changed inputs starts afresh.
    """
    fp = stages.input_fingerprint(spark, base_dir, FEATURE_INPUTS)
    store = stages.StageStore(spark, work_path(spark, "stages", f"{fp}-{STAGE_LOGIC}"))
    return stages.staged_feature_build(store, load_inputs(spark, base_dir))


INGEST_TABLES = ["members", "transactions", "user_logs", "churn_labels", "submission"]


def raw_ingest_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the five raw inputs; save clean and quarantined rows; return rule counts."""
    output = work_path(spark, "ingest", unique=True)
    parts = [stages.validate_table(spark, name, table_path(base_dir, name), output)
             for name in INGEST_TABLES]
    log.info("clean and quarantined tables are in %s", output)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
