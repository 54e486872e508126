"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast under a size check) and a fixed time zone so
# that dates never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Reliable checkpoints are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "churnkit",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if master and master.startswith("local"):
        # In local mode the driver JVM is the only executor.
        builder = builder.config("spark.driver.memory", conf.get("spark.driver.memory", "16g"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, stage outputs and saved tables go there, so every executor
    sees them and they survive the loss of any one machine.  When the setting
    is absent on a local session a fresh folder is made and registered; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="churnkit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` appends a fresh run id."""
    pieces = ["churnkit", *parts] + ([uuid.uuid4().hex] if unique else [])
    return "/".join([shared_root(spark)] + [p.strip("/") for p in pieces])


def run_path(spark: SparkSession, name: str, base_dir: str) -> str:
    """A new folder for the results ``name`` of one run over the tables in ``base_dir``.

    Runs never share a folder, so a result stays readable whatever runs later.  Folder
    names sort by time: :func:`churnkit.sources.storage.newest_run` finds the last one.
    """
    return f"{runs_root(spark, name, base_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def runs_root(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder that holds all runs of ``name`` over the tables in ``base_dir``."""
    return work_path(spark, "runs", name, input_key(base_dir))


def input_key(base_dir: str) -> str:
    """A short folder name that stands for an input folder."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used before a table is read many times (model fits, multi-pass profiles),
    so a lost executor costs a re-read of the checkpoint, not a rebuild.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
