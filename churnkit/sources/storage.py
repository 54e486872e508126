"""Small file-system helpers over Hadoop's FileSystem API (any cluster store)."""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (its job committed a _SUCCESS marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def file_states(spark: SparkSession, path: str) -> dict[str, str]:
    """Every file under ``path`` with its size and modification time; no data is read."""
    fs, hpath = _fs(spark, path)
    files, states = fs.listFiles(hpath, True), {}
    while files.hasNext():
        st = files.next()
        states[st.getPath().toString()] = f"{st.getLen()}|{st.getModificationTime()}"
    return states


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the files under ``paths`` (names, sizes, modification times).

    Results that are kept per fingerprint are never reused for other inputs.
    """
    parts = [f"{name}|{state}" for path in paths for name, state in file_states(spark, path).items()]
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a table: all under ``path`` but hidden ones."""
    root = _fs(spark, path)[1].toUri().getPath()
    inner = lambda name: name.split(root, 1)[-1].strip("/").split("/")
    return sorted(f for f in file_states(spark, path) if not any(part[:1] in ("_", ".") for part in inner(f)))


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, compressed or not."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(hpath)
    stream = fs.open(hpath)
    try:
        text = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()
    return (line or "").removeprefix("\ufeff")


def swap_in(spark: SparkSession, new: str, path: str) -> None:
    """Make the finished table ``new``, a hidden folder in ``path``, the content of ``path``.

    What was there moves to ``path/_earlier/<time>``, where it stays readable.
    """
    fs, hpath = _fs(spark, path)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    visible = lambda folder: [s.getPath() for s in fs.listStatus(jpath(folder)) if not s.getPath().getName().startswith(("_earlier", "_new"))]
    earlier = f"{path}/_earlier/{time.time_ns()}"
    fs.mkdirs(jpath(earlier))
    for target, parts in ((earlier, visible(path)), (path, visible(new))):
        for part in sorted(parts, key=lambda p: p.getName() == "_SUCCESS"):
            if not fs.rename(part, jpath(f"{target}/{part.getName()}")):
                raise OSError(f"could not move {part.toString()} to {target}")


def newest_run(spark: SparkSession, root: str, part: str = "") -> str | None:
    """The last folder under ``root`` whose table (or whose ``part``) was fully written."""
    if not exists(spark, root):
        return None
    fs, hpath = _fs(spark, root)
    runs = sorted((s.getPath().toString() for s in fs.listStatus(hpath)), reverse=True)
    return next((run for run in runs if is_complete(spark, f"{run}/{part}")), None)
