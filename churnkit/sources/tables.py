"""Declared-schema scans of the raw inputs and saving/loading of stage tables."""

from __future__ import annotations

import csv
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.schemas import INPUT_SCHEMAS
from churnkit.sources.storage import data_files, exists, first_line, is_complete, swap_in


# Stands for an empty unquoted field while a CSV file is parsed; no text holds it.
NO_FIELD = "\0"


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir \
        else f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail unless every declared column exists with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def input_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where the raw table ``name`` is: its Parquet table or, if there is none, its CSV export."""
    path = table_path(base_dir, name)
    exported = path.removesuffix(".parquet") + ".csv"
    return exported if not exists(spark, path) and exists(spark, exported) else path


def read_input(spark: SparkSession, base_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw input with its declared schema.

    With ``validate`` the file footer is compared with the declared schema
    first (metadata only, no data scan), so a type or column mismatch fails
    the job instead of turning into NULLs.  A folder that has ``<name>.csv`` and
    no Parquet table of that name is read from the CSV export.
    """
    schema = INPUT_SCHEMAS[name]
    path = input_path(spark, base_dir, name)
    if path.endswith(".csv"):
        return read_csv_table(spark, path, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str, infer: bool = False,
                   line_breaks: bool | None = None) -> DataFrame:
    """Read a headed CSV export of a raw input.

    By default columns have their declared types, found by header name, and a malformed
    row fails the read.  Each file of an export may have its columns in an order of its own.
    An empty field is NULL and a quoted empty one is empty text.  Quoted text may hold line
    breaks, so a file with quotes is read by one task, and others by many.  ``line_breaks``
    says whether there are any, which saves the search for quotes.  ``infer`` asks Spark to infer types instead, as an
    exploratory mode.
    """
    if infer:
        return spark.read.option("header", True).option("escape", '"').option("inferSchema", True).csv(path)
    declared = INPUT_SCHEMAS[name]

    def read(files: list[str], header: tuple[str, ...]) -> DataFrame:
        if missing := set(declared.names) - set(header):
            raise SchemaMismatch(f"{name}: missing column {', '.join(sorted(missing))}")
        schema = T.StructType([declared[c] if c in declared.names else T.StructField(c, T.StringType()) for c in header])
        return csv_reader(spark, files, line_breaks).schema(schema).option("enforceSchema", False).option(
            "mode", "FAILFAST").csv(files).select(*declared.names)

    return read_by_header(spark, path, read)


def may_hold_line_breaks(spark: SparkSession, files: list[str]) -> bool:
    """Whether CSV files have to be parsed from their start: only then can a row go over several lines.

    So it is with a quote anywhere, and with carriage returns or blank lines, which mean
    different things when a file is read line by line.
    """
    unsure = F.col("value").rlike(r'["\r]|^[\x00-\x20]*$')
    return not spark.read.option("lineSep", "\n").text(files).where(unsure).isEmpty()


def csv_reader(spark: SparkSession, files: list[str], line_breaks: bool | None = None) -> DataFrameReader:
    """A reader of headed CSV ``files`` that keeps every character of a text."""
    if line_breaks is None:
        line_breaks = may_hold_line_breaks(spark, files)
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
            .option("nullValue", NO_FIELD))


def read_by_header(spark: SparkSession, path: str, read: Callable[[list[str], tuple[str, ...]], DataFrame]) -> DataFrame:
    """The union of ``read(files, header)`` over the files of a CSV export with equal headers."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in data_files(spark, path):
        line = first_line(spark, file)
        if line:                # an empty file holds no rows and no header
            groups.setdefault(tuple(next(csv.reader([line]))), []).append(file)
    if not groups:
        raise SchemaMismatch(f"no file with a header in {path}")
    return reduce(DataFrame.unionByName, [read(files, header) for header, files in groups.items()])


@dataclass(frozen=True)
class ChurnInputs:
    """The five raw inputs of the churn study."""

    members: DataFrame
    transactions: DataFrame
    user_logs: DataFrame
    churn_labels: DataFrame
    submission: DataFrame


def load_inputs(spark: SparkSession, base_dir: str, validate: bool = True) -> ChurnInputs:
    """Read all five raw inputs from ``base_dir`` with declared schemas."""
    return ChurnInputs(**{table.name: read_input(spark, base_dir, table.name, validate)
                          for table in fields(ChurnInputs)})


def read_listening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole listening history: the current log table and the one of earlier months."""
    return read_input(spark, base_dir, "user_logs").unionByName(
        read_input(spark, base_dir, "user_logs_history"))


def write_table(df: DataFrame, path: str) -> None:
    """Save a table as Parquet in ``path``, in place of a table saved there before.

    The new table is written in full before it takes its place, so ``df`` may read the one
    that it replaces.  Nothing is deleted: the earlier copy moves to ``path/_earlier/<time>``.
    A folder that is not a finished table is left alone, and the write fails.
    """
    if not is_complete(spark := df.sparkSession, path):
        df.write.parquet(path)
        return
    new = f"{path.rstrip('/')}/_new-{uuid.uuid4().hex}"
    df.write.parquet(new)
    swap_in(spark, new, path.rstrip("/"))


def read_saved(spark: SparkSession, path: str) -> DataFrame:
    """Resume from a table saved with :func:`write_table`."""
    return spark.read.parquet(path)
