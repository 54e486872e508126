"""Declared-schema reads of CSV exports and text-to-number conversion."""

import os

import pytest
from churnkit.sources.tables import read_csv_table, read_input, write_table


def test_csv_round_trip(spark, small_dir, scratch):
    logs = read_input(spark, small_dir, "user_logs")
    path = os.path.join(scratch, "logs_csv")
    logs.write.option("header", True).csv(path)
    back = read_csv_table(spark, path, "user_logs")
    assert back.schema == logs.schema
    assert back.exceptAll(logs).count() == 0 and logs.exceptAll(back).count() == 0


def test_csv_keeps_every_character(spark, scratch):
    path = os.path.join(scratch, "labels.csv")
    # Made-up export: columns in another order, odd ids, an empty label, an empty id and no id.
    with open(path, "w", newline="") as fh:
        fh.write('is_churn,msno\n1," a,b "\n,"say ""hi""\nthere"\n0,""\n1,\n0,x+/=\n')
    rows = {(r["msno"], r["is_churn"]) for r in read_csv_table(spark, path, "churn_labels").collect()}
    assert rows == {(" a,b ", 1), ('say "hi"\nthere', None), ("", 0), (None, 1), ("x+/=", 0)}


def test_csv_malformed_row_fails(spark, scratch):
    path = os.path.join(scratch, "labels.csv")
    with open(path, "w") as fh:
        # Made-up export with a label that is not a number.
        fh.write("msno,is_churn\nabc=,1\nxyz=,yes\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, "churn_labels").collect()


def test_saved_table_round_trip(spark, small_dir, scratch):
    labels = read_input(spark, small_dir, "churn_labels")
    path = os.path.join(scratch, "saved")
    write_table(labels, path)
    write_table(labels, path)  # replacing an earlier copy
    assert spark.read.parquet(path).count() == labels.count()


def test_a_replaced_table_keeps_its_earlier_copy(spark, scratch):
    path = os.path.join(scratch, "saved")
    write_table(spark.range(3), path)
    write_table(spark.read.parquet(path).selectExpr("id + 10 as id"), path)     # reads what it replaces
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [10, 11, 12]
    (earlier,) = os.listdir(os.path.join(path, "_earlier"))
    assert spark.read.parquet(os.path.join(path, "_earlier", earlier)).count() == 3
    other = os.path.join(scratch, "notes")
    os.makedirs(other)
    with pytest.raises(Exception):
        write_table(spark.range(3), other)
    assert os.listdir(other) == []


def test_csv_files_may_order_their_columns_differently(spark, scratch):
    folder = os.path.join(scratch, "churn_labels.csv")
    os.makedirs(folder)
    # Made-up export in three files, one of them without rows.
    for name, text in (("a", "msno,is_churn\nu1,1\n"), ("b", "is_churn,note,msno\n0,7,u2\n"), ("c", "is_churn,msno\n")):
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(text)
    for line_breaks in (True, False):
        rows = read_csv_table(spark, folder, "churn_labels", line_breaks=line_breaks).collect()
        assert {tuple(r) for r in rows} == {("u1", 1), ("u2", 0)}
