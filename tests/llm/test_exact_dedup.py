import hashlib

from pyspark.sql import functions as F

from churnkit.llm.exact_dedup import drop_copies, fold_ascii_case, mark_copies, merge_runs

ROWS = [(1, "Same Text"), (2, "same text"), (5, "SAME TEXT"), (3, None), (4, ""), (6, "É"), (7, "é"),
        (8, "long " * 50_000), (9, "LONG " * 50_000), (None, "same text"), (7, "é")]


def test_every_row_learns_which_copy_stays(documents):
    for keep, best in (("largest", max), ("smallest", min)):
        found = mark_copies(documents(ROWS).repartition(7), keep).collect()
        assert len(found) == len(ROWS)
        upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        groups = {}
        for doc_id, text in ROWS:
            groups.setdefault(hashlib.sha256((text or "").translate(upper).encode()).hexdigest(), []).append(doc_id)
        for row in found:
            group = groups[row.text_sha256]
            assert row.keep_id == best(i for i in group if i is not None)
            assert row.group_size == len(group)
            assert row.kept == (row.doc_id == row.keep_id)


def test_many_runs_merge_in_rounds(spark):
    rows = spark.range(0, 6000, numPartitions=1).selectExpr(
        "id as doc_id", "cast(cast(id % 3 as string) as binary) as digest", "1 as n_bytes", "0L as check", "cast(id % 700 as int) as run")
    found = {r.keep_id: r.group_size for r in merge_runs(rows, "smallest").collect()}
    assert found == {0: 2000, 1: 2000, 2: 2000}


def test_one_row_of_each_text_stays_with_all_columns(documents):
    docs = documents(ROWS)
    kept = drop_copies(docs, "largest")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7, 9]


def test_rows_without_an_id_stay_only_among_themselves(spark, documents):
    docs = documents([(None, "a"), (4, "A"), (9, "a"), (None, "b"), (None, "B")])
    for keep, best in (("smallest", 4), ("largest", 9)):
        named = {r.keep_id for r in mark_copies(docs, keep).collect()}
        kept = drop_copies(docs, keep).collect()
        assert named == {best, None} == {r.doc_id for r in kept}
        assert len(kept) == 2


def test_only_ascii_letters_fold(documents):
    kelvin_sign = "\u212a"
    row = documents([(1, f"ÀZa{kelvin_sign}")]).select(fold_ascii_case(F.col("text"))).first()
    assert row[0] == f"Àza{kelvin_sign}"


def test_empty_table(documents):
    assert mark_copies(documents([])).count() == 0
    assert drop_copies(documents([])).count() == 0
