import os

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0.6 * before < len(kept) <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept


def test_found_languages_reach_the_packed_sequences(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    mistaken = docs.where("lang = 'de'").agg({"doc_id": "min"}).first()[0]
    # A German document that is made to declare English, and a text without letters.
    docs = docs.selectExpr("doc_id", "text", f"if(doc_id = {mistaken}, 'en', lang) AS lang", "source", "n_chars").union(
        spark.createDataFrame([(-5, "?? 12", "en", "x", 5)], docs.schema))
    stages = dict(corpus_pipeline.STAGES)
    packed = stages["packing"](spark, stages["language"](spark, docs, small_dir), small_dir)
    found = {r.doc_id: r.lang for r in packed.select("doc_id", "lang").collect()}
    assert found[mistaken] == "de" and -5 not in found and len(found) == docs.count() - 1
