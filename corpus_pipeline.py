"""From raw documents to packed training sequences, one stage after another.

Every stage takes what the stage before it kept, is written as Parquet and read again, so
a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.llm import exact_dedup, language_id, packing, simhash_dedup, toxicity
from churnkit.llm.common import bound_batches, read_table, stored, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model learnt from the labels."""
    bound_batches(spark)
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are in some language, which ``lang`` names from here on if it has a name."""
    bound_batches(spark)
    return language_id.keep_known_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every distinct text."""
    bound_batches(spark)
    return exact_dedup.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    bound_batches(spark)
    return simhash_dedup.keep_one_of_each(docs, words=3, max_bits=3)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token sequences to train on; ``lang`` tells each piece's language, to weigh languages by."""
    bound_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), passed_on=("lang",))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", known_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
