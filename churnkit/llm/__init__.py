"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator (a function from DataFrames to a DataFrame) and
the job that applies it to a folder of tables.  Nothing outside this subpackage
imports it.
"""
