"""Runnable jobs: each reads the raw tables under a folder and returns a DataFrame.

A job takes ``(spark, base_dir)``, where ``base_dir`` holds the raw tables as
``<name>.parquet``, and performs the steps a data team runs in production
(declared-schema reads, saving stage outputs under the shared folder named by
``spark.checkpoint.dir``).
"""
