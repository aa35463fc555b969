"""Batch jobs: each reads its tables from a data folder, runs operators and returns a DataFrame.

Every job takes ``(spark, data_dir)``. Jobs that write data also take an ``output`` folder, which
defaults to a new folder under ``spark.checkpoint.dir``.

``sql/`` contains a DuckDB reference query for each exact (non-approximate) job, used by the tests.
"""
