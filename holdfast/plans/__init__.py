"""Churn jobs that apply the operators to the telecom tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql``
module holds DuckDB reference queries for the matching job module, and the tests compare the results.
"""
