"""Batch jobs. Each takes ``(spark, data_dir)``, reads the tables in that directory and returns its result.

Jobs that write also take ``out_dir``, which defaults to a new directory under the cluster's shared directory.
Each job module has a matching ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
