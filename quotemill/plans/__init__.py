"""Batch jobs and queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide independent reference implementations in DuckDB SQL for the tests to compare against.
"""
