"""Predefined queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL queries, which
the tests use as reference implementations for the Spark plans.
"""
