"""Predefined queries: each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write output accept a ``folder``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same folder overwrites, resumes or merges, depending on the job.
Each ``*_sql`` module defines the equivalent queries in DuckDB SQL, and the tests compare the results.
"""
