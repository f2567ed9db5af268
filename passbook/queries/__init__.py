"""Predefined queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Queries that run a job write its output under ``spark.checkpoint.dir`` and read the result back. Where a query
can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the DuckDB equivalent,
and the tests assert that both return the same result.
"""
