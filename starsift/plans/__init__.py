"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)``.

Queries that run a full job store its lake, topics and models in a new scratch directory and
return the job's output. A query module's companion ``*_sql`` module defines equivalent DuckDB
SQL queries, which the tests use as a reference.
"""
