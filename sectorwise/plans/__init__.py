"""Predefined queries over a directory of stored tables. Each is a function that takes ``(spark, data_dir)``.

Queries that run a job write to a temporary directory; call the job directly to keep its output. Each query module
has a matching ``*_sql`` module with independent DuckDB SQL reference implementations for the tests.
"""
