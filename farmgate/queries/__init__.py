"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query runs an operator or job with fixed parameters. Queries that write data use a scratch lake
and return the output read back from it. Each module has a companion ``<module>_sql`` with the
equivalent DuckDB SQL, which the tests use as a reference.
"""
