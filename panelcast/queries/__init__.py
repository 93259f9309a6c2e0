"""Predefined queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that run a full job write its output to a scratch directory. Each module has a companion ``<module>_sql``
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
