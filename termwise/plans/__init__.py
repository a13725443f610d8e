"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output take a ``workspace``, which defaults to a new one in the shared
directory. Each module has a matching ``*_sql.py`` with reference implementations in DuckDB SQL,
which the tests compare results against.
"""
