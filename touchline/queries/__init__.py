"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables use a new scratch directory and compute their results from the written data.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL. The library never
runs that SQL; the tests use it as an independent cross-check.
"""
