"""Predefined queries. Each takes a SparkSession and the extract archive directory and returns a DataFrame.

Every call recomputes from the raw tables and writes any tables it must persist to scratch storage.
The SQL files in this package are independent DuckDB reference implementations; see ``crosscheck``.
"""
