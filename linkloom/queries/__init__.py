"""Predefined queries over a directory of input tables. Each is a function of (spark, folder).

Each module has a companion `*_sql` module with DuckDB reference queries to verify exact results independently.
"""
