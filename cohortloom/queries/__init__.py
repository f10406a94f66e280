"""Predefined queries over a data folder, each a function of `(spark, data_dir)`.

A data folder contains the tables defined in `cohortloom.sources.tables`. Queries that write side
outputs accept an `out` folder, which defaults to a temporary location that lasts for the lifetime
of the application. The `*_sql` modules provide equivalent DuckDB reference queries for the tests.
"""
