"""Predefined queries over a directory of loan tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output accept
an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``; input tables are never modified.
Each module has a matching ``_sql`` module with DuckDB SQL for the exact queries, used as a reference in tests.
"""
