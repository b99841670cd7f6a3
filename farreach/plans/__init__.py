"""Predefined analyses of a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan specifies the input tables and parameters and delegates to the operators, models and jobs. Plans that
persist data accept an ``output`` directory to resume from, and default to a new one under ``spark.checkpoint.dir``.
Each companion ``*_sql`` module provides equivalent DuckDB queries for the results that can be expressed in SQL.
"""
