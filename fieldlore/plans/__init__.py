"""Batch jobs and reports.

Each is a function that takes ``(spark, input_dir, settings)`` and returns a DataFrame. Jobs
complete all writes before returning. Reports write nothing to the output directory.

Each ``x_sql`` module holds DuckDB reference queries used to test the results of module ``x``.
"""
