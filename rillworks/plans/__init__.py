"""Preconfigured runs of the jobs and reports over a directory of tables.

Each plan is a function of `(spark, data_dir)`. It selects the input tables and batching strategy,
runs the job to completion and returns the result, with timestamps as UTC wall-clock values.
"""
