"""Batch jobs that compute a result from a directory of input tables.

Every job is called as ``job(spark, data_dir, **options)`` and accepts the `Workspace` options:

- ``out_dir``: the directory that tables are written to. Completed tables in it are reused, so jobs with the same
  ``out_dir`` avoid recomputing them. Defaults to a new directory under ``spark.checkpoint.dir``.
- ``settings``: the spans, windows and bounds to use.

A job materialises the tables that it publishes or reads more than once, and returns its result as a lazy DataFrame.
The ``sql`` directory contains equivalent queries in plain SQL.
"""
