"""Batch jobs for the listing service.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept a working
directory, ``base_dir``; if it is omitted, each call uses a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain independent DuckDB reference queries for the same results.
"""
