"""Batch jobs: each reads the input tables, applies operators and returns a DataFrame.

A job takes the Spark session and ``tables_dir``, the directory of the input tables. A job that
writes its result also takes ``output_dir``, overwrites its previous output there, and returns the
written rows. Without ``output_dir``, it writes to a new directory under ``spark.checkpoint.dir``.
"""
