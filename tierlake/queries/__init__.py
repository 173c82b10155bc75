"""Predefined queries that run the jobs on a directory of extracts.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
tables or checkpoints use a new directory under ``spark.checkpoint.dir``. Where the result can be
expressed in plain SQL, the ``*_SQL`` constant next to the function holds the DuckDB equivalent, and the
tests compare the two.
"""
