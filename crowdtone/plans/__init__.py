"""Predefined queries over a directory of landed tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables, progress or
models also accept an output ``folder``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
