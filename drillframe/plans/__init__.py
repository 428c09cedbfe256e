"""Spark jobs, organized by domain.

Each package contains DataFrame transformations, jobs that write to an output directory, and a
``queries`` module whose functions take ``(spark, data_dir)`` and read a directory of Parquet
tables. Queries that can be expressed in SQL have a reference statement in ``sql/``, which the
tests validate them against.
"""
