"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Each operator takes and returns DataFrames,
reads only the columns listed in its docstring, and truncates lineage by materializing tables under
``spark.checkpoint.dir``, so losing an executor only requires retrying its running tasks.
"""
