"""Entry points that run each job and report with default settings: ``query(spark, data_dir) -> DataFrame``.

Queries write any output to a new directory under ``spark.checkpoint.dir``. To use custom dates or output
paths, call the underlying job in ``plans``, ``reports`` or ``streaming``.

A constant ending in ``_SQL`` is the DuckDB reference implementation of the query above it, without any
scalability optimisations. The tests compare each query's result with that of its reference SQL.
"""
