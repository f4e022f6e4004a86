"""Predefined queries over a data directory that holds the standard tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and runs operators or an end-to-end job with default settings. Jobs
write their outputs to scratch space. Where the result can be expressed in SQL, a ``*_SQL`` constant next to
the query provides a DuckDB reference implementation, and the tests compare the two.
"""
