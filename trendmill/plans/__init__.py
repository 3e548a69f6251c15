"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory holds the tables listed in ``trendmill.sources.tables.TABLE_SCHEMAS``. A job that
writes tables or reports uses a new scratch directory (see ``trendmill.sources.scratch``) and
returns what it wrote. To keep the output, call the underlying function or class with a directory.
"""
