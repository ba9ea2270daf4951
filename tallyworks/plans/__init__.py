"""Jobs and reports, with one package per domain.

In each package, `jobs` holds the entry points that take `(spark, data_dir)`. The other modules transform
DataFrames, and `plain_sql` provides the DuckDB reference queries that the tests compare against.
"""
