"""Predefined reports and jobs over a directory of Parquet tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write output also take
an ``output_dir``, which defaults to a new directory on shared storage. Plans that can be expressed
in plain SQL have a DuckDB reference query, and the tests check that the results match.
"""
