"""Predefined queries over a directory of landed tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data also take
`output`, which defaults to a new directory in the shared workspace. Each query module has a
companion `*_sql` module with DuckDB reference SQL that the tests compare results against.
"""
