"""Composed jobs and the named queries, each a function of
``(spark, tables_dir)`` that reads the stored tables and returns a DataFrame."""
