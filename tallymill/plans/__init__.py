"""Predefined reports over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Any other arguments are optional. Reports that write output take a ``database`` or an ``output_dir``;
by default they write to the application's scratch directory, which is deleted on exit.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB queries, used as an independent check.
"""
