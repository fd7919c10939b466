"""Predefined queries over a directory of Parquet tables. Each is a function taking ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with independent DuckDB SQL reference implementations used by the tests.
"""
