"""Prebuilt jobs and reports over the tables in :mod:`tallyworks.sources.catalog`.

Each takes a SparkSession and a source directory, and returns a DataFrame. Jobs that write data also accept an
``output`` location, which defaults to a new directory under ``spark.checkpoint.dir``.

Modules ending in ``_sql`` contain equivalent DuckDB queries, which the tests compare with the Spark results.
"""
