"""Batch jobs.

Each job takes a SparkSession and an input table directory and returns its main result. Jobs that
write output also take ``out_dir``, which defaults to a new scratch directory. The ``*_sql`` modules
contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
