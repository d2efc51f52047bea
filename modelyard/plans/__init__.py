"""Batch jobs over the named tables, with one package per domain.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
also take ``output_dir``, which defaults to a new shared directory. A ``.sql`` file next to a job
contains the equivalent DuckDB query, and the tests compare their results.
"""
