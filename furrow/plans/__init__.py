"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

A module's `_sql` counterpart holds the DuckDB reference queries that the tests compare the job output against.
"""
