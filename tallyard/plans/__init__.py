"""Analyses for each subject area, composed from the operators.

Each subject area has transformations that take and return DataFrames, and a ``queries`` module whose
functions take a SparkSession and a data directory. Jobs that write tables also take an output path.
The ``sql`` directories hold equivalent DuckDB queries, which the tests compare results against.
"""
