"""Batch job definitions.

A job takes a SparkSession and the input data directory and returns its result. Jobs that write
output also take ``output_dir``, which defaults to a new directory in the shared workspace.
Each ``*_sql`` module holds DuckDB SQL reference implementations of the matching module's jobs,
which the tests compare against.
"""
