"""Predefined queries over a directory of the standard tables.

Each takes a SparkSession and the directory, and returns a DataFrame. Queries that also write files
use a new job directory; call the wrapped function to set the output path yourself. Each `_sql`
module holds DuckDB reference queries for its sibling module, which the tests compare against.
"""
