"""Named queries: each takes a SparkSession and a folder of input tables, and returns a DataFrame.

A query calls an operator or a job with fixed arguments. Where plain SQL can express the result, the
equivalent DuckDB statement is defined next to it as ``<NAME>_SQL``, and the tests compare the two.
"""
