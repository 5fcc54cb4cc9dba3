"""Sentiment analytics over archives of forum posts, built on PySpark."""

__version__ = "0.1.0"
