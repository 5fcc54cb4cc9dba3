"""Text column expressions, and helpers that isolate input columns from temporary ones."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # ``lower`` is much faster than ``translate`` and is equivalent for ASCII-only text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def wrap(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``temp_cols``."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap(wrapped: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``wrap`` and add ``result_cols``, replacing matching names."""
    names = wrapped.schema["row"].dataType.names
    # Spark column names are case-insensitive, so also replace columns that differ only in case.
    retained_names = (
        name for name in names if name in result_cols or name.lower() not in result_cols
    )
    columns = {name: F.col("row")[name] for name in retained_names} | result_cols
    return wrapped.select(*(column.alias(name) for name, column in columns.items()))
