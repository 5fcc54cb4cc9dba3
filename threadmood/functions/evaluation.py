"""Helpers that avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap an expression so downstream filters reuse its value instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression at each
    reference. It cannot inline the output of ``explode``, so an expensive parse runs only once.
    """
    return F.explode_outer(F.array(column))
