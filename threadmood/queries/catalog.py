"""Catalog of the named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from threadmood.queries import (
    collection,
    communities,
    content,
    dashboard,
    history,
    imports,
    learning,
    live,
    models,
    scoring,
    series,
)

_QUERY_MODULES = (
    collection,
    imports,
    scoring,
    history,
    series,
    dashboard,
    communities,
    content,
    models,
    learning,
    live,
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB statement, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def named_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function in the query modules, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
