"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.errors import InputError
from tickloom.plans import drift, features, ingest, models, monitoring, store, training

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (ingest, features, store, training, models, drift, monitoring)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Return the query called `name`, or raise `InputError` listing the available queries."""
    queries = get_all_queries()
    if name not in queries:
        raise InputError(
            f"there is no query '{name}'; choose from: {', '.join(queries)}"
        )
    return queries[name]
