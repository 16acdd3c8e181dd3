"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crowdtone.plans import (
    audience,
    emotions,
    entities,
    ingest,
    learning,
    operations,
    scores,
    sentiment,
    streams,
    tables,
    words,
)

_QUERY_MODULES = (
    ingest,
    scores,
    tables,
    streams,
    sentiment,
    entities,
    emotions,
    words,
    audience,
    operations,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
