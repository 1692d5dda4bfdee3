"""Query registry that maps names to the public functions of this package's query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallydock.queries import audits, files, finance, loads, modelling, schemas, streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (loads, files, schemas, audits, modelling, finance, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
