"""Predefined queries. Each is a function that takes a Spark session and the directory of the input tables.

Queries only wire tables to the operators and jobs in the other packages. Any output is written to a new directory
under the session's checkpoint directory, unless the caller passes one as `out`. Where a query can be expressed in
SQL, the sibling `<topic>_sql` module provides a DuckDB reference implementation, independent of the Spark code, and
the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

TOPICS = "disposition excursions exports limits maps registry scoring stdf streams tables training yields".split()


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
