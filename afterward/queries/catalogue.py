"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from afterward.queries import (
    audits,
    clinical,
    inference,
    model_inputs,
    models,
    population,
    preparation,
    scores,
    streams,
    ward,
)

_QUERY_MODULES = (
    preparation,
    clinical,
    population,
    inference,
    model_inputs,
    models,
    scores,
    audits,
    ward,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
