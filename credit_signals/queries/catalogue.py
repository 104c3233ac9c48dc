"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from credit_signals.queries import (
    behaviour,
    estimates,
    features,
    gold,
    ingestion,
    models,
    quality,
    scores,
    streams,
    stress,
)

type Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    gold,
    behaviour,
    features,
    stress,
    quality,
    models,
    scores,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
