"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airside.queries import (
    hub,
    incremental,
    ingestion,
    layers,
    models,
    network,
    punctuality,
    quality,
    star,
    streams,
    timelines,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    layers,
    incremental,
    star,
    punctuality,
    traffic,
    hub,
    network,
    timelines,
    quality,
    models,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
