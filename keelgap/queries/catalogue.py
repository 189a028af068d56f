"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelgap.queries import (
    approaches,
    areas,
    cleaning,
    daily_files,
    detection,
    encounters,
    incidents,
    live,
    maps,
    models,
    quality,
    tracks,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    daily_files,
    cleaning,
    detection,
    encounters,
    approaches,
    maps,
    tracks,
    areas,
    incidents,
    quality,
    upkeep,
    live,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
