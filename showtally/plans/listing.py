"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from showtally.plans import (
    deliveries,
    estimates,
    feeds,
    genres,
    models,
    quality,
    rankings,
    steps,
    streams,
    summaries,
    titles,
)

_MODULES = (
    deliveries,
    titles,
    summaries,
    rankings,
    genres,
    quality,
    feeds,
    streams,
    estimates,
    models,
    steps,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
