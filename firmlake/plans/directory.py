"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmlake.plans import (
    accounts,
    capital,
    exploration,
    loading,
    market,
    quality,
    streams,
    warehouse,
)

QUERY_MODULES = (
    loading,
    warehouse,
    market,
    capital,
    quality,
    accounts,
    streams,
    exploration,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
