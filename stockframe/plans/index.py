"""Registry of built-in queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockframe.plans import (
    catalog,
    changes,
    entities,
    exports,
    folders,
    ingest,
    inventory,
    predictions,
    quality,
    reviews,
    syncs,
)

_MODULES = (
    syncs,
    exports,
    ingest,
    catalog,
    changes,
    folders,
    inventory,
    quality,
    reviews,
    entities,
    predictions,
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
