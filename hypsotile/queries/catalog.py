"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hypsotile.queries import (
    deliveries,
    hydrology,
    layers,
    learning,
    maps,
    overlays,
    staging,
    steps,
    store,
    terrain,
)

_MODULES = (
    staging,
    maps,
    layers,
    deliveries,
    store,
    terrain,
    hydrology,
    overlays,
    learning,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
