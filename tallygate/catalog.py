"""Catalog of the ticket jobs that run on a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallygate import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module by name. Each takes a session and a data directory."""
    packages = (plans, streaming)
    module_names = (
        info.name
        for pkg in packages
        for info in pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
    )
    modules = (
        importlib.import_module(name)
        for name in module_names
        if name.endswith(".queries")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
