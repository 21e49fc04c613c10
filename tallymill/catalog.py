"""Registry of all queries, batch jobs and streaming jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tallymill import jobs, plans, streaming


@cache
def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``plans``, ``jobs`` and ``streaming`` that take ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, jobs, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
