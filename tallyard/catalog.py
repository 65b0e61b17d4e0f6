"""Registry of the queries and jobs that run on a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PLAN_MODULES = (
    "orders.jobs",
    "orders.queries",
    "orders.extracts",
    "reviews.jobs",
    "reviews.queries",
    "reviews.extracts",
    "grocery.jobs",
    "grocery.queries",
    "grocery.extracts",
    "league.jobs",
    "league.queries",
    "league.extracts",
    "metro.jobs",
    "metro.queries",
)
_STREAM_MODULES = ("orders", "reviews", "grocery", "metro")


def all_queries() -> dict[str, Query]:
    """Return public query functions whose signature starts with ``(spark, data_dir)``, by name."""
    module_names = [f"tallyard.plans.{name}" for name in _PLAN_MODULES]
    module_names += [f"tallyard.streaming.{name}" for name in _STREAM_MODULES]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
