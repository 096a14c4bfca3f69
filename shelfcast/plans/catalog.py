"""Discover built-in jobs and reports by name, for the CLI and other callers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from shelfcast import plans

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return this package's public functions whose only required parameters are ``spark`` and ``data_dir``."""
    modules = [
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_plan(function)
    }


def writes_output(plan: Plan) -> bool:
    """Return whether the plan accepts an ``output_dir``, meaning it writes tables or files."""
    return "output_dir" in inspect.signature(plan).parameters


def _is_plan(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
