"""Report discovery: every public ``(spark, data_dir)`` function in the job packages is a report."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow import plans, streaming


def all_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all report functions, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }
