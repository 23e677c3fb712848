"""Registry of the queries that run against a data directory, keyed by name.

A query is a public function in one of the job packages that takes ``spark`` and ``data_dir`` as its
first parameters and returns a DataFrame. The CLI and tests discover new queries automatically.
"""

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from skyledger import analytics, models, plans, quality, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _find_queries() -> Iterator[tuple[str, Query]]:
    for package in (plans, streaming, quality, analytics, models):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and leading_params == ["spark", "data_dir"]:
                    yield name, function


QUERIES: dict[str, Query] = dict(_find_queries())
