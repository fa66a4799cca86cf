"""The ready-made queries by name, and the plain SQL that states what they return.

A query is a public function of a package's ``queries`` module. It takes a session and a folder
of tables. Where SQL can express its result, the package's ``sql`` folder has a file of the same
name, written for DuckDB in the most direct way, and the tests hold the query to it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "enrichment",
    "fraud",
    "users",
    "topics",
    "logins",
    "adhoc",
    "learning",
    "synthetic",
)


def get_all_queries() -> dict[str, Query]:
    """Every query, package by package."""
    modules = [import_module(f"latchwork.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """The SQL that states a query's result, if there is any."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    file = files(package) / "sql" / f"{query.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
