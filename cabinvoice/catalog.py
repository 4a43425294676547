"""Registry of named queries: the public (spark, data_dir) functions in each `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sentiment",
    "crowd",
    "learning",
    "sources",
    "jobs",
    "streaming",
    "explore",
)


def get_package_queries(package: str) -> dict[str, Query]:
    module = import_module(f"cabinvoice.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
