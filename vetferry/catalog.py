"""Job registry. A job takes a SparkSession and a directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "vets",
    "plans",
    "reports",
    "quality",
    "publishing",
    "rehearsals",
    "accounts",
    "matching",
    "learning",
    "streaming",
)


def jobs(packages: Sequence[str] = PACKAGES) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [import_module(f"vetferry.{package}.jobs") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
