"""Registry of the jobs that run on a snapshot folder, keyed by name."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "quality",
    "incremental",
    "stewardship",
    "history",
    "streaming",
    "reports",
    "baskets",
    "identity",
    "profiling",
    "models",
)

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_jobs() -> dict[str, Job]:
    """Collect the jobs from each package's `jobs` module. All take `(spark, folder)` first."""
    modules = [
        importlib.import_module(f"smeltery.{package}.jobs") for package in PACKAGES
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }
