"""Registry of the jobs available from the command line."""

import importlib
import pkgutil
from collections.abc import Callable

_JOB_PACKAGES = ("barloom.plans", "barloom.streaming")
_jobs: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function with signature ``(spark, tables_dir, ...)`` as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
